"""SimHash groups against distances of all pairs, on made-up texts and fingerprints."""

import random
import re

import numpy as np
import xxhash

from plantstar.llm import simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    """The smallest id that links lead to, from (id, fingerprint) pairs."""
    group = {k: k for k, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_of_texts(spark):
    rng = random.Random(2)
    long = " ".join(rng.choice("river stone Öl glass wind salt Tree of and".split()) + str(rng.randrange(40)) for _ in range(900))
    texts = [long, long + " end", long.upper(), None, "", " \n", "one", "One two", "one  TWO three", "one two three", "x " * 70_000]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(0, long, "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, part int")
    got = {(r[0], r[1] % (1 << 64), r[2]) for r in simhash.fingerprint_groups(docs).collect()}
    prints = [(k, _fingerprint(t)) for k, t in enumerate(texts)]
    group = _components(prints)
    assert got == {(k, p, group[k]) for k, p in prints}
    assert simhash.fingerprint_groups(docs).count() == len(rows)
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    """Fingerprints that share most of their bits go through several splits."""
    monkeypatch.setattr(simhash, "SHARD", 8)
    rng = random.Random(4)
    prints = {0xF0F0 << 48 | sum(1 << b for b in rng.sample(range(40), 6)) for _ in range(60)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints)[:30]}
    rows = list(enumerate(sorted(prints)))
    classes = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, k) for k, p in rows], "fingerprint long, class_id long")
    placed = simhash.shards(classes).orderBy("mask", "shared").toPandas()
    shard = placed.groupby(["mask", "shared"]).ngroup().to_numpy()
    a, b = simhash.shard_links(shard, placed["fingerprint"].to_numpy().view(np.uint64), placed["class_id"].to_numpy())
    label = np.arange(len(rows))
    simhash.unite(label, a, b)
    assert dict(enumerate(label.tolist())) == _components(rows)
