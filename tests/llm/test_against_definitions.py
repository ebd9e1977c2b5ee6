"""Models and searches of the corpus operators against their definitions, written out without any index or shortcut.

All texts, keys and passwords here are invented for the tests.
"""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from plantstar.llm import line_quality, lm_scoring, quality_rules, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_rng = random.Random(2)
TEXTS = [None, "", " \n ", "Word", "the cat and the dog\nand the cow", "The CAT\tand ünï the dog dog dog", "zzz qqq 99",
         "key: AKIA" + "Q7" * 10 + ' api_key="abcdef123456" Token=12345 secret : zzzzzzz', "a" * 23 + "1 " + "0a" * 12,
         "# one | two\n# one | two\n" * 30, " ".join("".join(_rng.choices("abcdefghijklmnopr", k=k % 6 + 3)) for k in range(99)) + " $5 & <b>.", "again and again " * 40]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_line_chances_are_those_of_all_labellings():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 6, 0, 4])
    lines = rng.normal(size=(lengths.sum(), line_quality.FEATURES))
    model = line_quality.LineModel(rng.normal(size=line_quality.FEATURES) / 5, rng.normal(size=(2, 2)))
    first = np.cumsum(lengths) - lengths
    chance, pairs = line_quality.forward_backward(model, line_quality.Chains(lines, np.ones(len(lines)), first, lengths))
    expected, expected_pairs = np.zeros(len(lines)), np.zeros((2, 2))
    for at, n in zip(first, lengths, strict=True):
        labellings = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.array([math.exp(sum(lines[at + k] @ model.weights for k in range(n) if y[k])
                                    + sum(model.links[a, b] for a, b in itertools.pairwise(y))) for y in labellings])
        for y, share in zip(labellings, weight / weight.sum(), strict=True):
            expected[at:at + n] += share * np.array(y)
            for a, b in itertools.pairwise(y):
                expected_pairs[a, b] += share
    assert np.allclose(chance, expected) and np.allclose(pairs, expected_pairs)


def test_the_index_hides_no_secret(spark, data_dir):
    """Every rule on every whole text, also where the index would not look."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in secrets.find_secrets(docs).collect()}
    for doc, text in docs.select("doc_id", "text").collect():
        spans = sorted((a, k, b) for k, rule in enumerate(secrets.RULES) for a, b in rule.spans(text or ""))
        assert found[doc] == [(secrets.RULES[k].name, a, b) for a, k, b in spans]
    assert any(found.values())


def test_digest_of_secrets(spark, folder):
    got = {r["doc_id"]: r for r in secrets.secrets_of_documents(spark, folder).collect()}
    text = TEXTS[7]
    kinds = [("access", "AKIA" + "Q7" * 10), ("assign", 'api_key="abcdef123456'), ("assign", "secret : zzzzzzz")]
    spans = ",".join(f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in kinds)
    assert (got[7]["n_assign"], got[7]["n_access"], got[7]["n_hex"]) == (2, 1, 0)
    assert got[7]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert got[8]["n_hex"] == 2 and got[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_judged_documents(spark, folder):
    got = {r["doc_id"]: r for r in quality_rules.judged_documents(spark, folder).collect()}
    for k, text in enumerate(t or "" for t in TEXTS):
        failed = got[k]["n_words"] < 50 or 100 * got[k]["n_repeat_words"] > 50 * got[k]["n_words"]
        assert got[k]["n_words"] == len(WORD.findall(text)) and got[k]["base_failed"] == failed
        assert got[k]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert not (failed and got[k]["kept"])
    assert got[10]["kept"]


def test_byte_chances_follow_from_counts_and_escapes(spark):
    """Prediction by partial matching with a dictionary of contexts and a set of excluded bytes."""
    context = lm_scoring.CONTEXT

    def read(text):
        small = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
        return b"\n" * context + b"".join(w + b" " for w in small.split()) + b"\n"

    rng = random.Random(3)
    training = [*TEXTS[:9], *(" ".join(rng.choices(["ab", "abc", "b", "cab"], k=9)) for _ in range(20))]
    after = collections.defaultdict(collections.Counter)
    for text in map(read, training):
        for at, order in itertools.product(range(context, len(text)), range(context + 1)):
            after[text[at - order:at]][text[at]] += 1

    def log10(text):
        total = 0
        for at in range(context, len(text)):
            excluded: set[int] = set()
            for order in range(context, -1, -1):
                seen = {b: n for b, n in after.get(text[at - order:at], {}).items() if b not in excluded}
                if text[at] in seen:
                    total += math.log10(seen[text[at]] / (sum(seen.values()) + len(seen)))
                    break
                if seen:
                    total += math.log10(len(seen) / (sum(seen.values()) + len(seen)))
                excluded |= set(seen)
            else:
                total -= math.log10(256 - len(excluded))
        return total

    texts = [*TEXTS, "abcab bacab", "the cabé ~"]
    docs, known = (spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (texts, training))
    for row in lm_scoring.score(docs, known).collect():
        assert math.isclose(row["score"], log10(read(texts[row["doc_id"]])), rel_tol=1e-9), row
