"""Hard negatives against scores of all pairs, on small made-up vectors."""

import math
import random

import numpy as np

from plantstar.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positives string"


def _expected(rows):
    usable = {}
    for k, v, y, _ in rows:
        if k is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = [math.floor(256 * float(np.float32(x))) for x in v]
            usable[k] = min(usable.get(k, (99,)), (y, whole + [0] * (6 - len(whole))))
    out = []
    for a in (k for k in usable if k % 10 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(usable[a][1], v, strict=True)), k) for k, (_, v) in usable.items() if k != a)
        alike = [(-s, k) for s, k in ranked if usable[k][0] == usable[a][0]][:5]
        for p, positive in alike:
            other = [(-s, k) for s, k in ranked if usable[k][0] != usable[a][0] and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, positive, n + 1, k, p, s) for n, (s, k) in enumerate(other)]
    return sorted(out)


def test_all_negatives_are_found(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(k, [rng.gauss(0, 1) for _ in range(6)], rng.randrange(3), "x") for k in range(300)]
    rows += [(k, [0.5, 0.25, 0.0, 0.0, 0.0, 1.0], k % 3, "x") for k in range(300, 400)]  # Equal vectors.
    rows += [(400, None, 1, "x"), (410, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (420, [math.nan] * 6, 1, "x"),
             (430, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], 1, "x"), (440, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"),
             (450, [1.0, 2.0], 2, "x"), (460, [], 2, "x"), rows[10]]
    for parts, blocks in ((4096, 4096), (50, 7)):
        monkeypatch.setattr(hard_negatives, "PART_ROWS", parts)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks)
        got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), every=10)
        assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_search_ends_early_on_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = 1000 * np.eye(8)
    rows = np.rint(np.repeat(centres, 50, axis=0) + rng.normal(0, 5, (400, 8)))
    books = tuple(hard_negatives.codebook(half) for half in (rows[:, :4], rows[:, 4:]))
    index = hard_negatives.MultiIndex(np.arange(400), np.zeros(400, int), rows, books)
    seen = []
    whole = index.starts
    index.starts = type("Watched", (), {"__getitem__": lambda _, k: seen.append(k) or whole[k]})()
    one, endless = np.zeros(1, int), np.full(1, np.inf)
    want = hard_negatives.Searches(one, one, one, one, True, -endless, endless, 5)
    _, ids, _ = index.search(rows[:1], want)
    assert set(ids) == set(np.argsort(-(rows @ rows[0]))[1:6]) or len(set(rows[ids] @ rows[0])) < 5
    assert len(seen) < 20


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
