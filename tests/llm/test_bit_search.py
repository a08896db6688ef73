"""The coded search against exact inner products, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import bit_search
from clicklens.llm.bit_search import encode, estimate, nearest_neighbours, rotation

SCHEMA = "vec_id long, embedding array<float>, row long, rank int, v int"


def _frame(spark, ids, vectors):
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _exact(ids, vectors, k, stride):
    vectors = np.array(vectors, np.float32).astype(float)
    scores = (vectors[:, None, :] * vectors[None, ::1]).sum(axis=2)
    out = {}
    for i in np.flatnonzero(ids % stride == 0):
        others = [j for j in range(len(ids)) if j != i]
        others.sort(key=lambda j: (-scores[i, j], ids[j]))
        out[i] = [(int(ids[j]), scores[i, j]) for j in others[:k]]
    return out


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(bit_search, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(bit_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 48))
    vectors = centres[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 48)) * rng.uniform(0.2, 3, (1500, 1))
    ids = np.arange(1500)
    found = {}
    for r in nearest_neighbours(_frame(spark, ids, vectors), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = _exact(ids, vectors, 20, 20)
    assert found.keys() == exact.keys()
    caught = 0
    for query, hits in found.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, 21))
        assert [h[1:] for h in hits] == sorted((h[1:] for h in hits), key=lambda h: (-h[1], h[0]))
        scores = dict(_exact(ids, vectors, 1499, 20)[query]) if query == 0 else {}
        assert all(scores.get(i, s) == pytest.approx(s, abs=1e-9) for _, i, s in hits)
        caught += len({h[1] for h in hits} & {i for i, _ in exact[query]})
    assert caught >= 0.97 * 20 * len(exact)


def test_equal_vectors_repeated_ids_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    unusable = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1]]
    vectors = [[1, 0]] * 40 + [[0, 1]] * 2 + [[2]] + unusable
    ids = [*range(40), 0, 41, 42, *range(60, 66)]
    rows = nearest_neighbours(_frame(spark, ids, vectors), F.col("vec_id") % 20 == 0, k=3).collect()
    hits = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in rows)
    # two rows have the id 0: one like most others, and one at right angles to them
    assert hits == [
        (0, 1, 41, 1.0), (0, 1, 42, 2.0), (0, 2, 0, 0.0), (0, 2, 1, 1.0), (0, 3, 1, 0.0), (0, 3, 2, 1.0),
        (20, 1, 42, 2.0), (20, 2, 0, 1.0), (20, 3, 1, 1.0),
    ]
    one = _frame(spark, [0], [[1, 2]])
    assert nearest_neighbours(one, F.lit(True)).count() == 0
    assert nearest_neighbours(one.limit(0), F.lit(True)).count() == 0


def test_estimates_keep_their_bounds():
    rng = np.random.default_rng(2)
    vectors, queries, centre = rng.standard_normal((2000, 64)) + 1, rng.standard_normal((50, 64)), np.ones(64)
    middle, error = estimate(queries, *encode(vectors, centre, rotation(64)), centre, rotation(64))
    assert (np.abs(middle - queries @ vectors.T) <= error).mean() > 0.98
