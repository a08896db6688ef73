"""Exact top-k inner-product search over integer vectors, term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096
SCALE = 256

_HITS = "query_id long, vec_id long, score long"


def scaled(vector: Column, factor: int = SCALE) -> Column:
    """``floor(factor * x)`` of every component; null for a vector that is null,
    or holds a null, a non-finite or a too large component."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(2.0**53), F.lit(False)))
    return F.when(fits, whole)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` (``id``, ``v``) as numbered blocks: lists of ids and vectors.
    Hashed ids spread evenly, so a block holds about ``size`` rows."""
    count = vectors.count() // size + 1
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("v").alias("vectors")
    )


def _postings(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-zero components of a list of vectors: term, row and weight, by term."""
    row = np.repeat(np.arange(len(vectors)), np.diff(vectors.offsets.to_numpy()))
    term = np.arange(len(row)) - (vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py())[row]
    weight = vectors.flatten().to_numpy()
    order = np.argsort(term, kind="stable")
    order = order[weight[order] != 0]
    return term[order], row[order], weight[order]


def accumulate(queries: pa.Array, candidates: pa.Array) -> np.ndarray:
    """All inner products, a row per query: each query scatters its weighted
    postings of one term after the other into the score array."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    q_term, q_row, q_weight = _postings(queries)
    c_term, c_row, c_weight = _postings(candidates)
    for term in np.intersect1d(q_term, c_term):
        a, b = np.searchsorted(c_term, [term, term + 1])
        rows, weights = c_row[a:b], c_weight[a:b]
        dense = len(rows) == len(candidates)
        a, b = np.searchsorted(q_term, [term, term + 1])
        for query, weight in zip(q_row[a:b], q_weight[a:b]):
            if dense:
                scores[query] += weight * weights
            else:
                scores[query, rows] += weight * weights
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids, by partition selection."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= bound)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q_ids, queries, c_ids, candidates = (batch.column(i) for i in range(4))
            for i in range(len(batch)):
                ids = c_ids[i].values.to_numpy()
                asked = q_ids[i].values
                for at in range(0, len(asked), 64):
                    some = asked.slice(at, 64).to_numpy()
                    scores = accumulate(queries[i].values.slice(at, 64), candidates[i].values)
                    found = []
                    for query, row in zip(some, scores):
                        top = best(row, ids, k + 1)
                        top = top[ids[top] != query][:k]
                        found.append((np.full(len(top), query), ids[top], row[top]))
                    yield pa.record_batch([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return search


def top_k_search(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors for each vector that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``.  The score is the inner product
    of the components times 256, rounded down; missing trailing components count
    as zero.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties
    to the smaller ``vec_id``, and fewer than ``k`` rows where there are fewer other
    vectors.  Vectors that are null or hold null or non-finite components take no part.
    ``vec_id`` identifies a row.

    Queries and vectors are cut into blocks of a few thousand.  Each pair of blocks
    is searched by itself and passes on ``k`` rows per query.
    """
    usable = materialize(
        vectors.select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("v"), queries.alias("asked")).where(
            "v IS NOT NULL"
        )
    )
    asked = materialize(_blocks(usable.where("asked").select("id", "v"), QUERY_BLOCK))
    rows = materialize(_blocks(usable.select("id", "v"), CANDIDATE_BLOCK))
    blocks = rows.count()
    # each query block meets each candidate block once
    left = asked.select(
        F.col("ids").alias("q_ids"), F.col("vectors").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks))).alias("block")
    )
    hits = (
        left.join(rows.withColumnRenamed("ids", "c_ids").withColumnRenamed("vectors", "c"), "block")
        .select("q_ids", "q", "c_ids", "c")
        .mapInArrow(_search(k), _HITS)
    )
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    return (
        hits.groupBy("query_id")
        .agg(F.slice(ranked, 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.below")).alias("score"))
    )
