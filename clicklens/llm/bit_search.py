"""Approximate nearest neighbours by inner product, from one-bit codes.

A vector's difference from the mean is rotated at random, and one bit is kept for the
sign of each component, with two correcting numbers: the difference's length, and how
well its signs fit it.  From these, the inner product with any query is estimated
together with an error bound.  Only the vectors whose bound reaches the best scores
found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

NEIGHBOURS = 20
QUERY_BLOCK = 2048
VECTOR_BLOCK = 16384
QUERIES_AT_ONCE = 64
FIRST_RERANKED = 4  # times as many vectors as wanted are compared at first, those with the best estimates
ERROR_BOUND = 2.5  # standard deviations of the estimate; a true neighbour falls outside about once in a hundred
SEED = 20


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; missing trailing components are zero."""
    offsets = vectors.offsets.to_numpy()
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    out = np.zeros((len(vectors), width))
    out[row, np.arange(len(row)) - (offsets[:-1] - offsets[0])[row]] = vectors.flatten().to_numpy()
    return out


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same one for every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length and fit of each vector.

    The fit is the inner product of the rotated unit difference with its own signs,
    scaled to length 1: between 0 and 1, and 1 where the signs say everything.
    """
    with np.errstate(all="ignore"):
        away = vectors - centre
        length = np.sqrt((away**2).sum(axis=1))
        turned = (away / np.maximum(length, 1e-300)[:, None]) @ turn
        fit = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, fit


def estimate(
    queries: np.ndarray, codes: np.ndarray, length: np.ndarray, fit: np.ndarray, centre: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (a row per query) and their error bounds."""
    width = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    with np.errstate(all="ignore"):
        size = np.sqrt((queries**2).sum(axis=1))
        turned = ((queries / size[:, None]) @ turn).astype(np.float32)
        scale = length / (np.maximum(fit, 1e-300) * np.sqrt(width))
        middle = (turned @ signs.T) * scale * size[:, None] + (queries @ centre)[:, None]
        spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / np.maximum(fit, 1e-300) / np.sqrt(max(width - 1, 1))
        return middle, ERROR_BOUND * spread * size[:, None]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # summed row by row, so that equal vectors score equal
    with np.errstate(over="ignore", invalid="ignore"):
        return np.nan_to_num((vectors * query).sum(axis=1), nan=-np.inf, posinf=np.inf, neginf=-np.inf)


def _blocks(width: int):
    """All rows (row, id, vector) of a task as one row: its number, and the columns' bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy(), _matrix(b.column(2), width)) for b in batches if len(b)]
        if parts:
            columns = [np.concatenate(x) for x in zip(*parts)]
            number = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch([number, *(pa.array([c.tobytes()], pa.binary()) for c in columns)], names=["block", "rows", "ids", "vectors"])

    return pack


def _coded(centre: np.ndarray):
    """Add the codes and correcting numbers of a block's vectors."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(len(centre))
        for batch in batches:
            for i in range(len(batch)):
                vectors = np.frombuffer(batch.column(3)[i].as_py()).reshape(-1, len(centre))
                new = [pa.array([x.tobytes()], pa.binary()) for x in encode(vectors, centre, turn)]
                names = [*batch.schema.names, "codes", "length", "fit"]
                yield pa.record_batch([*batch.slice(i, 1).columns, *new], names=names)

    return code


def _search(centre: np.ndarray, k: int):
    """The ``k`` best vectors of one block for each query of another."""
    width = len(centre)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            for i in range(len(batch)):
                raw = [c[i].as_py() for c in batch.columns]
                q_rows, q_ids, rows, ids = (np.frombuffer(x, np.int64) for x in (raw[0], raw[1], raw[3], raw[4]))
                queries, vectors = (np.frombuffer(x).reshape(-1, width) for x in (raw[2], raw[5]))
                codes = np.frombuffer(raw[6], np.uint8).reshape(len(rows), -1)
                length, fit = np.frombuffer(raw[7]), np.frombuffer(raw[8])
                for at in range(0, len(q_rows), QUERIES_AT_ONCE):
                    some = slice(at, at + QUERIES_AT_ONCE)
                    found = []
                    for row, query_id, query, middle, error in zip(
                        q_rows[some], q_ids[some], queries[some], *estimate(queries[some], codes, length, fit, centre, turn)
                    ):
                        highest = np.where(np.isfinite(middle + error), middle + error, np.inf)
                        highest[rows == row] = -np.inf
                        first = np.argpartition(highest, -min(len(highest), FIRST_RERANKED * k))[-FIRST_RERANKED * k :]
                        known = _products(vectors[first], query)
                        known[rows[first] == row] = -np.inf
                        # the k-th best exact score so far: what cannot reach it need not be compared
                        least = np.partition(known, -k)[-k] if len(known) >= k else -np.inf
                        open_at = np.flatnonzero((highest >= least) & (rows != row))
                        scores = _products(vectors[open_at], query)
                        top = _best(scores, ids[open_at], k)
                        found.append((np.full(len(top), row), np.full(len(top), query_id), rows[open_at[top]], ids[open_at[top]], scores[top]))
                    yield pa.record_batch([np.concatenate(x) for x in zip(*found)], names=["query", "query_id", "row", "vec_id", "score"])

    return nearest


def _sums(width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                total += _matrix(batch.column(0), width).sum(axis=0)
        yield pa.record_batch([np.arange(width), total], names=["place", "total"])

    return add


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` for each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Nearness is
    the inner product.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    exact inner product of the vectors, ties to the smaller ``vec_id``; fewer than ``k`` rows
    where there are fewer others.  A few neighbours in a hundred may be missed.

    Vectors that are null, hold a null or non-finite component, or only zeros take no
    part, nor do rows without an id.  Rows that share an id count each, and a query
    excludes only its own row.  Missing trailing components count as zero.

    Queries and vectors are cut into blocks, and each pair of blocks passes on ``k`` rows
    per query.  Every row is coded and searched; only the mean is known to all tasks.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = materialize(
        vectors.select(F.col("vec_id").cast("long").alias("id"), numbers.alias("v"), queries.alias("asked"))
        .where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
        .select(F.monotonically_increasing_id().alias("row"), "id", "v", "asked")
    )
    size = usable.agg(F.max(F.size("v")).alias("width"), F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
    width = size["width"] or 1
    totals = usable.select("v").mapInArrow(_sums(width), "place long, total double").groupBy("place").agg(F.sum("total"))
    centre = np.zeros(width)
    for place, total in totals.collect():  # one row per component
        centre[place] = total / max(size["rows"], 1)

    blocks = "block int, rows binary, ids binary, vectors binary"
    count = size["rows"] // VECTOR_BLOCK + 1
    coded = (
        usable.select("row", "id", "v").repartition(count).mapInArrow(_blocks(width), blocks)
        .mapInArrow(_coded(centre), f"{blocks}, codes binary, length binary, fit binary")
    )
    asked = (
        usable.where("asked").select("row", "id", "v").repartition(size["asked"] // QUERY_BLOCK + 1)
        .mapInArrow(_blocks(width), blocks)
        .select(F.col("rows").alias("q_rows"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
    )
    hits = (
        asked.join(coded, "block").drop("block")
        .mapInArrow(_search(centre, k), "query long, query_id long, row long, vec_id long, score double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (
        hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
