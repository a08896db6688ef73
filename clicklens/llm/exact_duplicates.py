"""Exact deduplication by merging sorted runs of text digests in a tree.

Every input partition sorts the digests of its texts into runs, one for each
range of digest values.  The runs of a range are merged a few at a time, in
rounds, until one is left; a merged run holds a digest once, with the smallest
document id seen so far.  A text repeated in most of the rows therefore costs
one entry per run, and no task sees more than one range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

MERGE_WIDTH = 8
RANGE_ROWS = 1_000_000

_ENTRY = np.dtype([("digest", "S32"), ("id", "<i8"), ("count", "<i8"), ("length", "<i8")])
_RUN = "range int, run int, entries binary"


def normalized_text(text: Column) -> Column:
    """``text`` with each run of blanks (space, 0x09-0x0D) as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+", " ")


def merge_entries(entries: np.ndarray) -> np.ndarray:
    """Sort digest entries and join equal ones: smallest id, summed count.

    Equal digests must come from texts of equal length.
    """
    if not len(entries):
        return entries
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    first = np.flatnonzero(np.append(True, entries["digest"][1:] != entries["digest"][:-1]))
    merged = entries[first]
    merged["id"] = np.minimum.reduceat(entries["id"], first)
    merged["count"] = np.add.reduceat(entries["count"], first)
    if (np.maximum.reduceat(entries["length"], first) != np.minimum.reduceat(entries["length"], first)).any():
        raise ValueError("texts of different lengths share a digest")
    return merged


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "S32")


def _sorted_runs(ranges: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, _ENTRY)
        for batch in batches:
            new = np.empty(len(batch), _ENTRY)
            new["id"], new["digest"] = batch.column(0).to_numpy(), _digests(batch.column(1))
            new["length"], new["count"] = batch.column(2).to_numpy(), 1
            held = merge_entries(np.concatenate([held, new]))
        leading = np.frombuffer(held["digest"].astype("S32").tobytes(), ">u4")[::8].astype(np.int64)
        part = leading * ranges >> 32
        run = TaskContext.get().partitionId()
        for value in np.unique(part):
            yield pa.record_batch(
                {
                    "range": pa.array([value], pa.int32()),
                    "run": pa.array([run], pa.int32()),
                    "entries": pa.array([held[part == value].tobytes()], pa.binary()),
                }
            )

    return runs


def _merge_runs(runs: pa.Table) -> pa.Table:
    entries = np.concatenate([np.frombuffer(x, _ENTRY) for x in runs["entries"].to_pylist()])
    return pa.table(
        {
            "range": runs["range"].slice(0, 1),
            "run": pa.array([runs["run"][0].as_py() // MERGE_WIDTH], pa.int32()),
            "entries": pa.array([merge_entries(entries).tobytes()], pa.binary()),
        }
    )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.column(0).to_pylist():
            entries = np.frombuffer(run, _ENTRY)
            entries = entries[entries["count"] > 1]
            raw = entries["digest"].astype("S32").tobytes()
            yield pa.record_batch(
                {
                    "digest": pa.array([raw[i : i + 32] for i in range(0, len(raw), 32)], pa.binary()),
                    "keep_id": entries["id"],
                    "group_size": entries["count"],
                }
            )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which of the equal texts of ``docs`` (``doc_id``, ``text``) to keep.

    Texts are equal when they are the same after each run of blanks has become
    one space; null counts as the empty text.  Returns one row per document:
    ``doc_id``, ``keep_id`` (the smallest id with an equal text), ``group_size``,
    ``kept`` and ``text_sha256``.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    text = normalized_text(F.col("text"))
    digests = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").cast("long").alias("length")
        )
    )
    ranges = digests.count() // RANGE_ROWS + 1
    runs = materialize(digests.mapInArrow(_sorted_runs(ranges), _RUN))
    last = runs.agg(F.max("run")).first()[0] or 0
    while last > 0:
        runs = runs.groupBy("range", F.expr(f"run div {MERGE_WIDTH}")).applyInArrow(_merge_runs, _RUN)
        last //= MERGE_WIDTH
    groups = materialize(
        runs.select("entries").mapInArrow(_repeated, "digest binary, keep_id long, group_size long")
    )
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
