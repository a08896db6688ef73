"""Removal of line runs that repeat across or within documents.

The documents are read as sequences of line ids.  Prefix doubling ranks every
suffix by its first 1, 2, 4, ... lines, so that the suffixes sharing a prefix
(an interval of the suffix array) have one rank.  Runs that are long enough and
occur more than once keep their first occurrence; later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

MIN_RUN_WORDS = 50

_RUNS = "doc_id long, first_line int, end_line int, start int, lines int, left long, right long"


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that hold words: their number in the text, place among such
    lines, fingerprint and word count."""
    line = F.split(F.coalesce("text", F.lit("")), "\n")
    numbered = F.transform(line, lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(" \t\r\f\x0b")).alias("text")))
    return (
        docs.select("doc_id", F.posexplode(F.filter(numbered, lambda x: x["text"] != "")).alias("place", "at"))
        .select(
            "doc_id",
            "place",
            F.col("at.line").alias("line"),
            # two independent hashes make one 128-bit fingerprint
            F.xxhash64("at.text").alias("left"),
            F.xxhash64(F.lit(1), "at.text").alias("right"),
            F.size(F.split("at.text", "[ \\x09-\\x0D]+")).alias("words"),
        )
    )


def _ranked(suffixes: DataFrame, rank: str) -> DataFrame:
    """Replace ``left`` and ``right`` by their ordinal among the sorted pairs
    that occur more than once; suffixes with a unique pair are left out.

    The ids increase along a range-partitioned sort, and the pairs are written
    out at once, so a recomputed task cannot assign them anew.
    """
    pairs = suffixes.groupBy("left", "right").count().where("count > 1").orderBy("left", "right")
    ranks = materialize(pairs.select("left", "right", F.monotonically_increasing_id().alias(rank)))
    return suffixes.join(ranks, ["left", "right"]).drop("left", "right")


def _suffix_ranks(lines: DataFrame, max_lines: int) -> tuple[DataFrame, int]:
    """Repeated lines with the ranks ``r0``, ``r1``, ... of their next 1, 2, 4,
    ... lines (null where those do not occur twice), and the number of ranks."""
    table = materialize(_ranked(lines, "r0"))
    level = 0
    while 2 << level <= max_lines:
        span = 1 << level
        following = Window.partitionBy("doc_id").orderBy("place")
        # the row ``span`` further on is the line that far away only if all between are repeated too
        doubled = table.select(
            "doc_id",
            "place",
            F.col(f"r{level}").alias("left"),
            F.when(F.lead("place", span).over(following) == F.col("place") + span, F.lead(f"r{level}", span).over(following)).alias("right"),
        ).where("left IS NOT NULL AND right IS NOT NULL")
        ranked = materialize(_ranked(doubled, f"r{level + 1}"))
        if ranked.isEmpty():
            break
        table = materialize(table.join(ranked, ["doc_id", "place"], "left"))
        level += 1
    return table, level + 1


def _long_runs(min_words: int, levels: int):
    """Shortest runs of at least ``min_words`` words that begin, or end, at each
    repeated line, named by the ranks of their two overlapping halves."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            doc = np.repeat(batch.column(0).to_numpy(), np.diff(rows.offsets.to_numpy()))
            fields = rows.flatten()
            place, line, words = (fields.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            ranks = np.stack([fields.field(3 + k).fill_null(-1).to_numpy(zero_copy_only=False) for k in range(levels)])
            total = np.append(0, np.cumsum(words))
            index = np.arange(len(doc))
            ends = np.searchsorted(total, total[:-1] + min_words)  # one past the last line
            begins = np.searchsorted(total, total[1:] - min_words, "right") - 1
            start = np.concatenate([index, begins])
            end = np.concatenate([ends, index + 1])
            keep = (start >= 0) & (end <= len(doc))
            start, end = start[keep], end[keep]
            size = end - start
            # within one document and without gaps
            keep = (doc[start] == doc[end - 1]) & (place[end - 1] - place[start] == size - 1)
            start, end, size = start[keep], end[keep], size[keep]
            level = np.frexp(size.astype(np.float64))[1] - 1
            keep = level < levels
            start, end, size, level = start[keep], end[keep], size[keep], level[keep]
            left, right = ranks[level, start], ranks[level, end - (1 << level)]
            keep = (left >= 0) & (right >= 0)
            start, end, size = start[keep], end[keep], size[keep]
            yield pa.record_batch(
                {
                    "doc_id": doc[start],
                    "first_line": line[start].astype(np.int32),
                    "end_line": line[end - 1].astype(np.int32),
                    "start": place[start].astype(np.int32),
                    "lines": size.astype(np.int32),
                    "left": left[keep],
                    "right": right[keep],
                }
            )

    return runs


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Later copies of repeated line runs: ``doc_id``, ``first_line``, ``end_line``
    (both inclusive, numbered from 0).  Runs may overlap; together they cover
    every line of each repeated run of at least ``min_words`` words, except those
    of its first occurrence by ``doc_id`` and line.
    """
    # every line has a word, so a shortest run has at most min_words lines
    table, levels = _suffix_ranks(_lines(docs), min_words)
    columns = ["place", "line", "words", *(f"r{k}" for k in range(levels))]
    whole = table.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("rows"))
    runs = materialize(whole.mapInArrow(_long_runs(min_words, levels), _RUNS).distinct())
    key = ["lines", "left", "right"]
    first = (
        runs.groupBy(*key)
        .agg(F.min(F.struct("doc_id", "start", "end_line")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # where a run overlaps its own first occurrence, the lines of that one stay
    same = F.col("first.doc_id") == F.col("doc_id")
    return (
        runs.join(first, key)
        .where(~same | (F.col("first.start") != F.col("start")))
        .select(
            "doc_id",
            F.when(same, F.greatest("first_line", F.col("first.end_line") + 1)).otherwise(F.col("first_line")).alias("first_line"),
            "end_line",
        )
        .where("first_line <= end_line")
    )


def _without(lines: Column, cuts: Column) -> Column:
    return F.filter(lines, lambda _, i: ~F.exists(cuts, lambda c: i.between(c["first_line"], c["end_line"])))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``.

    A run is a sequence of lines of at least ``min_words`` words in all; blanks
    at the ends of lines and lines without words do not matter for equality, and such
    empty lines may stay between deleted ones.
    Its first occurrence, by ``doc_id`` and position, stays.  All rows and
    columns of ``docs`` are kept, plus ``removed_lines``, the number of deleted
    lines; a document made of repeated runs only is left with an empty text.
    Null texts stay null.  ``doc_id`` identifies a row.
    """
    keyed = docs.select("doc_id", "text")
    cuts = (
        repeated_line_runs(keyed, min_words)
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first_line", "end_line")).alias("_cuts"))
    )
    lines = F.split("text", "\n")
    kept = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("_cuts")), "\n"))
    removed = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(lines) - F.size(_without(lines, F.col("_cuts"))))
    return (
        docs.join(cuts, "doc_id", "left")
        .select(*(kept.alias("text") if c == "text" else docs[c] for c in docs.columns), removed.alias("removed_lines"))
    )
