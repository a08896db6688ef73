"""Collocations: phrases whose words stand together more often than apart.

A phrase is found by the SON scheme.  The documents are dealt over a few shards,
and every shard is mined completely at its share of the wanted count: a phrase that
reaches the whole count reaches that share in one shard at least.  The phrases that
are frequent in some shard are then counted exactly over all documents.

Both passes are spread over as many tasks as the table has partitions.  A shard's
counts travel as sorted hash codes, a few bytes each; only candidates travel as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.text import mix, text_bytes
from clicklens.plans.workspace import materialize

MAX_WORDS = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
SHARDS = 4
CODE_BITS = 40  # of a phrase's hash, while shards are mined; a shared code only adds a candidate
RANGE_BYTES = 6_000_000  # text for each range of codes that one task merges
FILTER_BITS = 1 << 30  # largest filter that tasks get; a fuller one lets more phrases be counted, never fewer
SLICE_BYTES = 1_500_000
RUN_PHRASES = 3_000_000  # sorted together before they leave a task
RANK_PARTS = 16  # of a language while its best phrases are chosen

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"

_WORD = np.ones(256, bool)
_WORD[list(_BREAKS + _SPACES)] = False
_BREAK = np.zeros(256, bool)
_BREAK[list(_BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.where(_WORD, mix(_LOWER.astype(np.uint64), 61), np.uint64(0))

_FACTOR = 0xD6E8FEB86659FD93  # odd: its powers have inverses modulo 2^64
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Slice(NamedTuple):
    """The words of some whole texts."""

    rows: np.ndarray  #: text of each word
    hashes: np.ndarray  #: uint64, one per word
    pieces: np.ndarray  #: equal for words without a break between them
    spelled: np.ndarray  #: all words as bytes in lower case, each with one space after it
    begins: np.ndarray  #: where each word begins in ``spelled``
    ends: np.ndarray  #: and where it ends


def _slices(texts: pa.Array) -> Iterator[Slice]:
    """Split ``texts`` into words, some megabytes at a time."""
    none, line_end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    ends = np.append(0, np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(), dtype=np.int64))
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1, at + 1)
        # the line end closes the last piece of a text
        some = texts.slice(at, to - at).fill_null("").cast(pa.large_string())
        part, starts = text_bytes(pc.binary_join_element_wise(some, none, line_end))
        word = _WORD[part]
        edge = np.diff(word, prepend=False)
        begins = np.flatnonzero(edge & word)
        if len(begins):
            stops = np.flatnonzero(edge & ~word)
            terms = _BYTE_CODES[part]
            terms *= _powers(_FACTOR, len(part))
            hashes = mix(np.add.reduceat(terms, begins) * _powers(_INVERSE, len(part))[begins])
            kept = word.copy()
            kept[stops] = True
            place = np.cumsum(kept) - 1
            yield Slice(
                rows=np.searchsorted(starts, begins, "right") - 1 + at,
                hashes=hashes,
                pieces=np.cumsum(_BREAK[part])[begins],
                spelled=np.where(word, _LOWER[part], np.uint8(32))[kept],
                begins=place[begins],
                ends=place[stops],
            )
        at = to


def _phrases(words: Slice, salts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: first word and hash of all phrases.  ``salts``, one a text, keep languages apart."""
    hashes = mix(words.hashes ^ salts[words.rows], 62)
    yield 1, np.arange(len(hashes)), hashes
    for length in range(2, MAX_WORDS + 1):
        if len(hashes) < 2:
            return
        hashes = mix(hashes[:-1] ^ (words.hashes[length - 1 :] * np.uint64(2 * length + 1)), 62 + length)
        first = np.flatnonzero(words.pieces[: len(hashes)] == words.pieces[length - 1 :])
        yield length, first, hashes[first]


def _codes(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - CODE_BITS)


def _packed(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted codes as differences, and counts up to 255, byte by byte so that they compress."""
    steps = np.diff(codes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.concatenate([steps.T, np.minimum(counts, 255).astype(np.uint8)[None]]).tobytes()


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(packed, np.uint8).reshape(9, -1)
    return np.cumsum(np.ascontiguousarray(planes[:8].T).view("<u8").ravel(), dtype=np.uint64), planes[8]


def _shard_counts(range_bits: int):
    """Rows (range, shard, packed codes and counts) of the texts (salt, shard, text)."""
    shard_at = np.uint64(CODE_BITS)

    def runs(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        group = keys >> np.uint64(CODE_BITS - range_bits)
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(keys))):
            shard, part = divmod(int(group[a]), 1 << range_bits)
            codes = keys[a:b] & np.uint64((1 << CODE_BITS) - 1)
            yield pa.record_batch(
                [pa.array([part], pa.int64()), pa.array([shard], pa.int64()), pa.array([_packed(codes, counts[a:b])], pa.binary())],
                names=["range", "shard", "packed"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            salts, shards = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
            for words in _slices(batch.column(2)):
                for _, first, hashes in _phrases(words, salts):
                    parts.append(_codes(hashes) | (shards[words.rows[first]] << shard_at))
                    held += len(first)
                if held >= RUN_PHRASES:
                    yield from runs(parts)
                    parts, held = [], 0
        if held:
            yield from runs(parts)

    return count


def _frequent(min_count: int):
    """The codes of one range that reach the lowered count in some shard."""

    def merge(table: pa.Table) -> pa.Table:
        shards = table["shard"].to_numpy()
        found = [np.empty(0, np.uint64)]
        for shard in np.unique(shards):
            runs = [_unpacked(x.as_py()) for x in table["packed"].filter(pa.array(shards == shard))]
            codes, counts = (np.concatenate(x) for x in zip(*runs))
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
            total = np.add.reduceat(counts[order].astype(np.int64), first)
            found.append(codes[first[total >= min_count]])
        codes = np.unique(np.concatenate(found))
        return pa.table(
            {
                "range": table["range"].slice(0, 1),
                "found": pa.array([len(codes)], pa.int64()),
                "codes": pa.array([codes.astype("<u8").tobytes()], pa.binary()),
            }
        )

    return merge


def _filter_part(range_bits: int, filter_bits: int):
    """The part of the candidate filter that belongs to each range of codes."""
    width = 1 << (filter_bits - range_bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in zip(batch.column(0), batch.column(1)):
                places = np.frombuffer(codes.as_py(), "<u8") >> np.uint64(CODE_BITS - filter_bits)
                bits = np.zeros(width, bool)
                bits[places & np.uint64(width - 1)] = True
                yield pa.record_batch([pa.array([part.as_py()], pa.int64()), pa.array([np.packbits(bits).tobytes()])], names=["range", "bits"])

    return mark


def _spell(words: Slice, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """The text of each phrase, its words joined by single spaces."""
    begin, size = words.begins[first], words.ends[first + length - 1] - words.begins[first]
    offsets = np.append(0, np.cumsum(size))
    at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)
    return pa.Array.from_buffers(
        pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.spelled[at])]
    ).cast(pa.string())


def _candidate_counts(bitmap, filter_bits: int):
    """Counts (lang, words, phrase, count) of the phrases that pass the filter, and of all words (zero words)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            langs, salts = batch.column(0), batch.column(1).to_numpy().view(np.uint64)
            for words in _slices(batch.column(2)):
                parts = []
                for length, first, hashes in _phrases(words, salts):
                    place = hashes >> np.uint64(64 - filter_bits)
                    marked = np.flatnonzero((marks[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128)
                    keys, at, counts = np.unique(hashes[marked], return_index=True, return_counts=True)
                    parts.append((np.full(len(keys), length), first[marked[at]], counts))
                length, first, counts = (np.concatenate(x) for x in zip(*parts))
                rows, row_at, row_counts = np.unique(words.rows, return_index=True, return_counts=True)
                yield pa.record_batch(
                    [
                        pa.concat_arrays([langs.take(pa.array(words.rows[first])), langs.take(pa.array(rows))]),
                        np.append(length, np.zeros(len(rows), int)).astype(np.int32),
                        pa.concat_arrays([_spell(words, first, length), pa.array([""] * len(rows), pa.string())]),
                        np.append(counts, row_counts),
                    ],
                    names=["lang", "words", "phrase", "count"],
                )

    return count


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The exact count ``f`` of every phrase of one to four words that occurs ``min_count`` times or more in a language.

    Returns ``lang``, ``words``, ``phrase`` and ``f``; the row without words has
    the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("lang", F.xxhash64("lang").alias("salt"), F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = int(size // RANGE_BYTES).bit_length()
    mined = materialize(
        texts.select("salt", "shard", "text")
        .mapInArrow(_shard_counts(range_bits), "range long, shard long, packed binary")
        .groupBy("range")
        .applyInArrow(_frequent(-(-min_count // SHARDS)), "range long, found long, codes binary")
    )
    found = mined.agg(F.sum("found")).first()[0] or 0
    filter_bits = min(max((32 * found).bit_length(), range_bits + 3), FILTER_BITS.bit_length() - 1)
    # the filter is of bounded size, also where it passes through the driver
    marks = bytearray((1 << filter_bits) // 8)
    width = len(marks) >> range_bits
    for part, bits in mined.select("range", "codes").mapInArrow(_filter_part(range_bits, filter_bits), "range long, bits binary").collect():
        marks[part * width : (part + 1) * width] = bits
    bitmap = docs.sparkSession.sparkContext.broadcast(bytes(marks))
    return materialize(
        texts.select("lang", "salt", "text")
        .mapInArrow(_candidate_counts(bitmap, filter_bits), "lang string, words int, phrase string, count long")
        .groupBy("lang", "words", "phrase")
        .agg(F.sum("count").alias("f"))
        .where((F.col("words") == 0) | (F.col("f") >= min_count))
    )


def _parts_of(phrases: DataFrame) -> DataFrame:
    """Every shorter phrase of two words or more inside ``phrases``, with the largest count around it."""
    inside = F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    )
    return (
        phrases.where("words > 2")
        .select("lang", F.explode(inside).alias("phrase"), "f")
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("around"))
    )


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``text``, ``lang``; others ignored).

    A-Z count as a-z.  Texts are cut at ``.,;:!?`` and line breaks, and words at blanks
    and tabs.  A phrase of two to four words that occurs ``a >= min_count`` times is cut
    in two where ``floor(2000000 a / (l + r))`` is lowest, ties at the earliest cut; ``l``
    and ``r`` are the counts of its parts.  A phrase goes if a longer one around it
    occurs at least 80% as often.  Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``, ties to the larger
    ``a``, then to the smaller phrase.

    A null text is empty, a null language is ``und``; equal rows count each.  An empty
    table, or one without frequent phrases, gives an empty result.  Within one task,
    phrases are told apart by 64-bit hashes.
    """
    counts = phrase_counts(docs, min_count)
    phrases = counts.where("words > 1")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "f", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"),
    )
    known = counts.where("words BETWEEN 1 AND 3")
    left = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(2000000 * CAST(f AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = (
        cuts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", F.col("f").alias("a"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    alone = (
        scored.join(_parts_of(phrases), ["lang", "phrase"], "left")
        .where(F.expr("around IS NULL OR 100 * CAST(around AS DECIMAL(19, 0)) < 80 * CAST(a AS DECIMAL(19, 0))"))
        .drop("around")
    )
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    # the best of each part first, so that no task ranks a whole language
    leading = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
