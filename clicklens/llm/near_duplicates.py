"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A document is the multiset of its five-word shingles.  BagMinHash signatures
make two documents agree in a component with a probability equal to their
weighted Jaccard similarity; documents that agree in a whole band of
components are compared exactly, and linked documents form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.text import mix, row_starts, split_words
from clicklens.plans.workspace import materialize, new_run_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4  # at similarity 0.8 a pair misses all bands with probability 3e-6
SIGNATURE = BANDS * BAND_ROWS
MARK_WORDS = 8  # of 64 bits, in which a text marks its shingles to bound how many two texts differ in
SPREAD_TEXTS = 2000  # texts with one shingle that are looked up together


def shingle_counts(
    hashes: np.ndarray, rows: np.ndarray, n_rows: int, words: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of shingles of each text: text, shingle hash and count.

    A text with fewer than ``words`` words has one shingle, all of its words.
    """
    starts = row_starts(rows, n_rows)
    lengths = np.diff(starts)
    count = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(n_rows), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + starts[text]
    end = starts[text + 1]
    shingle = np.zeros(len(text), np.uint64)
    for i in range(words):
        inside = at + i < end
        word = np.where(inside, hashes[np.minimum(at + i, len(hashes) - 1)] if len(hashes) else 0, 0)
        shingle = mix(shingle ^ word.astype(np.uint64), i + 1)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    first = np.flatnonzero(new)
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def _uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(seeds, salt) >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_minhash(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures (``n_rows`` x ``size``, uint64) of shingle multisets.

    The weight axis is split at 1, 2, 4, 8, ...; each piece up to the shingle's
    count has its own Poisson process of points (time, component, height).  A
    point counts when its height lies below the shingle's count, so equal
    shingles share the points of their common weight.  A component keeps the
    earliest point.  Processes are followed only up to a time by which every
    component of the text very likely has a point, and further for the texts
    that still lack one: the work depends on the text's length plus the
    signature's size, not on their product.
    """
    out = np.zeros((n_rows, size), np.uint64)
    total = np.bincount(text, count, n_rows)
    # one element per shingle and piece of its weight axis
    pieces = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1, 1)
    element = np.repeat(np.arange(len(text)), pieces)
    level = np.arange(len(element)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    base = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, base)
    owner, weight = text[element], count[element].astype(np.float64)
    seed = mix(shingle[element] ^ mix(level.astype(np.uint64), 11), 12)
    open_rows = total > 0
    horizon = (np.log(size) + 5) / np.maximum(total, 1)
    while open_rows.any():
        active = np.flatnonzero(open_rows[owner])
        best = np.full(n_rows * size, np.inf)
        winner = np.zeros(n_rows * size, np.uint64)
        time = np.zeros(len(active))
        times, slots, values = [], [], []
        step = 0
        while len(active):
            point = mix(seed[active], 100 + step)
            time = time - np.log(_uniform(point, 1)) / (size * width[active])
            keep = time <= horizon[owner[active]]
            active, time, point = active[keep], time[keep], point[keep]
            below = base[active] + width[active] * _uniform(point, 2) < weight[active]
            component = (mix(point[below], 3) % np.uint64(size)).astype(np.int64)
            times.append(time[below])
            slots.append(owner[active][below] * size + component)
            values.append(point[below])
            step += 1
        times, slots, values = map(np.concatenate, (times, slots, values))
        np.minimum.at(best, slots, times)
        first = times == best[slots]
        winner[slots[first]] = values[first]
        full = open_rows & np.isfinite(best.reshape(n_rows, size)).all(axis=1)
        out[full] = winner.reshape(n_rows, size)[full]
        open_rows &= ~full
        horizon *= 2
    return out


def band_keys(signatures: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """One key for each band of ``rows`` signature components."""
    keys = np.tile(mix(np.arange(bands, dtype=np.uint64), 21), (len(signatures), 1))
    for i in range(rows):
        keys = mix(keys ^ signatures[:, i :: rows][:, :bands], 22 + i)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for words in split_words(batch.column(1)):
            n = words.n_rows
            text, shingle, count = shingle_counts(words.hashes, words.rows, n)
            signatures = bag_minhash(text, shingle, count, n, SIGNATURE)
            keys = band_keys(signatures)
            # the word sequence as two 64-bit sums of position-dependent hashes
            starts = row_starts(words.rows, n)
            place = (np.arange(len(words.hashes)) - starts[words.rows]).astype(np.uint64)
            content = np.zeros((n, 2), np.int64)
            for k in range(2):
                np.add.at(content[:, k], words.rows, mix(words.hashes ^ mix(place, 31 + k), 33).view(np.int64))
            blank = np.diff(starts) == 0
            keys[blank] = 0
            yield pa.record_batch(
                {
                    "id": ids.slice(words.first_row, n),
                    "content_a": content[:, 0],
                    "content_b": content[:, 1],
                    "keys": pa.ListArray.from_arrays(
                        np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel()
                    ),
                }
            )


def weighted_jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    n = len(left)
    bags = []
    for side in (left, right):
        parts = [(w.hashes, w.rows + w.first_row) for w in split_words(side)]
        hashes, rows = (np.concatenate(x) for x in zip(*parts))
        bags.append(shingle_counts(hashes, rows, n))
    total = sum(np.bincount(pair, count, n) for pair, _, count in bags)
    pair, shingle, count = (np.concatenate(x) for x in zip(*bags))
    order = np.lexsort((shingle, pair))
    pair, shingle, count = pair[order], shingle[order], count[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    common = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), n)
    return common / np.maximum(total - common, 1)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (class_a, class_b, text_a, text_b) that are similar enough."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            similar = weighted_jaccard(part.column(2), part.column(3)) >= MIN_SIMILARITY
            yield part.select([0, 1]).filter(pa.array(similar))


def _joined_classes(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the documents ``a`` and ``b`` of each pair, and join the classes
    (``class_a``, ``class_b``) of those whose shingle multisets really overlap:
    ``id`` and ``component`` of each class that is linked to another."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    similar = (
        pairs.join(left, "a")
        .join(right, "b")
        .select("class_a", "class_b", "text_a", "text_b")
        .mapInArrow(_verified, "a long, b long")
    )
    return connected_components(similar.distinct())


def _sharing(members: DataFrame) -> DataFrame:
    """The texts (``id``) with a band key that a text of another class has as well."""
    keyed = members.select(F.explode("keys").alias("key"), "id", "class")
    several = keyed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return keyed.join(several, "key", "left_semi").select("id").distinct()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different classes among rows (key, id, class) that stand side by side under one key."""
    last = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns[:3]])], axis=1)
        key, _, group = rows
        later = np.flatnonzero((key[1:] == key[:-1]) & (group[1:] != group[:-1])) + 1
        yield pa.record_batch([*rows[1:, later], *rows[1:, later - 1]], names=["a", "class_a", "b", "class_b"])
        last = rows[:, -1:]


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of ``members`` (``id``, ``class``) of different classes that are neighbours under a band key.

    The texts of a key stand in a random order.  Sorting by key and place lets Spark cut
    a key with very many texts into several tasks.
    """
    return (
        members.select(F.explode("keys").alias("key"), "id", "class")
        .withColumn("place", F.xxhash64("key", "id"))
        .repartitionByRange("key", "place")
        .sortWithinPartitions("key", "place")
        .mapInArrow(_neighbours, "a long, class_a long, b long, class_b long")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min(F.struct("class_a", "class_b")).alias("classes"))
        .select("a", "b", "classes.*")
    )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle occurrence of the texts (id, class, text); the k-th ones of a shingle are equal."""
    for batch in batches:
        ids, classes = (c.to_numpy() for c in batch.columns[:2])
        for words in split_words(batch.column(2)):
            text, shingle, count = shingle_counts(words.hashes, words.rows, words.n_rows)
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            element = mix(np.repeat(shingle, count) ^ mix(turn.astype(np.uint64), 51), 52)
            owner = np.repeat(text, count)
            size = np.bincount(owner, minlength=words.n_rows)[owner]
            owner += words.first_row
            for at in range(0, len(owner), 100_000):
                part = slice(at, at + 100_000)
                columns = [ids[owner[part]], classes[owner[part]], size[part], element[part].view(np.int64)]
                yield pa.record_batch(columns, names=["id", "class", "size", "element"])


def _marks(elements: DataFrame) -> DataFrame:
    """For each text an array of bits, each turned over once for every shingle that falls on it.

    Two texts differ in at least as many shingles as in bits.
    """
    bit = F.expr(f"shiftleft(1L, CAST(pmod(element div {MARK_WORDS}, 64) AS INT))")
    words = [F.bit_xor(F.when(F.expr(f"pmod(element, {MARK_WORDS}) = {i}"), bit).otherwise(0)) for i in range(MARK_WORDS)]
    return elements.groupBy("id").agg(F.array(*words).alias("marks"))


def _remaining_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that can still be similar enough.

    Only texts that share a band key with another class take part.  Their shingles are
    put in one order: first those that no two classes share, then from rare to common.
    If two texts are similar, the first shingle they share has enough others after it in
    both, so each text is looked up only by its first shingles.  What a template gives to
    thousands of texts stands last, and is looked up only where it makes up nearly all of
    a text.  Shingles that many texts share are spread over several tasks.
    """
    elements = materialize(
        members.select("id", "class")
        .join(_sharing(members), "id", "left_semi")
        .join(texts, "id")
        .select("id", "class", "text")
        .mapInArrow(_elements, "id long, class long, size long, element long")
    )
    common = (
        elements.groupBy("element")
        .agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low < high")
        .select("element", "texts")
    )
    rest = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("element"))
    share = MIN_SIMILARITY / (1 + MIN_SIMILARITY)  # of both sizes together, that two similar texts have in common
    first = materialize(
        elements.join(common, "element")
        .withColumn("left", F.row_number().over(rest))  # this shingle and the shared ones after it
        .where(F.col("left") >= MIN_SIMILARITY * F.col("size") - 1e-6)
        .join(_marks(elements), "id")
        .withColumn("parts", F.expr(f"1 + texts div {SPREAD_TEXTS}"))
    )
    shorter = first.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).select(
        "element", F.expr("pmod(xxhash64(id), parts)").alias("part"),
        *(F.col(c).alias(f"{c}_a") for c in ("id", "class", "size", "left", "marks")),
    )
    longer = first.select(
        "element", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
        *(F.col(c).alias(f"{c}_b") for c in ("id", "class", "size", "left", "marks")),
    )
    different = " + ".join(f"bit_count(marks_a[{i}] ^ marks_b[{i}])" for i in range(MARK_WORDS))
    possible = (
        (F.col("class_a") != F.col("class_b"))
        & (F.struct("size_a", "id_a") < F.struct("size_b", "id_b"))
        & (F.least("left_a", "left_b") >= share * (F.col("size_a") + F.col("size_b")) - 1e-6)
        & (F.expr(different) <= (1 - 2 * share) * (F.col("size_a") + F.col("size_b")) + 1e-6)
    )
    return (
        shorter.join(longer, ["element", "part"]).where(possible)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "class_a", "class_b")
        .distinct()
    )


def _renamed(members: DataFrame, merged: DataFrame) -> DataFrame:
    """``members`` with the classes that ``merged`` (``id``, ``component``) joins."""
    renamed = merged.select(F.col("id").alias("class"), "component")
    return materialize(
        members.join(renamed, "class", "left").select(
            "id", F.coalesce("component", "class").alias("class"), "keys"
        )
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``; others ignored).

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class) and
    ``text_id`` (the smallest ``doc_id`` with the same words).  Documents are
    linked at a weighted Jaccard similarity of at least 0.8 over five-word
    shingles, and classes are the connected components of the links.  Texts
    without words, null ones included, equal each other and nothing else.  An
    empty table gives an empty result.

    Equal texts are reduced to one before any comparison.  The texts that share a band
    key are put in a random order, and each is compared with the next one.  So a group of
    thousands costs a few comparisons per text, not one per pair, and is mostly one class
    afterwards.  The links that are then still missing between classes are found by their
    rare shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(
        texts.mapInArrow(_sketches, "id long, content_a long, content_b long, keys array<long>")
    )
    content = ["content_a", "content_b"]
    kept = materialize(sketches.groupBy(*content).agg(F.min("id").alias("text_id"), F.count("*").alias("copies")))
    unique = sketches.join(kept.select(F.col("text_id").alias("id")), "id", "left_semi")
    members = unique.select("id", F.col("id").alias("class"), "keys")
    members = materialize(members.join(_sharing(members), "id", "left_semi"))
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    texts.join(members.select("id"), "id", "left_semi").write.parquet(folder)
    texts = docs.sparkSession.read.schema("id long, text string").parquet(folder)

    members = _renamed(members, _joined_classes(_candidates(members), texts))
    members = _renamed(members, _joined_classes(_remaining_pairs(members, texts), texts))

    copies = kept.where("copies > 1").select(*content, "text_id")
    placed = sketches.select("id", *content).join(copies, content, "left")
    placed = placed.select(F.col("id").alias("doc_id"), F.coalesce("text_id", "id").alias("text_id"))
    classes = members.where("class <> id").select(F.col("id").alias("text_id"), "class")
    return placed.join(classes, "text_id", "left").select(
        "doc_id", F.coalesce("class", "text_id").alias("class_id"), "text_id"
    )
