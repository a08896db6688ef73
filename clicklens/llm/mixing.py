"""Mixing document sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
SLOT_ROWS = 10_000

_BLANK = "\\x20\\x09-\\x0D"


def word_count(text: Column) -> Column:
    """Number of words (runs of non-blank characters); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_BLANK}]+")), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``ordinal``, the position from 0 of each source by name, null last.

    The table is sorted over many tasks; only the row count of each task is
    summed up in one place.
    """
    ordered = materialize(
        sources.orderBy(F.col("source").asc_nulls_last()).select(
            "*", F.monotonically_increasing_id().alias("_at")
        )
    )
    part = F.shiftright("_at", 33)
    before = (
        ordered.groupBy(part.alias("_part"))
        .count()
        .select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    )
    return (
        ordered.withColumn("_part", part)
        .join(before, "_part")
        .withColumn("ordinal", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
        .drop("_part", "_at", "_before")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The words each source gives to the mix, from ``sizes`` (``source``, ``size``).

    Sources in name order take ``weights`` in turn and share the total size of
    all documents.  A source is clamped at ``max_epochs`` times its own size,
    and the excess goes to the others in proportion to their weights, until no
    source is above its limit.  Returns ``source``, ``ordinal``, ``source_size``
    and ``target``.
    """
    per_source = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("ordinal") % len(weights) + 1).cast("int"))
    filled = materialize(per_source.withColumn("weight", weight.cast("double")))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = filled.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight; it only rises
    while True:
        full = F.lit(level) * F.col("weight") > limit
        clamped, open_weight = filled.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        raised = (total - clamped) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return filled.select(
        "source", "ordinal", "source_size", F.least(F.lit(level) * F.col("weight"), limit).alias("target")
    )


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """How much of each document of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes.

    Returns one row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words its source should give) and ``taken`` (words the mix takes,
    repeats counted).  Every document of a source is repeated whole as often as
    the target allows; the rest of the target goes to documents in a seeded random
    order, each once more, and the last one in part.  The words taken from a source
    thus equal its target up to rounding, and reruns agree.  Documents without
    words, null texts included, take nothing; null is a source of its own.
    """
    sized = materialize(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")
        )
    )
    targets = source_targets(sized, weights, max_epochs)
    slots = sized.count() // SLOT_ROWS + 1
    source = targets.select(
        F.col("source").alias("_source"),
        "ordinal",
        "source_size",
        "target",
        F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("whole"),
    )
    drawn = materialize(
        sized.join(source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("slot", F.pmod("draw", F.lit(slots)))
        .drop("source", "_source")
    )
    # running sizes in draw order: over the slots of a source, then within a slot
    per_slot = drawn.groupBy("ordinal", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("ordinal").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before_slot = per_slot.select("ordinal", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("ordinal", "slot").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    rest = F.round("target").cast("long") - F.col("whole") * F.col("source_size")
    once_more = F.greatest(F.lit(0), F.least(F.col("size"), rest - ahead))
    return drawn.join(before_slot, ["ordinal", "slot"]).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + once_more).cast("long").alias("taken")
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """The mixed documents: ``docs`` with each row repeated as ``mixing_plan`` says.

    Rows keep all their columns; a document that is taken in part for its last
    repetition appears there with its first words only.  ``doc_id`` identifies a row.
    """
    plan = mixing_plan(docs, weights, max_epochs, seed).where("taken > 0").select("doc_id", "size", "taken")
    copies = F.expr("sequence(1, cast(ceil(taken / size) AS int))")
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    # cut before the blanks that follow a word, so that the text's own blanks stay
    pieces = F.split("text", f"(?<=[^{_BLANK}])(?=[{_BLANK}])")
    text = F.when(words < F.col("_size"), F.array_join(F.slice(pieces, F.lit(1), words), "")).otherwise(F.col("text"))
    repeated = plan.select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"), F.explode(copies).alias("_copy"))
    return docs.join(repeated, "doc_id").select(*(text.alias("text") if c == "text" else c for c in docs.columns))
