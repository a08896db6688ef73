"""Labelled rows: a fixed held-out part, and bounded samples of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def training_sample(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` training rows (``doc_id``, ``label``) of a label column,
    drawn by a hash of the id; rows with a null label are left out."""
    return (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
