"""From raw documents to packed training sequences.

Stages run one after the other; each reads what the one before it wrote:

1. documents of poor quality go,
2. later copies of repeated line runs are deleted,
3. one document of each near-duplicate class stays,
4. the sources are mixed to their target weights,
5. the mix is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.line_duplicates import remove_repeated_lines
from clicklens.llm.mixing import mix_documents
from clicklens.llm.near_duplicates import near_duplicate_classes
from clicklens.llm.packing import pack_documents
from clicklens.llm.quality import quality_scores
from clicklens.llm.queries import tokenizer_path
from clicklens.plans.workspace import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated line runs; those with nothing left are dropped."""
    cleaned = remove_repeated_lines(docs).where("removed_lines = 0 OR text RLIKE '[^ \\\\x09-\\\\x0D]'")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources reach their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; every stage's result is
    written to a new folder under the shared checkpoint folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
