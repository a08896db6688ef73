"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.bit_search import nearest_neighbours
from clicklens.llm.exact_duplicates import exact_duplicates
from clicklens.llm.language_model import language_model_scores
from clicklens.llm.line_duplicates import remove_repeated_lines
from clicklens.llm.mixing import mixing_plan
from clicklens.llm.near_duplicates import near_duplicate_classes
from clicklens.llm.packing import pack_documents
from clicklens.llm.personal_data import find_personal_data
from clicklens.llm.phrases import collocations
from clicklens.llm.quality import quality_scores
from clicklens.llm.toxicity import toxicity_scores
from clicklens.llm.vector_search import top_k_search

QUERY_STRIDE = 50
NEAREST_STRIDE = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k_search(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % QUERY_STRIDE == 0)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    return mixing_plan(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_documents(_table(spark, sf_dir, "documents"), tokenizer_path())


def text_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return language_model_scores(_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(_table(spark, sf_dir, "documents"))


def equal_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that is kept of those with an equal text."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    return remove_repeated_lines(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading collocations of every language."""
    return collocations(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % NEAREST_STRIDE == 0)
