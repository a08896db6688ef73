"""Stream sources of ad-click records: ``(record_id, arrival_time, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.tables import AD_CLICK_LOG_SCHEMA, use_utc


def file_log_stream(
    spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read delivered log files (Parquet, arrival-ordered) as a stream.

    Files are picked up in modification order; ``max_files_per_trigger``
    bounds the size of a micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream.schema(AD_CLICK_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def kafka_log_stream(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Read the feed from a Kafka topic (needs the Kafka connector on the classpath).

    The record id is the partition in the top 16 bits and the offset below,
    which increases with arrival inside a partition; the arrival time is the
    broker timestamp.
    """
    use_utc(spark)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 47) + F.col("offset")).alias("record_id"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("line"),
    )
