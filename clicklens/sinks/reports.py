"""Report sinks: result tables of many runs and the date-partitioned action table."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def append_report(df: DataFrame, path: str, run_id: str) -> None:
    """Add a run's rows to a Parquet table, in a partition of their own.

    Writing a run again, after a failure or with other rows, replaces the rows of that
    run and leaves all others.
    """
    df.write.mode("overwrite").parquet(f"{path}/run={quote(run_id, safe='')}")


def read_report(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All runs of a table written by ``append_report``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop("run")


def replace_date(df: DataFrame, path: str, date: dt.date) -> None:
    """Replace the rows of one ``date`` by those of ``df``, also if it has none."""
    df.drop("date").write.mode("overwrite").parquet(f"{path}/date={date.isoformat()}")


def replace_dates(df: DataFrame, path: str) -> None:
    """Overwrite exactly the ``date`` partitions present in ``df``; other dates stay.

    Dynamic partition overwrite is set on the write itself, so the session's
    default (static) is left alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def replace_table_by_date(df: DataFrame, path: str) -> None:
    """Replace the whole table, partitioned by ``date``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)
