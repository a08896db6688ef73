"""Fixed schemas of the raw inputs and a Parquet reader that enforces them.

Reading under a declared schema (rather than inferring one) keeps every job
stable when a new load adds a column, and lets Catalyst prune to the columns
each plan needs: a report that reads three columns only decodes three.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER_VISIT_ACTION_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", StringType()),
        StructField("order_product_ids", StringType()),
        StructField("pay_category_ids", StringType()),
        StructField("pay_product_ids", StringType()),
        StructField("city_id", LongType()),
    ]
)

USER_INFO_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("professional", StringType()),
        StructField("city", StringType()),
        StructField("sex", StringType()),
    ]
)

PRODUCT_INFO_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("extend_info", StringType()),
    ]
)

CITY_INFO_SCHEMA = StructType(
    [
        StructField("city_id", LongType()),
        StructField("city_name", StringType()),
        StructField("area", StringType()),
    ]
)

AD_CLICK_LOG_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("arrival_time", TimestampType()),
        StructField("line", StringType()),
    ]
)

CATALOG = "catalog:"  # before a database name, in place of a folder

SCHEMAS = {
    "user_visit_action": USER_VISIT_ACTION_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "product_info": PRODUCT_INFO_SCHEMA,
    "city_info": CITY_INFO_SCHEMA,
    "ad_click_log": AD_CLICK_LOG_SCHEMA,
}


def use_utc(spark: SparkSession) -> None:
    """All times in the inputs are UTC; pin the session zone so that dates,
    hours and minutes derived from timestamps are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base_dir: str, name: str) -> str:
    """A table is either ``<base>/<name>.parquet`` (file or folder) or ``<base>/<name>``."""
    candidate = f"{base_dir.rstrip('/')}/{name}.parquet"
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return f"{base_dir.rstrip('/')}/{name}"


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read one raw table by name; its columns must have the names and types that the reports expect."""
    table = spark.table(f"{database}.{name}")
    found = {field.name: field.dataType for field in table.schema}
    wrong = [f.name for f in SCHEMAS[name] if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"table {database}.{name} lacks, or has with another type: {', '.join(wrong)}")
    return table.select(*SCHEMAS[name].names)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under its fixed schema, from a folder or, with ``catalog:<database>``, by name."""
    use_utc(spark)
    if base_dir.startswith(CATALOG):
        return read_catalog_table(spark, base_dir.removeprefix(CATALOG), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
