"""Typed inputs of the batch jobs, read from a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.actions import normalize_actions
from clicklens.sources.tables import read_table


def actions(
    spark: SparkSession, base_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The typed action table (see ``normalize_actions``).

    With ``start``/``end`` the raw ``yyyy-MM-dd`` text is also bounded by a
    string range.  Only canonical text parses as a date, so this keeps every
    row whose date is in the range; unlike the typed predicate it reaches the
    Parquet scan, which skips row groups by their min/max statistics.
    """
    raw = read_table(spark, base_dir, "user_visit_action")
    if start is not None and end is not None:
        raw = raw.where(F.col("date").between(start.isoformat(), end.isoformat()))
    return normalize_actions(raw)


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user dimension."""
    return read_table(spark, base_dir, "user_info")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension."""
    return read_table(spark, base_dir, "product_info")


def cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city dimension."""
    return read_table(spark, base_dir, "city_info")


def ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ad-click log as a static table."""
    return read_table(spark, base_dir, "ad_click_log")


def ranged_actions(spark: SparkSession, base_dir: str, params) -> DataFrame:
    """Typed actions whose raw date text lies in the task's date range (both
    ends kept; each report applies its own inclusive or exclusive bounds)."""
    return actions(spark, base_dir, params.start_date, params.end_date)
