"""Validation of the raw action table before any report reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import parse_action_time
from clicklens.operators.actions import ACTION_COLUMNS, dealt_by_date, normalize_actions


def actions_data_quality(raw: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Per raw date text: rows, repeated rows, unreadable times, unknown users
    and cities, and rows filed under a date other than their time's UTC date.

    One linear pipeline: the table is read and shuffled once, grouped by all
    thirteen columns (which counts the repeats); the groups are then reduced
    to one row per (date, user, city, time flags) before the user and city
    lookups, so those joins see small keyed rows and the heaviest user is a
    handful of rows per date rather than a skewed join key.
    """
    ts = parse_action_time(F.col("action_time"))
    rows = raw.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    keyed = rows.groupBy(
        "date",
        "user_id",
        "city_id",
        ts.isNull().alias("bad_time"),
        (ts.isNotNull() & (F.date_format(ts, "yyyy-MM-dd") != F.col("date"))).alias("misfiled"),
    ).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"))
    known_users = users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    known_cities = cities.select("city_id").distinct().withColumn("_known_city", F.lit(True))
    flagged = keyed.join(known_users, "user_id", "left").join(known_cities, "city_id", "left")
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    return flagged.groupBy("date").agg(
        F.sum(n).cast("bigint").alias("row_count"),
        F.sum("repeats").cast("bigint").alias("repeated_rows"),
        F.sum(F.when(F.col("bad_time"), n).otherwise(zero)).cast("bigint").alias("bad_time_rows"),
        F.sum(F.when(F.col("_known_user").isNull(), n).otherwise(zero)).cast("bigint").alias("unknown_user_rows"),
        F.sum(F.when(F.col("_known_city").isNull(), n).otherwise(zero)).cast("bigint").alias("unknown_city_rows"),
        F.sum(F.when(F.col("misfiled"), n).otherwise(zero)).cast("bigint").alias("misfiled_rows"),
    )


def repaired_actions(raw: DataFrame) -> DataFrame:
    """Typed actions with a readable time, each once and under the UTC date of its time.

    Loading the same rows again, under whatever date, changes nothing.
    """
    timed = normalize_actions(raw).where("action_time IS NOT NULL")
    # the piece depends on the other columns, so rows differ in these; with it, they are not shuffled again
    return dealt_by_date(timed.withColumn("date", F.to_date("action_time"))).distinct().drop("piece")


def untimed_actions(raw: DataFrame) -> DataFrame:
    """The raw rows whose time cannot be read, repeats included."""
    return raw.where(parse_action_time(F.col("action_time")).isNull())
