"""Activity reports over all actions: hourly volume, user profiles, keywords
and approximate reach for dashboards at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import approx_distinct, normalized_keyword

_KIND_COUNTS = [
    ("search_count", "search_keyword"),
    ("click_count", "click_category_id"),
    ("order_count", "order_category_ids"),
    ("pay_count", "pay_category_ids"),
]


def _kind_counts():
    return [F.count_if(F.col(src).isNotNull()).alias(name) for name, src in _KIND_COUNTS]


def hourly_action_volume(actions: DataFrame) -> DataFrame:
    """Actions of each kind, distinct sessions and users per UTC hour of action time."""
    timed = actions.where(F.col("action_time").isNotNull())
    return timed.groupBy(F.to_date("action_time").alias("day"), F.hour("action_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("action_count"),
        *_kind_counts(),
        F.countDistinct("session_id").alias("session_count"),
        F.countDistinct("user_id").alias("user_count"),
    )


def user_session_profile(actions: DataFrame, summary: DataFrame) -> DataFrame:
    """Per user: sessions (by the session's user), actions of each kind, total
    visit seconds and first/last activity.  Both sides are reduced to one row
    per user before they are joined, so the heavy user costs one row."""
    timed = actions.where(F.col("action_time").isNotNull())
    per_user = timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        *_kind_counts(),
        F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"),
    )
    sessions = summary.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"), F.sum("visit_length").alias("total_visit_seconds")
    )
    joined = per_user.join(sessions, "user_id", "full")
    return joined.select(
        "user_id",
        F.coalesce("session_count", F.lit(0)).cast("bigint").alias("session_count"),
        F.coalesce("action_count", F.lit(0)).cast("bigint").alias("action_count"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name, _ in _KIND_COUNTS],
        F.coalesce("total_visit_seconds", F.lit(0)).cast("bigint").alias("total_visit_seconds"),
        "first_seen",
        "last_seen",
    )


def keyword_session_counts(actions: DataFrame) -> DataFrame:
    """Searches, distinct sessions and users per normalized keyword."""
    kw = actions.select(normalized_keyword(F.col("search_keyword")).alias("keyword"), "session_id", "user_id")
    kw = kw.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    return kw.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.countDistinct("session_id").alias("session_count"),
        F.countDistinct("user_id").alias("user_count"),
    )


def approx_distinct_sessions_per_page(actions: DataFrame) -> DataFrame:
    """Exact views and sketched distinct sessions and users per (date, page).

    Each task builds fixed-size sketches per group, so a hot page costs no
    more memory than a cold one and no distinct values are shuffled."""
    return actions.groupBy("date", "page_id").agg(
        F.count(F.lit(1)).alias("view_count"),
        approx_distinct("session_id").alias("approx_sessions"),
        approx_distinct("user_id").alias("approx_users"),
    )


def approx_visit_length_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact session count and approximate p50/p90/p99 visit length per start day.

    ``percentile_approx`` keeps a mergeable sketch per task; each result is a
    real visit length whose rank is within ``n / accuracy`` of the target.
    """
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], accuracy)
    agg = summary.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("session_count"), q.alias("_q")
    )
    return agg.select(
        "day",
        "session_count",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many are active again N days later.

    Actions are reduced to one row per user and UTC day first.
    """
    days = actions.select("user_id", F.to_date("action_time").alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    active = (
        days.select(first_day.alias("first_day"), "day")
        .groupBy("first_day", F.date_diff("day", "first_day").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # everyone is active on day 0, the largest count of a cohort
    cohort = F.max("active_users").over(Window.partitionBy("first_day"))
    return active.select(
        "first_day",
        "day_number",
        cohort.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / cohort).alias("retention_rate"),
    )
