"""Time-stratified session sampling with exact per-hour quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions_per_hour(cohort: DataFrame) -> DataFrame:
    """Cohort sessions by UTC day and hour of their start."""
    return (
        cohort.select(F.to_date("start_time").alias("day"), F.hour("start_time").alias("hour"))
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def sample_quotas(per_hour: DataFrame, budget: int) -> DataFrame:
    """Each non-empty hour's quota under a budget.

    ``per_day = budget div D`` where D is the number of days with sessions;
    ``quota = least(n_h, floor(n_h * per_day / n_d) + 1)``, so every
    non-empty hour is represented.  The input has at most 24 rows per day of
    data, so the windows here run over a table bounded by the time span.
    """
    days = per_hour.select(F.countDistinct("day")).scalar()
    per_day_int = F.floor(F.try_divide(F.lit(budget).cast("bigint"), days))
    with_day = per_hour.withColumn("day_sessions", F.sum("session_count").over(Window.partitionBy("day")))
    quota = F.least(
        F.col("session_count"),
        F.floor(F.col("session_count") * per_day_int / F.col("day_sessions")) + 1,
    )
    return with_day.select(
        "day",
        "hour",
        F.col("session_count").cast("bigint").alias("hour_sessions"),
        F.col("day_sessions").cast("bigint").alias("day_sessions"),
        quota.cast("bigint").alias("quota"),
    )


def sample_sessions(cohort: DataFrame, quotas: DataFrame, seed: int, budget: int, task_id: str) -> DataFrame:
    """Draw exactly ``quota`` sessions of each (day, hour), without replacement.

    Sessions are ranked inside their hour by a seeded 64-bit hash of the
    session id (ties by the id), so the sample depends only on the seed and
    the input, never on partitioning, and every session can be drawn.  A
    quota never exceeds ``budget + 1``, and that literal bound lets Spark cut
    each hour to ``budget + 1`` candidates per task before the shuffle, so a
    hot hour does not ship all of its sessions to one task.
    """
    keyed = cohort.select(
        "session_id",
        "start_time",
        "search_keywords",
        "click_category_ids",
        F.to_date("start_time").alias("day"),
        F.hour("start_time").alias("hour"),
        F.xxhash64(F.lit(seed), "session_id").alias("_draw"),
    )
    w = Window.partitionBy("day", "hour").orderBy("_draw", "session_id")
    ranked = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= budget + 1)
    chosen = ranked.join(F.broadcast(quotas.select("day", "hour", "quota")), ["day", "hour"]).where(
        F.col("_rn") <= F.col("quota")
    )
    return chosen.select(
        F.lit(task_id).alias("task_id"), "session_id", "start_time", "search_keywords", "click_category_ids"
    )
