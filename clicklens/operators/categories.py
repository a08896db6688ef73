"""Category scorecards and the top-category / top-session reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.actions import actions_in_range, category_events


def cohort_actions(actions: DataFrame, cohort: DataFrame, params) -> DataFrame:
    """Actions of the session date range (ends excluded) whose session is in the cohort.

    A left-semi join: only the session ids of the cohort are shuffled, and
    adaptive execution may turn it into a broadcast when the cohort is small.
    """
    ranged = actions_in_range(actions, params.start_date, params.end_date, inclusive=False)
    return ranged.join(cohort.select("session_id"), "session_id", "left_semi")


def cohort_category_events(actions: DataFrame, cohort: DataFrame, params) -> DataFrame:
    """The cohort's category events, one row each: (session_id, category_id, kind).

    Only actions that hold an event meet the cohort's session ids, and they are
    taken apart after that, so no session's events are ever gathered in one row.
    """
    touching = actions.where("click_category_id IS NOT NULL OR size(order_category_ids) > 0 OR size(pay_category_ids) > 0")
    return category_events(cohort_actions(touching, cohort, params))


def category_scorecard(events: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category (0 where none).

    One aggregate with three conditional counts replaces three counts and
    their outer joins; it is partially aggregated before the shuffle, so a hot
    category costs no more than a cold one.
    """
    return events.groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def top_categories(scorecard: DataFrame, k: int, task_id: str | None = None) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (all descending),
    ties broken by the smaller id.  Planned as a take-ordered (per-task top-k
    then one merge of at most k rows per task)."""
    top = scorecard.orderBy(
        F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")
    ).limit(k)
    cols = ["category_id", "click_count", "order_count", "pay_count"]
    if task_id is None:
        return top.select(*cols)
    return top.select(F.lit(task_id).alias("task_id"), *cols)


def category_session_clicks(events: DataFrame) -> DataFrame:
    """Clicks per (category, session)."""
    return (
        events.where(F.col("kind") == "click")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions(session_clicks: DataFrame, top: DataFrame, k: int, task_id: str | None = None) -> DataFrame:
    """For each top category its ``k`` most-clicking sessions, ranked from 1.

    The top categories are at most ``top_categories`` rows, so broadcasting
    them is bounded.  ``row_number() <= k`` with a literal ``k`` lets Spark
    apply a per-partition group limit before the shuffle, so a category with
    millions of sessions only ships ``k`` candidates per task.
    """
    kept = session_clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    ranked = kept.withColumn("order_rn", F.row_number().over(w)).where(F.col("order_rn") <= k)
    cols = ["category_id", "order_rn", "session_id", "click_count"]
    if task_id is None:
        return ranked.select(*cols)
    return ranked.select(F.lit(task_id).alias("task_id"), *cols)


def category_conversion_rates(actions: DataFrame, params) -> DataFrame:
    """Clicks, orders and payments of every category over all sessions of the
    (inclusive) date range, with click-to-order and order-to-payment rates."""
    ranged = actions.where(
        F.col("date").between(F.lit(params.start_date), F.lit(params.end_date))
    )
    score = category_scorecard(category_events(ranged, keep=[]))
    return score.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.nullif("click_count", F.lit(0))).alias("order_rate"),
        F.try_divide(F.col("pay_count").cast("double"), F.nullif("order_count", F.lit(0))).alias("pay_rate"),
    )
