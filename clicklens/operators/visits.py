"""Reports on what users do in a row: visits, searches and the way to a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import normalized_keyword


def user_visits(actions: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Each user's actions, cut wherever the user pauses for more than ``pause_seconds``.

    Within a time slot of that length no pause can be long enough.  So actions are first
    reduced to their slots, and only one row per user and slot is put in order: at most 48
    a day for half an hour, however active the user.
    """
    slot = F.floor(F.unix_seconds("action_time") / F.lit(pause_seconds)).alias("slot")
    per_session = actions.groupBy("user_id", slot, "session_id").agg(
        F.min("action_time").alias("first"), F.max("action_time").alias("last"), F.count(F.lit(1)).alias("actions")
    )
    slots = actions.groupBy("user_id", slot).agg(F.min("action_time").alias("first"), F.max("action_time").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.when(pause <= pause_seconds, 0).otherwise(1))
    numbered = starts.select("user_id", "slot", F.sum("starts").over(in_order).cast("int").alias("visit_no"))
    visits = per_session.join(numbered, ["user_id", "slot"]).groupBy("user_id", "visit_no").agg(
        F.min("first").alias("start_time"),
        F.max("last").alias("end_time"),
        F.sum("actions").alias("action_count"),
        F.countDistinct("session_id").alias("session_count"),
    )
    length = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    return visits.select(
        "user_id", "visit_no", "start_time", "end_time", length.alias("visit_length"), "action_count", "session_count"
    )


def search_conversion(actions: DataFrame) -> DataFrame:
    """Per keyword: searches, and those followed by a click, an order or a payment.

    A search covers its session's actions from its own time up to the session's next
    search.  Actions are reduced to one row per session and second before these are put in order.
    """
    keyword = normalized_keyword(F.col("search_keyword"))
    found = {"clicked": "click_category_id", "ordered": "order_category_ids", "paid": "pay_category_ids"}
    moments = actions.groupBy("session_id", "action_time").agg(
        F.max(F.coalesce(keyword != "", F.lit(False))).alias("searched"),
        *(F.max(F.col(column).isNotNull()).alias(name) for name, column in found.items()),
    )
    so_far = Window.partitionBy("session_id").orderBy("action_time")
    latest_search = F.max(F.when(F.col("searched"), F.col("action_time"))).over(so_far)
    covered = (
        moments.withColumn("search_time", latest_search)
        .where("search_time IS NOT NULL")
        .groupBy("session_id", F.col("search_time").alias("action_time"))
        .agg(*(F.max(name).alias(name) for name in found))
    )
    searches = (
        actions.select("session_id", "action_time", keyword.alias("keyword"))
        .where("keyword <> ''")
        .groupBy("session_id", "action_time", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    counts = searches.join(covered, ["session_id", "action_time"]).groupBy("keyword").agg(
        F.sum("searches").alias("search_count"),
        *(F.sum(F.when(F.col(name), F.col("searches")).otherwise(0)).alias(f"{name}_searches") for name in found),
    )
    return counts.withColumn("order_rate", F.col("ordered_searches") / F.col("search_count"))


def product_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per product: users who clicked it, then ordered it, then paid for it, and the median time from click to payment.

    Each step counts from the user's earliest one at or after the step before, in any session.
    """
    user_product = ["user_id", "product_id"]

    def times(product, name: str) -> DataFrame:
        return actions.select("user_id", product.alias("product_id"), F.col("action_time").alias(name)).distinct()

    def next_step(reached: DataFrame, since: str, list_column: str, name: str) -> DataFrame:
        later = times(F.explode(list_column), name).join(reached, user_product).where(F.col(name) >= F.col(since))
        return later.groupBy(*user_product).agg(F.min(name).alias(name))

    clicked = (
        actions.where("click_product_id IS NOT NULL")
        .groupBy("user_id", F.col("click_product_id").alias("product_id"))
        .agg(F.min("action_time").alias("clicked"))
    )
    ordered = next_step(clicked, "clicked", "order_product_ids", "ordered")
    paid = next_step(ordered, "ordered", "pay_product_ids", "paid")
    seconds = F.unix_seconds("paid") - F.unix_seconds("clicked")
    return (
        clicked.join(ordered, user_product, "left")
        .join(paid, user_product, "left")
        .groupBy("product_id")
        .agg(
            F.count("clicked").alias("clicked_users"),
            F.count("ordered").alias("ordered_users"),
            F.count("paid").alias("paid_users"),
            F.median(seconds).alias("median_seconds"),
        )
    )
