"""Orders and payments: follow-up lists, recommendations and ad attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.ranking import with_scores


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per (user, product): orders with no payment of the product at or after them.

    A payment in any session settles all earlier orders of its product, so only
    the user's last payment of a product matters.  A product counts once per
    action; repeated actions count each time.
    """
    ordered = (
        actions.select("user_id", F.explode(F.array_distinct("order_product_ids")).alias("product_id"), "action_time")
        .groupBy("user_id", "product_id", "action_time")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    paid = (
        actions.select("user_id", F.explode("pay_product_ids").alias("product_id"), "action_time")
        .groupBy("user_id", "product_id")
        .agg(F.max("action_time").alias("last_payment"))
    )
    return (
        ordered.join(paid, ["user_id", "product_id"], "left")
        .where(F.col("last_payment").isNull() | (F.col("last_payment") < F.col("action_time")))
        .groupBy("user_id", "product_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.min("action_time").alias("first_order_time"),
            F.max("action_time").alias("last_order_time"),
        )
    )


def products_ordered_together(actions: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others most often in the same order, ties by the smaller id.

    Equal baskets are counted before their products are paired.  ``share`` is the
    part of the product's orders that hold the other one too; products missing
    from ``products`` are ignored.
    """
    baskets = (
        actions.where(F.col("order_product_ids").isNotNull())
        .groupBy(F.array_sort(F.array_distinct("order_product_ids")).alias("basket"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    held = baskets.select(F.explode("basket").alias("product_id"), "basket", "orders")
    holding = held.groupBy("product_id").agg(F.sum("orders").alias("order_count"))
    pairs = (
        held.select("product_id", F.explode("basket").alias("other_product_id"), "orders")
        .where("product_id <> other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("orders").alias("together_count"))
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(
            products.select(
                F.col("product_id").alias("other_product_id"), F.col("product_name").alias("other_product_name")
            ),
            "other_product_id",
        )
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("together_count"), "other_product_id")
    return (
        pairs.withColumn("rn", F.row_number().over(best))
        .where(F.col("rn") <= k)
        .join(holding, "product_id")
        .select(
            "product_id",
            "rn",
            "other_product_id",
            "other_product_name",
            "together_count",
            (F.col("together_count") / F.col("order_count")).alias("share"),
        )
    )


def last_click_before(orders: DataFrame, clicks: DataFrame, within_hours: int = 24) -> DataFrame:
    """Each order (``user_id``, ``action_time``) with the user's last ad click before it.

    Returns ``user_id``, ``action_time``, ``event_time`` and ``ad_id``; orders without
    a click in the last ``within_hours`` hours are left out.  Of clicks at one time
    the smallest ad counts.

    The search runs inside each hour of a user first.  The last click of the hours
    before comes from one row per user and hour, so no group holds all the events
    of a busy user.
    """
    clicks = clicks.groupBy("user_id", F.col("event_time").alias("time")).agg(F.min("ad_id").alias("ad_id"))
    events = clicks.select("user_id", "time", F.struct("time", "ad_id").alias("click")).unionByName(
        orders.select("user_id", F.col("action_time").alias("time")), allowMissingColumns=True
    )
    events = events.withColumn("hour", F.date_trunc("hour", "time"))
    so_far = Window.partitionBy("user_id", "hour").orderBy("time", F.col("click").isNull())
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        events.groupBy("user_id", "hour")
        .agg(F.max("click").alias("latest"))
        .select("user_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    )
    return (
        events.withColumn(
            "inside", F.last("click", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
        )
        .where(F.col("click").isNull())
        .join(hours, ["user_id", "hour"])
        .select("user_id", F.col("time").alias("action_time"), F.coalesce("inside", "before").alias("credited"))
        .select("user_id", "action_time", F.col("credited.time").alias("event_time"), "credited.ad_id")
        .where(F.col("event_time") >= F.col("action_time") - F.expr(f"INTERVAL {within_hours} HOURS"))
    )


def ad_order_attribution(actions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per click day and ad: accepted clicks, and the orders and buyers credited to them."""
    orders = actions.where(F.col("order_category_ids").isNotNull())
    credited = (
        last_click_before(orders, accepted)
        .groupBy(F.to_date("event_time").alias("date"), "ad_id", "user_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .groupBy("date", "ad_id")
        .agg(F.sum("orders").alias("order_count"), F.count(F.lit(1)).alias("buyer_count"))
    )
    clicks = accepted.groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    return clicks.join(credited, ["date", "ad_id"], "left").na.fill(0, ["order_count", "buyer_count"])


def paying_user_scores(actions: DataFrame) -> DataFrame:
    """Score every paying user from 1 to 5 by how recently, how often and how much they paid."""
    payers = (
        actions.where("action_time IS NOT NULL AND size(pay_product_ids) > 0")
        .groupBy("user_id")
        .agg(
            F.max("action_time").alias("last_pay_time"),
            F.count(F.lit(1)).alias("pay_count"),
            F.sum(F.size("pay_product_ids")).alias("product_count"),
        )
        .withColumn("_recency", F.unix_seconds("last_pay_time"))
    )
    scores = {"_recency": "recency_score", "pay_count": "frequency_score", "product_count": "volume_score"}
    return with_scores(payers, scores).drop("_recency")
