"""Product clicks by area: labelled clicks, per-area counts and the top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import area_level, city_label, join_distinct_sorted
from clicklens.operators.dimensions import product_status_labels
from clicklens.operators.ranking import with_rows_before


def product_clicks(actions: DataFrame, params, *extra: str) -> DataFrame:
    """Product clicks of the (inclusive) date range as (city_id, product_id)."""
    return actions.where(
        F.col("click_product_id").isNotNull()
        & F.col("date").between(F.lit(params.start_date), F.lit(params.end_date))
    ).select(*extra, "city_id", F.col("click_product_id").alias("product_id"))


def clicks_with_area(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Label each click with its city name and area; unknown or NULL cities drop out.

    Spark broadcasts the city dimension while it is small.
    """
    dim = cities.select("city_id", "city_name", "area")
    return clicks.join(dim, "city_id")


def area_product_clicks(labelled: DataFrame, *extra: str) -> DataFrame:
    """Clicks per (area, product) with the distinct ``id:name`` cities joined by ','.

    The distinct-city set of a group is bounded by the city dimension, and the
    aggregate is partially computed per task, so a hot product does not load
    one task with its raw clicks.
    """
    return labelled.groupBy(*extra, "area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        join_distinct_sorted(city_label(F.col("city_id"), F.col("city_name"))).alias("city_info"),
    )


def area_top_products(counts: DataFrame, products: DataFrame, k: int, *extra: str) -> DataFrame:
    """The ``k`` most-clicked known products per area (and per ``extra`` keys).

    Unknown products are removed by the inner join before ranking.  The
    product dimension does not grow with the click data and is broadcast
    after a size check; ``row_number() <= k`` with a literal ``k`` becomes a
    per-task group limit before the window's shuffle.
    """
    labelled = product_status_labels(products)
    known = counts.join(labelled, "product_id")
    w = Window.partitionBy(*extra, "area").orderBy(F.desc("click_count"), F.asc("product_id"))
    ranked = known.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return ranked.select(
        *extra,
        "area",
        area_level(F.col("area")).alias("area_level"),
        "product_id",
        "product_name",
        "product_status",
        "city_info",
        "click_count",
        "rn",
    )


def area_category_counts(actions: DataFrame, cities: DataFrame, params) -> DataFrame:
    """Clicks, orders and payments per (area, category) over the inclusive range."""
    from clicklens.operators.actions import category_events

    ranged = actions.where(F.col("date").between(F.lit(params.start_date), F.lit(params.end_date)))
    dim = cities.select("city_id", "area")
    events = category_events(ranged.join(dim, "city_id"), keep=["area"])
    return events.groupBy("area", "category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def product_click_ranking(actions: DataFrame, products: DataFrame, params) -> DataFrame:
    """All known products ranked by clicks over the inclusive range, with
    distinct sessions, name and status.  The products are ranked over many tasks."""
    clicks = actions.where(
        F.col("click_product_id").isNotNull()
        & F.col("date").between(F.lit(params.start_date), F.lit(params.end_date))
    ).select(F.col("click_product_id").alias("product_id"), "session_id")
    counts = clicks.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("click_count"), F.countDistinct("session_id").alias("session_count")
    )
    known = counts.join(product_status_labels(products), "product_id")
    ranked = with_rows_before(known, [F.desc("click_count"), F.asc("product_id")])
    return ranked.select(
        "product_id",
        "product_name",
        "product_status",
        "click_count",
        "session_count",
        (F.col("rows_before") + 1).cast("int").alias("rn"),
    )


def top_categories_by_area(area_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading categories of each area by clicks, then orders, then
    payments (all descending), ties by the smaller id, ranked from 1.  The
    window runs over one pre-aggregated row per (area, category), and the
    literal ``k`` lets Spark cut each area to ``k`` rows per task first."""
    w = Window.partitionBy("area").orderBy(
        F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")
    )
    ranked = area_counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return ranked.select("area", "rn", "category_id", "click_count", "order_count", "pay_count")
