"""Typing, filtering and flattening of the raw site-action table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import id_list, parse_action_time

ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Type the raw action table.

    ``date`` becomes a date, ``action_time`` a UTC timestamp (NULL when not
    of the form ``yyyy-MM-dd H:mm:ss``), empty keywords and the ``-1`` click
    sentinels become NULL and the four comma lists become ``array<bigint>``.
    One row per input row; repeated rows are kept.
    """
    return raw.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time(F.col("action_time")).alias("action_time"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        F.nullif(F.col("click_category_id"), F.lit(-1)).alias("click_category_id"),
        F.nullif(F.col("click_product_id"), F.lit(-1)).alias("click_product_id"),
        *[id_list(c).alias(c) for c in ID_LIST_COLUMNS],
        F.col("city_id"),
    )


def dealt_by_date(actions: DataFrame) -> DataFrame:
    """Deal typed actions to tasks of like size by date and ``piece``, a hash of their session and hour.

    Equal actions meet in one task, and a task holds few dates.  So neither removing
    repeats nor writing by date takes more memory where the input has larger files.
    """
    piece = F.xxhash64("session_id", F.hour("action_time"))
    return actions.withColumn("piece", piece).repartitionByRange("date", "piece")


def date_in_range(start: dt.date, end: dt.date, inclusive: bool, col: str = "date") -> Column:
    """Predicate on the action date. The session jobs exclude both ends,
    the page and area jobs include both."""
    c = F.col(col)
    if inclusive:
        return c.between(F.lit(start), F.lit(end))
    return (c > F.lit(start)) & (c < F.lit(end))


def actions_in_range(actions: DataFrame, start: dt.date, end: dt.date, inclusive: bool) -> DataFrame:
    """Actions of the date range that have a readable time."""
    return actions.where(date_in_range(start, end, inclusive) & F.col("action_time").isNotNull())


def event_array() -> Column:
    """The category events of one action as an array of (category_id, kind)
    structs: its click, then each ordered and each paid category."""
    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))),
    ).otherwise(F.array().cast("array<struct<category_id:bigint,kind:string>>"))

    def tagged(list_col: str, kind: str) -> Column:
        return F.transform(
            F.coalesce(F.col(list_col), F.array().cast("array<bigint>")),
            lambda c: F.struct(c.alias("category_id"), F.lit(kind).alias("kind")),
        )

    return F.concat(click, tagged("order_category_ids", "order"), tagged("pay_category_ids", "pay"))


def category_events(actions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per category event: a click, each ordered and each paid category.

    Repeats inside a list count each time, and an action with both a click
    and an order yields both kinds.  Built as a single ``inline`` over tagged
    structs, so the actions are read once.
    """
    keep = ["session_id"] if keep is None else keep
    return actions.select(*keep, F.inline(event_array()))
