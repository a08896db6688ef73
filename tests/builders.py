"""Small raw tables built row by row for tests (all rows are made up)."""

from __future__ import annotations

from clicklens.sources.tables import (
    AD_CLICK_LOG_SCHEMA,
    CITY_INFO_SCHEMA,
    PRODUCT_INFO_SCHEMA,
    USER_INFO_SCHEMA,
    USER_VISIT_ACTION_SCHEMA,
)


def action(
    session_id,
    user_id,
    time,
    page,
    city=1,
    keyword=None,
    click=None,
    product=None,
    orders=None,
    pays=None,
    date=None,
):
    """One raw action row; ``time`` is the raw text (for example '2026-05-02 9:00:00')."""
    if date is None:
        date = time[:10] if time else "2026-05-02"
    return (
        date,
        user_id,
        session_id,
        page,
        time,
        keyword,
        -1 if click is None else click,
        -1 if product is None else product,
        orders,
        None,
        pays,
        None,
        city,
    )


def actions_df(spark, rows):
    return spark.createDataFrame(rows, USER_VISIT_ACTION_SCHEMA)


def users_df(spark, rows):
    """rows: (user_id, age, professional, city, sex)"""
    return spark.createDataFrame(
        [(u, f"user{u}", f"name{u}", age, prof, city, sex) for u, age, prof, city, sex in rows], USER_INFO_SCHEMA
    )


def products_df(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_INFO_SCHEMA)


def cities_df(spark, rows):
    return spark.createDataFrame(rows, CITY_INFO_SCHEMA)


def log_df(spark, rows):
    """rows: (record_id, arrival datetime, line)"""
    return spark.createDataFrame(rows, AD_CLICK_LOG_SCHEMA)


def write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
