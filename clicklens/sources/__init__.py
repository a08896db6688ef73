"""Readers for the raw tables and the ad-click feed, under fixed schemas."""

from clicklens.sources.tables import (
    AD_CLICK_LOG_SCHEMA,
    CITY_INFO_SCHEMA,
    PRODUCT_INFO_SCHEMA,
    USER_INFO_SCHEMA,
    USER_VISIT_ACTION_SCHEMA,
    read_table,
    use_utc,
)

__all__ = [
    "AD_CLICK_LOG_SCHEMA",
    "CITY_INFO_SCHEMA",
    "PRODUCT_INFO_SCHEMA",
    "USER_INFO_SCHEMA",
    "USER_VISIT_ACTION_SCHEMA",
    "read_table",
    "use_utc",
]
