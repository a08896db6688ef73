"""Column expressions shared by the operators (all built-in, JVM-side)."""

from clicklens.functions.columns import (
    AREA_LEVELS,
    STEP_BUCKETS,
    VISIT_BUCKETS,
    area_level,
    id_list,
    normalized_keyword,
    parse_action_time,
    product_status,
    rounded_share,
    step_bucket,
    visit_bucket,
)

__all__ = [
    "AREA_LEVELS",
    "STEP_BUCKETS",
    "VISIT_BUCKETS",
    "area_level",
    "id_list",
    "normalized_keyword",
    "parse_action_time",
    "product_status",
    "rounded_share",
    "step_bucket",
    "visit_bucket",
]
