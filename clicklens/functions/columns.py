"""Per-row helpers expressed as native Spark column expressions.

Nothing here is a Python UDF: every helper returns a ``Column`` that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw action times look like ``2026-05-03 9:04:05``: the hour is not zero-padded.
ACTION_TIME_PATTERN = "yyyy-MM-dd H:mm:ss"

# Visit-length buckets in seconds: (name, lowest, highest or None for open-ended).
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 29),
    ("30s_60s", 30, 59),
    ("1m_3m", 60, 179),
    ("3m_10m", 180, 599),
    ("10m_30m", 600, 1799),
    ("30m", 1800, None),
]

# Step-length buckets in actions per session; exactly 60 steps is in 30_60.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 29),
    ("30_60", 30, 60),
    ("60", 61, None),
]

# Area tiers: areas not listed here are D_level.
AREA_LEVELS = {
    "华北": "A_level",
    "华东": "A_level",
    "华南": "B_level",
    "华中": "B_level",
    "西北": "C_level",
    "西南": "C_level",
}
DEFAULT_AREA_LEVEL = "D_level"

SELF_STATUS = "Self"
THIRD_PARTY_STATUS = "Third Party"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_action_time(col: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` with a one- or two-digit hour; anything else is NULL."""
    # the parser itself would also take an hour of three digits
    return F.when(col.rlike(r"^\d{4}-\d\d-\d\d \d{1,2}:\d\d:\d\d\z"), F.try_to_timestamp(col, F.lit(ACTION_TIME_PATTERN)))


def id_list(name: str) -> Column:
    """Split the comma list in column ``name`` into ``array<bigint>``.

    NULL or an empty string gives NULL; elements are trimmed and read as
    64-bit integers, and empty or non-integer elements are dropped while
    order and repeats are kept.  Built from one SQL expression, which is
    parsed once instead of assembled from many column calls.
    """
    c = f"`{name}`"
    return F.expr(
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE "
        f"filter(transform(filter(transform(split({c}, ','), e -> trim(e)), e -> e rlike '{_INTEGER_TEXT}'), "
        f"e -> try_cast(e AS BIGINT)), e -> e IS NOT NULL) END"
    )


def _bucket_sql(value: str, buckets) -> str:
    parts = []
    for name, low, high in buckets:
        cond = f"{value} >= {low}" if high is None else f"{value} BETWEEN {low} AND {high}"
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


def visit_bucket(seconds: str) -> Column:
    """Name of the visit-length bucket of column ``seconds``, NULL for zero seconds."""
    return F.expr(_bucket_sql(f"`{seconds}`", VISIT_BUCKETS))


def step_bucket(steps: str) -> Column:
    """Name of the step-length bucket of column ``steps``."""
    return F.expr(_bucket_sql(f"`{steps}`", STEP_BUCKETS))


def rounded_share(count: str, total: str) -> Column:
    """``count / total`` (column names) rounded half up to two decimals from the exact fraction.

    Integer arithmetic (``floor((200 n + t) / 2t) / 100``) avoids the binary
    rounding of ``round(n / t, 2)``; an empty total gives 0.0.
    """
    n, t = f"CAST(`{count}` AS BIGINT)", f"CAST(`{total}` AS BIGINT)"
    return F.expr(f"CASE WHEN {t} > 0 THEN ({n} * 200 + {t}) div ({t} * 2) / 100.0D ELSE 0.0D END")


def area_level(area: Column, levels: dict[str, str] | None = None) -> Column:
    """Tier of an area, compared exactly; unknown areas are ``D_level``."""
    levels = AREA_LEVELS if levels is None else levels
    expr = None
    for name, level in levels.items():
        cond = area == F.lit(name)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(DEFAULT_AREA_LEVEL))


def product_status(extend_info: Column) -> Column:
    """``Self`` when the JSON object's top-level ``product_status`` is 0 or "0".

    The text is parsed as a variant so that a number and a string are told
    apart: the number 0 (also written 0.0 or -0) and the string "0" mean own
    stock; anything else, a missing key, JSON null, broken JSON or NULL means
    a third-party seller.
    """
    parsed = F.try_parse_json(extend_info)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    status = F.try_variant_get(parsed, "$.product_status", "string")
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$.product_status", "variant"))
    is_number = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | kind.startswith("INT")
    is_zero = (is_number & (F.try_variant_get(parsed, "$.product_status", "double") == 0)) | (
        kind.startswith("STRING") & (status == "0")
    )
    return F.when(is_object & F.coalesce(is_zero, F.lit(False)), F.lit(SELF_STATUS)).otherwise(
        F.lit(THIRD_PARTY_STATUS)
    )


def normalized_keyword(keyword: Column) -> Column:
    """Trim surrounding blanks, fold inner runs of blanks to one space, lower-case."""
    collapsed = F.regexp_replace(keyword, r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def city_label(city_id: Column, city_name: Column) -> Column:
    """``<city_id>:<city_name>``, the label of a click's city."""
    return F.concat_ws(":", city_id.cast("string"), city_name)


def join_distinct_sorted(col: Column, sep: str = ",") -> Column:
    """Distinct strings of a group, sorted, joined by ``sep`` (an aggregate)."""
    return F.array_join(F.array_sort(F.collect_set(col)), sep)


def json_field(json_text: Column, field: str) -> Column:
    """A top-level JSON field as text (NULL when missing or the JSON is broken)."""
    return F.get_json_object(json_text, f"$.{field}")


def time_keys(ts: Column) -> list[Column]:
    """Reporting keys of a timestamp: ``yyyy-MM-dd_HH``, ``yyyyMMdd``,
    ``yyyyMMddHHmm`` and the formatted time ``yyyy-MM-dd HH:mm:ss``."""
    return [
        F.date_format(ts, "yyyy-MM-dd_HH").alias("date_hour"),
        F.date_format(ts, "yyyyMMdd").alias("date_key"),
        F.date_format(ts, "yyyyMMddHHmm").alias("minute_key"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("time_text"),
    ]


# Sketch size for approximate distinct counts: 2^14 buckets, relative
# standard error about 0.8%; small groups are counted exactly.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = DISTINCT_SKETCH_LG_K) -> Column:
    """Approximate distinct count (an aggregate) from a mergeable HLL sketch.

    The sketch keeps an exact list of hashed values while a group is small and
    switches to HLL buckets beyond that, so small groups come out exact and
    large ones stay within a few standard errors; merging partial sketches in
    any order gives the same estimate, whatever the partitioning.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
