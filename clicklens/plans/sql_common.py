"""Shared fragments of the reference SQL (DuckDB dialect) that the test suite
runs over the same tables to check the Spark plans.

The fragments are common table expressions over the raw tables registered as
views under their own names; each report module composes them into one
statement per report.
"""

from __future__ import annotations

from clicklens.functions.columns import AREA_LEVELS, STEP_BUCKETS, VISIT_BUCKETS


def _id_list(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL ELSE "
        f"list_transform(list_filter(list_transform(string_split({col}, ','), lambda e: trim(e)), "
        f"lambda e: regexp_full_match(e, '[+-]?[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL), "
        f"lambda e: CAST(e AS BIGINT)) END"
    )


# The typed action table.
ACTIONS_CTE = f"""actions AS (
  SELECT
    TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS date,
    user_id, session_id, page_id,
    CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
    NULLIF(search_keyword, '') AS search_keyword,
    NULLIF(click_category_id, -1) AS click_category_id,
    NULLIF(click_product_id, -1) AS click_product_id,
    {_id_list('order_category_ids')} AS order_category_ids,
    {_id_list('order_product_ids')} AS order_product_ids,
    {_id_list('pay_category_ids')} AS pay_category_ids,
    {_id_list('pay_product_ids')} AS pay_product_ids,
    city_id
  FROM user_visit_action
)"""

SESSION_RANGE = "date > DATE '2026-05-01' AND date < DATE '2026-05-28'"
PAGE_RANGE = "date BETWEEN DATE '2026-05-01' AND DATE '2026-05-28'"


def summary_cte(name: str, where: str, group: str = "session_id") -> str:
    """Session summaries of the actions matching ``where``."""
    return f"""{name} AS (
  SELECT {group},
    min(user_id) AS user_id,
    min(action_time) AS start_time,
    max(action_time) AS end_time,
    date_diff('second', min(action_time), max(action_time))::BIGINT AS visit_length,
    count(*)::BIGINT AS step_length,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []) AS click_category_ids
  FROM actions
  WHERE action_time IS NOT NULL AND ({where})
  GROUP BY {group}
)"""


COHORT_CTES = f"""{ACTIONS_CTE},
{summary_cte('range_summary', SESSION_RANGE)},
session_users AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex
  FROM range_summary s JOIN user_info u USING (user_id)
),
cohort AS (SELECT * FROM session_users WHERE age BETWEEN 20 AND 50)"""


def _bucket_case(value: str, buckets) -> str:
    parts = []
    for name, low, high in buckets:
        cond = f"{value} >= {low}" if high is None else f"{value} BETWEEN {low} AND {high}"
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


VISIT_BUCKET_SQL = _bucket_case("visit_length", VISIT_BUCKETS)
STEP_BUCKET_SQL = _bucket_case("step_length", STEP_BUCKETS)


def share_columns(total: str = "count(*)") -> str:
    """The fifteen rounded shares over the rows of a group."""

    def share(cond: str) -> str:
        n = f"count(*) FILTER (WHERE {cond})"
        return f"CASE WHEN {total} > 0 THEN ((200 * {n} + {total}) // (2 * {total})) / 100.0 ELSE 0.0 END"

    cols = [
        f"{share(f'{VISIT_BUCKET_SQL} = {chr(39)}{name}{chr(39)}')} AS visit_length_{name}_ratio"
        for name, _, _ in VISIT_BUCKETS
    ] + [
        f"{share(f'{STEP_BUCKET_SQL} = {chr(39)}{name}{chr(39)}')} AS step_length_{name}_ratio"
        for name, _, _ in STEP_BUCKETS
    ]
    return ",\n  ".join(cols)


AREA_LEVEL_SQL = (
    "CASE "
    + " ".join(f"WHEN area = '{area}' THEN '{level}'" for area, level in AREA_LEVELS.items())
    + " ELSE 'D_level' END"
)

PRODUCT_STATUS_SQL = """CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT'
      AND (
        (json_type(extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         AND CAST(json_extract(extend_info, '$.product_status') AS DOUBLE) = 0)
        OR (json_type(extend_info, '$.product_status') = 'VARCHAR'
         AND json_extract_string(extend_info, '$.product_status') = '0'))
    THEN 'Self' ELSE 'Third Party' END"""

# Category events of the actions in ``src``: one row per click, ordered and paid category.
def events_cte(name: str, src: str, keep: str = "session_id") -> str:
    """A CTE of the category events (click, order, pay) of the actions in ``src``."""
    keep_sel = f"{keep}, " if keep else ""
    return f"""{name} AS (
  SELECT {keep_sel}click_category_id AS category_id, 'click' AS kind FROM {src} WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT {keep_sel}unnest(order_category_ids) AS category_id, 'order' AS kind FROM {src} WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT {keep_sel}unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM {src} WHERE pay_category_ids IS NOT NULL
)"""


_INT = "'[+-]?[0-9]+'"

# Valid ad clicks with their feed batch, and the bans and accepted clicks.
CLICKS_CTES = f"""log AS (
  SELECT record_id, arrival_time, line, string_split(line, ' ') AS f FROM ad_click_log
),
clicks AS (
  SELECT record_id,
    CAST(floor((epoch_us(arrival_time) - epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00')) / 5000000.0) AS BIGINT) AS batch_id,
    make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS event_time,
    CAST(make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS DATE) AS date,
    hour(make_timestamp(CAST(f[1] AS BIGINT) * 1000)) AS hour,
    minute(make_timestamp(CAST(f[1] AS BIGINT) * 1000)) AS minute,
    f[2] AS province, f[3] AS city,
    CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
    arrival_time
  FROM log
  WHERE line IS NOT NULL AND len(f) = 5
    AND regexp_full_match(f[1], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND f[2] <> '' AND f[3] <> ''
    AND regexp_full_match(f[4], {_INT}) AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], {_INT}) AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
per_batch AS (
  SELECT user_id, date, ad_id, batch_id, count(*) AS clicks FROM clicks GROUP BY ALL
),
running AS (
  SELECT *, sum(clicks) OVER (PARTITION BY user_id, date, ad_id ORDER BY batch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM per_batch
),
bans AS (
  SELECT user_id, min(batch_id)::BIGINT AS banned_batch FROM running WHERE cum > 100 GROUP BY user_id
),
accepted AS (
  SELECT c.* FROM clicks c LEFT JOIN bans b USING (user_id)
  WHERE b.banned_batch IS NULL OR c.batch_id <= b.banned_batch
)"""
