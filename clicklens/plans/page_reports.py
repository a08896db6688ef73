"""Page-flow reports over a folder of tables (inclusive date range)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import pages
from clicklens.operators.actions import actions_in_range
from clicklens.operators.categories import cohort_actions
from clicklens.params import DEFAULT_PARAMS, TaskParams
from clicklens.plans import inputs
from clicklens.plans.session_reports import DEFAULT_TASK_ID, session_cohort
from clicklens.plans.sql_common import ACTIONS_CTE, COHORT_CTES, PAGE_RANGE, SESSION_RANGE


def _ranged(spark, base_dir, params):
    return actions_in_range(inputs.ranged_actions(spark, base_dir, params), params.start_date, params.end_date, inclusive=True)


def page_transitions(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Page-to-page hops of each session in time order."""
    return pages.page_transitions(_ranged(spark, base_dir, params))


def page_hop_counts(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Hops matching each step of the target page path."""
    return pages.page_hop_counts(_ranged(spark, base_dir, params), params.target_page_flow)


def entry_page_views(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Actions on the first page of the target path."""
    return pages.entry_page_views(_ranged(spark, base_dir, params), params.target_page_flow)


def page_split_ratio(
    spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS, task_id: str = DEFAULT_TASK_ID
) -> DataFrame:
    """One-hop conversion rates along the target page path."""
    return pages.page_split_ratio(_ranged(spark, base_dir, params), params.target_page_flow, task_id)


def page_split_ratio_by_day(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Page-path conversion rates computed per action date."""
    return pages.page_split_ratio_by_day(_ranged(spark, base_dir, params), params.target_page_flow)


def page_split_ratio_by_area(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Page-path conversion rates per area of the action's city."""
    return pages.page_split_ratio_by_area(
        _ranged(spark, base_dir, params), inputs.cities(spark, base_dir), params.target_page_flow
    )


def cohort_page_split_ratio(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Page conversion over the cohort's sessions only (session date range)."""
    acts = cohort_actions(inputs.ranged_actions(spark, base_dir, params), session_cohort(spark, base_dir, params), params)
    return pages.page_split_ratio(acts, params.target_page_flow)


def page_transition_matrix(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Every hop count and its share of the hops leaving the same page."""
    return pages.page_transition_matrix(pages.page_transitions(_ranged(spark, base_dir, params)))


def landing_page_counts(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Sessions by the page of their first action."""
    return pages.landing_page_counts(_ranged(spark, base_dir, params))


def exit_page_rates(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per page: views, sessions ending on it and their ratio."""
    return pages.exit_page_rates(_ranged(spark, base_dir, params))


def session_page_paths(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """The page path of each session in time order."""
    return pages.session_page_paths(_ranged(spark, base_dir, params))

# Reference SQL (DuckDB) for the reports above, with default parameters.

_PATH_STEPS = "steps AS (SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)) AS t(step, from_page, to_page))"


def _transitions(src: str, part: str = "session_id") -> str:
    return f"""ordered AS (
  SELECT {part}, page_id,
    row_number() OVER (PARTITION BY {part} ORDER BY action_time, page_id) AS seq,
    lead(page_id) OVER (PARTITION BY {part} ORDER BY action_time, page_id) AS next_page
  FROM {src}
),
transitions AS (
  SELECT {part}, seq::INTEGER AS seq, page_id AS from_page, next_page AS to_page FROM ordered WHERE next_page IS NOT NULL
)"""


_RANGED = f"ranged AS (SELECT * FROM actions WHERE action_time IS NOT NULL AND {PAGE_RANGE})"


def _ratio_sql(src: str) -> str:
    return f"""{_transitions(src)},
{_PATH_STEPS},
hops AS (
  SELECT s.step, s.from_page, s.to_page, count(t.seq) AS hop_count
  FROM steps s LEFT JOIN transitions t ON t.from_page = s.from_page AND t.to_page = s.to_page
  GROUP BY ALL
),
entry AS (SELECT count(*) FILTER (WHERE page_id = 1) AS views FROM {src}),
ratios AS (
  SELECT step, from_page || '_' || to_page AS page_split,
    CASE WHEN step = 1 THEN (CASE WHEN (SELECT views FROM entry) > 0 THEN hop_count / (SELECT views FROM entry) END)
         ELSE (CASE WHEN lag(hop_count) OVER (ORDER BY step) > 0 THEN hop_count / lag(hop_count) OVER (ORDER BY step) END)
    END AS ratio
  FROM hops
)"""


PAGE_TRANSITIONS_SQL = f"WITH {ACTIONS_CTE}, {_RANGED}, {_transitions('ranged')} SELECT * FROM transitions"

PAGE_HOP_COUNTS_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}, {_transitions('ranged')}, {_PATH_STEPS}
SELECT s.step::INTEGER AS step, s.from_page::BIGINT AS from_page, s.to_page::BIGINT AS to_page, count(t.seq)::BIGINT AS hop_count
FROM steps s LEFT JOIN transitions t ON t.from_page = s.from_page AND t.to_page = s.to_page GROUP BY ALL"""

ENTRY_PAGE_VIEWS_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}
SELECT 1::BIGINT AS page_id, count(*) FILTER (WHERE page_id = 1)::BIGINT AS view_count FROM ranged"""

PAGE_SPLIT_RATIO_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}, {_ratio_sql('ranged')}
SELECT '{DEFAULT_TASK_ID}' AS task_id, page_split, ratio FROM ratios"""

COHORT_PAGE_SPLIT_RATIO_SQL = f"""WITH {COHORT_CTES},
cohort_actions AS (
  SELECT * FROM actions WHERE action_time IS NOT NULL AND {SESSION_RANGE}
    AND session_id IN (SELECT session_id FROM cohort)
),
{_ratio_sql('cohort_actions')}
SELECT page_split, ratio FROM ratios"""

PAGE_SPLIT_RATIO_BY_DAY_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}, {_transitions('ranged', 'date, session_id')}, {_PATH_STEPS},
days AS (SELECT date, count(*) FILTER (WHERE page_id = 1) AS views FROM ranged GROUP BY date),
matched AS (
  SELECT t.date, s.step, count(*) AS n FROM transitions t
  JOIN steps s ON t.from_page = s.from_page AND t.to_page = s.to_page GROUP BY ALL
),
hops AS (
  SELECT d.date, s.step, s.from_page, s.to_page, d.views, coalesce(m.n, 0) AS hop_count
  FROM days d CROSS JOIN steps s LEFT JOIN matched m ON m.date = d.date AND m.step = s.step
)
SELECT date AS day, from_page || '_' || to_page AS page_split,
  CASE WHEN step = 1 THEN (CASE WHEN views > 0 THEN hop_count / views END)
       ELSE (CASE WHEN lag(hop_count) OVER (PARTITION BY date ORDER BY step) > 0
                  THEN hop_count / lag(hop_count) OVER (PARTITION BY date ORDER BY step) END) END AS ratio
FROM hops"""

PAGE_TRANSITION_MATRIX_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}, {_transitions('ranged')},
counts AS (SELECT from_page, to_page, count(*)::BIGINT AS hop_count FROM transitions GROUP BY ALL)
SELECT *, hop_count / sum(hop_count) OVER (PARTITION BY from_page) AS share FROM counts"""

LANDING_PAGE_COUNTS_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED},
firsts AS (SELECT session_id, arg_min(page_id, (action_time, page_id)) AS page_id FROM ranged GROUP BY session_id)
SELECT page_id, count(*)::BIGINT AS session_count FROM firsts GROUP BY page_id"""

EXIT_PAGE_RATES_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED},
lasts AS (SELECT session_id, arg_max(page_id, (action_time, page_id)) AS page_id FROM ranged GROUP BY session_id),
exits AS (SELECT page_id, count(*) AS exit_count FROM lasts GROUP BY page_id),
views AS (SELECT page_id, count(*) AS view_count FROM ranged GROUP BY page_id)
SELECT v.page_id, v.view_count::BIGINT AS view_count, coalesce(e.exit_count, 0)::BIGINT AS exit_count,
  coalesce(e.exit_count, 0) / v.view_count AS exit_rate
FROM views v LEFT JOIN exits e USING (page_id)"""

SESSION_PAGE_PATHS_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages, count(*)::INTEGER AS path_length
FROM ranged GROUP BY session_id"""

PAGE_SPLIT_RATIO_BY_AREA_SQL = f"""WITH {ACTIONS_CTE}, {_RANGED}, {_PATH_STEPS},
paired AS (
  SELECT city_id, page_id,
    lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, city_id NULLS FIRST) AS next_page
  FROM ranged
),
placed AS (SELECT area, page_id, next_page FROM paired JOIN city_info USING (city_id)),
hops AS (
  SELECT area, step, from_page, to_page,
    count(*) FILTER (WHERE page_id = from_page AND next_page = to_page) AS hop_count,
    count(*) FILTER (WHERE page_id = 1) AS views
  FROM placed CROSS JOIN steps GROUP BY ALL
),
based AS (
  SELECT *, CASE WHEN step = 1 THEN views ELSE lag(hop_count) OVER (PARTITION BY area ORDER BY step) END AS base
  FROM hops
)
SELECT area, from_page || '_' || to_page AS page_split, CASE WHEN base > 0 THEN hop_count / base END AS ratio
FROM based"""
