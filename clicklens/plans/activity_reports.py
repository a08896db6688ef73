"""Whole-table activity, quality and approximate-reach reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import activity, quality, sessions, visits
from clicklens.plans import inputs
from clicklens.sources.tables import read_table
from clicklens.plans.sql_common import ACTIONS_CTE, summary_cte


def hourly_action_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions of each kind, distinct sessions and users per UTC hour of action time."""
    return activity.hourly_action_volume(inputs.actions(spark, base_dir))


def user_session_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sessions, actions of each kind, visit seconds, first and last activity."""
    acts = inputs.actions(spark, base_dir)
    return activity.user_session_profile(acts, sessions.session_summary(acts))


def keyword_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches, sessions and users per keyword, case and spacing variants merged."""
    return activity.keyword_session_counts(inputs.actions(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users active again each number of days after their first active day."""
    return activity.user_retention(inputs.actions(spark, base_dir).where("action_time IS NOT NULL"))


def user_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits: actions with no pause of more than 30 minutes between them."""
    return visits.user_visits(inputs.actions(spark, base_dir).where("action_time IS NOT NULL"))


def search_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword: searches, and those that lead to a click, an order or a payment."""
    return visits.search_conversion(inputs.actions(spark, base_dir).where("action_time IS NOT NULL"))


def approx_distinct_sessions_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact views and sketched distinct sessions and users per (date, page)."""
    return activity.approx_distinct_sessions_per_page(inputs.actions(spark, base_dir))


def approx_visit_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session count and approximate p50/p90/p99 visit length per day of session start."""
    return activity.approx_visit_length_quantiles(sessions.session_summary(inputs.actions(spark, base_dir)))


def actions_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation counts of the raw action table per load date."""
    raw = read_table(spark, base_dir, "user_visit_action")
    return quality.actions_data_quality(raw, inputs.users(spark, base_dir), inputs.cities(spark, base_dir))

# Reference SQL (DuckDB) for the exact reports above.

_KINDS = """count(*) FILTER (WHERE search_keyword IS NOT NULL)::BIGINT AS search_count,
  count(*) FILTER (WHERE click_category_id IS NOT NULL)::BIGINT AS click_count,
  count(*) FILTER (WHERE order_category_ids IS NOT NULL)::BIGINT AS order_count,
  count(*) FILTER (WHERE pay_category_ids IS NOT NULL)::BIGINT AS pay_count"""

HOURLY_ACTION_VOLUME_SQL = f"""WITH {ACTIONS_CTE}
SELECT CAST(action_time AS DATE) AS day, hour(action_time)::INTEGER AS hour, count(*)::BIGINT AS action_count,
  {_KINDS},
  count(DISTINCT session_id)::BIGINT AS session_count, count(DISTINCT user_id)::BIGINT AS user_count
FROM actions WHERE action_time IS NOT NULL GROUP BY ALL"""

USER_SESSION_PROFILE_SQL = f"""WITH {ACTIONS_CTE}, {summary_cte('summary', 'TRUE')},
per_user AS (
  SELECT user_id, count(*) AS action_count, {_KINDS},
    min(action_time) AS first_seen, max(action_time) AS last_seen
  FROM actions WHERE action_time IS NOT NULL GROUP BY user_id
),
sessions AS (SELECT user_id, count(*) AS session_count, sum(visit_length) AS total FROM summary GROUP BY user_id)
SELECT coalesce(p.user_id, s.user_id) AS user_id,
  coalesce(s.session_count, 0)::BIGINT AS session_count, coalesce(p.action_count, 0)::BIGINT AS action_count,
  coalesce(p.search_count, 0)::BIGINT AS search_count, coalesce(p.click_count, 0)::BIGINT AS click_count,
  coalesce(p.order_count, 0)::BIGINT AS order_count, coalesce(p.pay_count, 0)::BIGINT AS pay_count,
  coalesce(s.total, 0)::BIGINT AS total_visit_seconds, p.first_seen, p.last_seen
FROM per_user p FULL JOIN sessions s ON p.user_id = s.user_id"""

KEYWORD_SESSION_COUNTS_SQL = f"""WITH {ACTIONS_CTE},
kw AS (
  SELECT lower(regexp_replace(regexp_replace(search_keyword, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS keyword,
    session_id, user_id
  FROM actions WHERE search_keyword IS NOT NULL
)
SELECT keyword, count(*)::BIGINT AS search_count, count(DISTINCT session_id)::BIGINT AS session_count,
  count(DISTINCT user_id)::BIGINT AS user_count
FROM kw WHERE keyword <> '' GROUP BY keyword"""

USER_VISITS_SQL = f"""WITH {ACTIONS_CTE},
gaps AS (
  SELECT user_id, session_id, action_time,
    coalesce(action_time - lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time) > INTERVAL 30 MINUTE, TRUE) AS starts
  FROM actions WHERE action_time IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY action_time)::INTEGER AS visit_no FROM gaps
)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
  date_diff('second', min(action_time), max(action_time))::BIGINT AS visit_length,
  count(*)::BIGINT AS action_count, count(DISTINCT session_id)::BIGINT AS session_count
FROM numbered GROUP BY user_id, visit_no"""

SEARCH_CONVERSION_SQL = f"""WITH {ACTIONS_CTE},
timed AS (
  SELECT row_number() OVER () AS id, *,
    lower(regexp_replace(regexp_replace(search_keyword, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS keyword
  FROM actions WHERE action_time IS NOT NULL
),
searches AS (SELECT id, session_id, action_time, keyword FROM timed WHERE keyword <> ''),
ends AS (
  SELECT s.id, min(n.action_time) AS next_time
  FROM searches s JOIN searches n ON n.session_id = s.session_id AND n.action_time > s.action_time GROUP BY s.id
),
outcomes AS (
  SELECT s.id, s.keyword, bool_or(t.click_category_id IS NOT NULL) AS clicked,
    bool_or(t.order_category_ids IS NOT NULL) AS ordered, bool_or(t.pay_category_ids IS NOT NULL) AS paid
  FROM searches s LEFT JOIN ends e USING (id) JOIN timed t ON t.session_id = s.session_id
    AND t.action_time >= s.action_time AND (e.next_time IS NULL OR t.action_time < e.next_time)
  GROUP BY s.id, s.keyword
)
SELECT keyword, count(*)::BIGINT AS search_count, count_if(clicked)::BIGINT AS clicked_searches,
  count_if(ordered)::BIGINT AS ordered_searches, count_if(paid)::BIGINT AS paid_searches,
  count_if(ordered) / count(*) AS order_rate
FROM outcomes GROUP BY keyword"""

USER_RETENTION_SQL = f"""WITH {ACTIONS_CTE},
days AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM actions WHERE action_time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS cohort_size FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS day_number, cohort_size::BIGINT AS cohort_size,
  count(*)::BIGINT AS active_users, count(*) / cohort_size AS retention_rate
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day, cohort_size"""

ACTIONS_DATA_QUALITY_SQL = f"""WITH {ACTIONS_CTE},
raw AS (
  SELECT v.*,
    CASE WHEN regexp_full_match(v.action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_STRPTIME(v.action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
    v.user_id IN (SELECT user_id FROM user_info) AS known_user,
    coalesce(v.city_id IN (SELECT city_id FROM city_info), FALSE) AS known_city
  FROM user_visit_action v
),
dups AS (
  SELECT date, sum(n - 1) AS repeated FROM (
    SELECT date, count(*) AS n FROM user_visit_action GROUP BY ALL
  ) GROUP BY date
)
SELECT date, count(*)::BIGINT AS row_count,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM user_visit_action u WHERE u.date IS NOT DISTINCT FROM raw.date
     GROUP BY u.date, u.user_id, u.session_id, u.page_id, u.action_time, u.search_keyword, u.click_category_id,
              u.click_product_id, u.order_category_ids, u.order_product_ids, u.pay_category_ids, u.pay_product_ids, u.city_id))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE ts IS NULL)::BIGINT AS bad_time_rows,
  count(*) FILTER (WHERE NOT coalesce(known_user, FALSE))::BIGINT AS unknown_user_rows,
  count(*) FILTER (WHERE NOT known_city)::BIGINT AS unknown_city_rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND strftime(ts, '%Y-%m-%d') <> date)::BIGINT AS misfiled_rows
FROM raw GROUP BY date"""
