"""Session reports over a folder of tables.

Each function takes ``(spark, base_dir)`` plus optional parameters and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import categories as cat
from clicklens.operators import sampling, sessions
from clicklens.operators.actions import actions_in_range
from clicklens.params import DEFAULT_PARAMS, TaskParams
from clicklens.plans import inputs
from clicklens.plans.workspace import materialize
from clicklens.plans.sql_common import (
    ACTIONS_CTE,
    COHORT_CTES,
    PAGE_RANGE,
    SESSION_RANGE,
    STEP_BUCKET_SQL,
    VISIT_BUCKET_SQL,
    events_cte,
    share_columns,
    summary_cte,
)

DEFAULT_TASK_ID = "adhoc"


def normalize_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed action table, one row per raw row."""
    return inputs.actions(spark, base_dir)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per session over all dates."""
    return sessions.session_summary(inputs.actions(spark, base_dir))


def session_users(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Summaries of the session date range with their user's attributes."""
    summary = sessions.range_summary(inputs.ranged_actions(spark, base_dir, params), params)
    return sessions.session_users(summary, inputs.users(spark, base_dir))


def session_cohort(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """The cohort of whole sessions selected by the task parameters."""
    return sessions.session_cohort(inputs.ranged_actions(spark, base_dir, params), inputs.users(spark, base_dir), params)


def session_stat_ratio(
    spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS, task_id: str = DEFAULT_TASK_ID
) -> DataFrame:
    """Session count and length/depth shares of the cohort, one row."""
    return sessions.session_stat_ratio(session_cohort(spark, base_dir, params), task_id)


def visit_length_histogram(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Cohort sessions per visit-length bucket, all nine present."""
    return sessions.visit_length_histogram(session_cohort(spark, base_dir, params))


def step_length_histogram(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Cohort sessions per step-length bucket, all six present."""
    return sessions.step_length_histogram(session_cohort(spark, base_dir, params))


def cohort_funnel_counts(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Sessions in range, with a known user, in the cohort, and of zero length."""
    return sessions.cohort_funnel_counts(
        inputs.ranged_actions(spark, base_dir, params), inputs.users(spark, base_dir), params
    )


def session_ratio_by_sex(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Length/depth shares within each stored value of the user's sex field."""
    return sessions.grouped_stat_ratio(session_cohort(spark, base_dir, params), "sex")


def session_stat_ratio_by_day(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily backfill: the cohort built from one action date at a time.

    Instead of one job per day, the summary is grouped by (date, session) so a
    session spread over two dates is summarized once per date, and every
    day's shares come out of one aggregate.
    """
    acts = inputs.ranged_actions(spark, base_dir, params)
    ranged = actions_in_range(acts, params.start_date, params.end_date, inclusive=False)
    per_day = (
        ranged.groupBy("date", "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            (F.unix_seconds(F.max("action_time")) - F.unix_seconds(F.min("action_time"))).alias("visit_length"),
            F.count(F.lit(1)).alias("step_length"),
            F.collect_set("search_keyword").alias("search_keywords"),
            F.collect_set("click_category_id").alias("click_category_ids"),
        )
    )
    users = inputs.users(spark, base_dir).select("user_id", *sessions.USER_COLUMNS)
    cohort = per_day.join(users, "user_id").where(sessions.cohort_predicate(params))
    return sessions.grouped_stat_ratio(cohort.withColumnRenamed("date", "day"), "day")


def sessions_per_hour(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Cohort sessions by UTC day and hour of their start."""
    return sampling.sessions_per_hour(session_cohort(spark, base_dir, params))


def sample_quotas(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per-hour quotas; the per-hour counts (at most 24 rows a day) are written
    once because the quota rule reads them twice (per hour and per day count)."""
    return sampling.sample_quotas(materialize(sessions_per_hour(spark, base_dir, params)), params.sample_budget)


def session_random_extract_from(cohort: DataFrame, params: TaskParams, task_id: str) -> DataFrame:
    """The sample over an already materialized cohort."""
    per_hour = materialize(sampling.sessions_per_hour(cohort))
    quotas = sampling.sample_quotas(per_hour, params.sample_budget)
    return sampling.sample_sessions(cohort, quotas, params.sample_seed, params.sample_budget, task_id)


def session_random_extract(
    spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS, task_id: str = DEFAULT_TASK_ID
) -> DataFrame:
    """The time-stratified sample of cohort sessions.  The cohort is written
    once to the shared checkpoint folder because both the quotas and the draw
    read it."""
    cohort = materialize(session_cohort(spark, base_dir, params))
    return session_random_extract_from(cohort, params, task_id)


def _cohort_events(spark, base_dir, params):
    acts = inputs.ranged_actions(spark, base_dir, params)
    return cat.cohort_category_events(acts, session_cohort(spark, base_dir, params), params)


def category_events(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """The cohort's click, order and payment events, one row each."""
    return _cohort_events(spark, base_dir, params)


def category_scorecard(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Clicks, orders and payments of every category the cohort touched."""
    return cat.category_scorecard(_cohort_events(spark, base_dir, params))


def top10_category(
    spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS, task_id: str = DEFAULT_TASK_ID
) -> DataFrame:
    """The cohort's leading categories by clicks, then orders, then payments."""
    score = cat.category_scorecard(_cohort_events(spark, base_dir, params))
    return cat.top_categories(score, params.top_categories, task_id)


def category_session_clicks(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """The cohort's clicks per (category, session)."""
    return cat.category_session_clicks(_cohort_events(spark, base_dir, params))


def top10_session_from(events: DataFrame, params: TaskParams, task_id: str) -> DataFrame:
    """The top sessions of the leading categories from a table of cohort events."""
    top = cat.top_categories(cat.category_scorecard(events), params.top_categories)
    return cat.top_sessions(cat.category_session_clicks(events), top, params.top_sessions, task_id)


def top10_session(
    spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS, task_id: str = DEFAULT_TASK_ID
) -> DataFrame:
    """For each leading category, its most-clicking cohort sessions, ranked."""
    # written out, as they are read for the categories and again for their sessions
    return top10_session_from(materialize(_cohort_events(spark, base_dir, params)), params, task_id)


def category_conversion_rates(spark: SparkSession, base_dir: str, params: TaskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per category over all sessions: clicks, orders, payments and their rates."""
    return cat.category_conversion_rates(inputs.ranged_actions(spark, base_dir, params), params)

# Reference SQL (DuckDB) for the reports above, with default parameters.

NORMALIZE_ACTIONS_SQL = f"WITH {ACTIONS_CTE} SELECT * FROM actions"

SESSION_SUMMARY_SQL = f"WITH {ACTIONS_CTE}, {summary_cte('summary', 'TRUE')} SELECT * FROM summary"

SESSION_USERS_SQL = f"WITH {COHORT_CTES} SELECT * FROM session_users"

SESSION_COHORT_SQL = f"WITH {COHORT_CTES} SELECT * FROM cohort"

SESSION_STAT_RATIO_SQL = f"""WITH {COHORT_CTES}
SELECT '{DEFAULT_TASK_ID}' AS task_id, count(*)::BIGINT AS session_count,
  {share_columns()}
FROM cohort"""

VISIT_LENGTH_HISTOGRAM_SQL = f"""WITH {COHORT_CTES},
names AS (SELECT * FROM (VALUES ('1s_3s'), ('4s_6s'), ('7s_9s'), ('10s_30s'), ('30s_60s'), ('1m_3m'),
                                ('3m_10m'), ('10m_30m'), ('30m')) AS t(bucket)),
counts AS (SELECT {VISIT_BUCKET_SQL} AS bucket, count(*) AS n FROM cohort GROUP BY 1)
SELECT names.bucket, coalesce(n, 0)::BIGINT AS session_count FROM names LEFT JOIN counts USING (bucket)"""

STEP_LENGTH_HISTOGRAM_SQL = f"""WITH {COHORT_CTES},
names AS (SELECT * FROM (VALUES ('1_3'), ('4_6'), ('7_9'), ('10_30'), ('30_60'), ('60')) AS t(bucket)),
counts AS (SELECT {STEP_BUCKET_SQL} AS bucket, count(*) AS n FROM cohort GROUP BY 1)
SELECT names.bucket, coalesce(n, 0)::BIGINT AS session_count FROM names LEFT JOIN counts USING (bucket)"""

COHORT_FUNNEL_COUNTS_SQL = f"""WITH {COHORT_CTES}
SELECT (SELECT count(*) FROM range_summary)::BIGINT AS range_sessions,
       (SELECT count(*) FROM session_users)::BIGINT AS known_user_sessions,
       (SELECT count(*) FROM cohort)::BIGINT AS cohort_sessions,
       (SELECT count(*) FROM cohort WHERE visit_length = 0)::BIGINT AS zero_length_sessions"""

SESSION_RATIO_BY_SEX_SQL = f"""WITH {COHORT_CTES}
SELECT sex, count(*)::BIGINT AS session_count,
  {share_columns()}
FROM cohort GROUP BY sex"""

SESSION_STAT_RATIO_BY_DAY_SQL = f"""WITH {ACTIONS_CTE},
{summary_cte('day_summary', SESSION_RANGE, 'date, session_id')},
day_cohort AS (
  SELECT s.* FROM day_summary s JOIN user_info u USING (user_id) WHERE u.age BETWEEN 20 AND 50
)
SELECT date AS day, count(*)::BIGINT AS session_count,
  {share_columns()}
FROM day_cohort GROUP BY date"""

SESSIONS_PER_HOUR_SQL = f"""WITH {COHORT_CTES}
SELECT CAST(start_time AS DATE) AS day, hour(start_time)::INTEGER AS hour, count(*)::BIGINT AS session_count
FROM cohort GROUP BY ALL"""

SAMPLE_QUOTAS_SQL = f"""WITH {COHORT_CTES},
per_hour AS (
  SELECT CAST(start_time AS DATE) AS day, hour(start_time)::INTEGER AS hour, count(*) AS n_h FROM cohort GROUP BY ALL
),
days AS (SELECT count(DISTINCT day) AS d FROM per_hour),
with_day AS (SELECT *, sum(n_h) OVER (PARTITION BY day) AS n_d FROM per_hour)
SELECT day, hour, n_h::BIGINT AS hour_sessions, n_d::BIGINT AS day_sessions,
  least(n_h, (n_h * (100 // (SELECT d FROM days))) // n_d + 1)::BIGINT AS quota
FROM with_day"""

_COHORT_EVENTS = f"""{COHORT_CTES},
cohort_actions AS (
  SELECT a.* FROM actions a
  WHERE a.action_time IS NOT NULL AND a.{SESSION_RANGE.replace(' AND ', ' AND a.')}
    AND a.session_id IN (SELECT session_id FROM cohort)
),
{events_cte('events', 'cohort_actions')},
scorecard AS (
  SELECT category_id,
    count(*) FILTER (WHERE kind = 'click')::BIGINT AS click_count,
    count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_count,
    count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pay_count
  FROM events GROUP BY category_id
),
top AS (
  SELECT * FROM scorecard
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC LIMIT 10
),
session_clicks AS (
  SELECT category_id, session_id, count(*)::BIGINT AS click_count FROM events WHERE kind = 'click' GROUP BY ALL
)"""

CATEGORY_EVENTS_SQL = f"WITH {_COHORT_EVENTS} SELECT session_id, category_id, kind FROM events"

CATEGORY_SCORECARD_SQL = f"WITH {_COHORT_EVENTS} SELECT * FROM scorecard"

TOP10_CATEGORY_SQL = f"""WITH {_COHORT_EVENTS}
SELECT '{DEFAULT_TASK_ID}' AS task_id, category_id, click_count, order_count, pay_count FROM top"""

CATEGORY_SESSION_CLICKS_SQL = f"WITH {_COHORT_EVENTS} SELECT * FROM session_clicks"

TOP10_SESSION_SQL = f"""WITH {_COHORT_EVENTS},
ranked AS (
  SELECT category_id, session_id, click_count,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id ASC)::INTEGER AS order_rn
  FROM session_clicks WHERE category_id IN (SELECT category_id FROM top)
)
SELECT '{DEFAULT_TASK_ID}' AS task_id, category_id, order_rn, session_id, click_count FROM ranked WHERE order_rn <= 10"""

CATEGORY_CONVERSION_RATES_SQL = f"""WITH {ACTIONS_CTE},
ranged AS (SELECT * FROM actions WHERE {PAGE_RANGE}),
{events_cte('events', 'ranged', keep='')},
score AS (
  SELECT category_id,
    count(*) FILTER (WHERE kind = 'click')::BIGINT AS click_count,
    count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_count,
    count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pay_count
  FROM events GROUP BY category_id
)
SELECT *, CASE WHEN click_count > 0 THEN order_count / click_count END AS order_rate,
          CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_rate
FROM score"""
