"""Ad-feed reports computed over the whole log as one batch.

They give exactly what the stream job keeps current, because the ban rule is
evaluated per 5-second batch from cumulative counts (see
``clicklens.operators.ads``), however the records are grouped into Spark
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import ads
from clicklens.plans import inputs
from clicklens.plans.workspace import materialize
from clicklens.plans.sql_common import CLICKS_CTES


def parse_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks of every valid log line, with feed batch and UTC reporting keys."""
    return ads.parse_ad_clicks(inputs.ad_log(spark, base_dir))


def _clicks_and_bans(spark, base_dir, threshold=ads.CLICK_THRESHOLD):
    clicks = ads.parse_ad_clicks(inputs.ad_log(spark, base_dir))
    # written out, the bans have a known size: Spark broadcasts them or splits a heavy user
    return clicks, materialize(ads.ad_blacklist(clicks, threshold))


def accepted_clicks(spark: SparkSession, base_dir: str, threshold: int = ads.CLICK_THRESHOLD) -> DataFrame:
    """Valid clicks minus those of banned users after their ban batch."""
    clicks, bans = _clicks_and_bans(spark, base_dir, threshold)
    return ads.accepted_clicks(clicks, bans)


def province_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per (day, province, ad) over the whole log."""
    acc = accepted_clicks(spark, base_dir)
    return acc.groupBy("date", "province", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def ad_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (day, ad): accepted clicks, distinct users and distinct provinces."""
    return ads.ad_daily_totals(accepted_clicks(spark, base_dir))


def ad_province_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad's share of its (day, province) accepted clicks."""
    return ads.ad_province_share(province_ad_clicks(spark, base_dir))


def blacklist_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: valid, accepted and dropped clicks and users with dropped clicks."""
    clicks, bans = _clicks_and_bans(spark, base_dir)
    return ads.blacklist_impact(clicks, bans)


def ad_click_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks per arrival day and lateness band, with the largest lateness."""
    return ads.ad_click_lateness(ads.parse_ad_clicks(inputs.ad_log(spark, base_dir), keep_arrival=True))


def ad_ban_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every ban, the (day, ad) counts that went over the threshold."""
    clicks, bans = _clicks_and_bans(spark, base_dir)
    return ads.ad_ban_reasons(clicks, bans)


def ad_click_trend_last_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute accepted clicks of each ad in the hour ending at the latest accepted click."""
    trend = materialize(ads.ad_click_trend(accepted_clicks(spark, base_dir)))
    return ads.trend_last_hour(trend, ads.latest_minute(trend))


def approx_distinct_users_per_ad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct users per (day, ad) over all valid clicks."""
    return ads.approx_distinct_users_per_ad(ads.parse_ad_clicks(inputs.ad_log(spark, base_dir)))


def ad_user_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (day, user): accepted clicks, distinct ads, and whether that day led to a ban."""
    clicks, bans = _clicks_and_bans(spark, base_dir)
    return ads.ad_user_daily_profile(clicks, materialize(bans))


def ad_blacklist_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blacklist computed over the whole log at once."""
    return _clicks_and_bans(spark, base_dir)[1]

# Reference SQL (DuckDB) for the reports above and the stream's final tables.

PARSE_AD_CLICKS_SQL = f"""WITH {CLICKS_CTES}
SELECT record_id, batch_id, event_time, date, hour::INTEGER AS hour, minute::INTEGER AS minute, province, city, user_id, ad_id
FROM clicks"""

AD_CLICK_REJECTS_SQL = f"""WITH {CLICKS_CTES}
SELECT record_id, timezone('UTC', arrival_time) AS arrival_time, line FROM ad_click_log
WHERE record_id NOT IN (SELECT record_id FROM clicks)"""

AD_BLACKLIST_SQL = f"WITH {CLICKS_CTES} SELECT user_id, banned_batch FROM bans"

AD_USER_CLICK_COUNT_SQL = f"""WITH {CLICKS_CTES}
SELECT date, user_id, ad_id, count(*)::BIGINT AS click_count FROM accepted GROUP BY ALL"""

AD_STAT_SQL = f"""WITH {CLICKS_CTES}
SELECT date, province, city, ad_id, count(*)::BIGINT AS click_count FROM accepted GROUP BY ALL"""

PROVINCE_AD_CLICKS_SQL = f"""WITH {CLICKS_CTES}
SELECT date, province, ad_id, count(*)::BIGINT AS click_count FROM accepted GROUP BY ALL"""

AD_PROVINCE_TOP3_SQL = f"""WITH {CLICKS_CTES},
totals AS (SELECT date, province, ad_id, count(*)::BIGINT AS click_count FROM accepted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id ASC) AS rn FROM totals)
SELECT date, province, ad_id, click_count FROM ranked WHERE rn <= 3"""

AD_CLICK_TREND_SQL = f"""WITH {CLICKS_CTES}
SELECT date, hour::INTEGER AS hour, minute::INTEGER AS minute, ad_id, count(*)::BIGINT AS click_count
FROM accepted GROUP BY ALL"""

AD_CITY_CLICK_TOTALS_SQL = f"""WITH {CLICKS_CTES}
SELECT date, province, city, ad_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY ALL"""

AD_DAILY_TOTALS_SQL = f"""WITH {CLICKS_CTES}
SELECT date, ad_id, count(*)::BIGINT AS click_count, count(DISTINCT user_id)::BIGINT AS user_count,
  count(DISTINCT province)::BIGINT AS province_count
FROM accepted GROUP BY ALL"""

AD_PROVINCE_SHARE_SQL = f"""WITH {CLICKS_CTES},
totals AS (SELECT date, province, ad_id, count(*)::BIGINT AS click_count FROM accepted GROUP BY ALL)
SELECT *, click_count / sum(click_count) OVER (PARTITION BY date, province) AS share FROM totals"""

BLACKLIST_IMPACT_SQL = f"""WITH {CLICKS_CTES},
flagged AS (
  SELECT c.*, (b.banned_batch IS NOT NULL AND c.batch_id > b.banned_batch) AS dropped
  FROM clicks c LEFT JOIN bans b USING (user_id)
)
SELECT date, count(*)::BIGINT AS valid_clicks, count(*) FILTER (WHERE NOT dropped)::BIGINT AS accepted_clicks,
  count(*) FILTER (WHERE dropped)::BIGINT AS dropped_clicks,
  count(DISTINCT user_id) FILTER (WHERE dropped)::BIGINT AS banned_users
FROM flagged GROUP BY date"""

AD_CLICK_LATENESS_SQL = f"""WITH {CLICKS_CTES},
late AS (
  SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_day,
    epoch_ms(arrival_time) - epoch_ms(event_time) AS ms
  FROM clicks
)
SELECT arrival_day,
  CASE WHEN ms < 0 THEN 'early' WHEN ms < 1000 THEN 'lt_1s' WHEN ms < 60000 THEN 'lt_1m'
       WHEN ms < 3600000 THEN 'lt_1h' ELSE 'ge_1h' END AS band,
  count(*)::BIGINT AS click_count, max(ms)::BIGINT AS max_lateness_ms
FROM late GROUP BY ALL"""

AD_BAN_REASONS_SQL = f"""WITH {CLICKS_CTES},
upto AS (
  SELECT p.user_id, b.banned_batch, p.date, p.ad_id, sum(p.clicks)::BIGINT AS click_count
  FROM per_batch p JOIN bans b USING (user_id) WHERE p.batch_id <= b.banned_batch GROUP BY ALL
)
SELECT * FROM upto WHERE click_count > 100"""

AD_USER_DAILY_PROFILE_SQL = f"""WITH {CLICKS_CTES},
reasons AS (
  SELECT p.user_id, p.date, p.ad_id, sum(p.clicks) AS n
  FROM per_batch p JOIN bans b USING (user_id) WHERE p.batch_id <= b.banned_batch GROUP BY ALL
)
SELECT date, user_id, count(*)::BIGINT AS click_count, count(DISTINCT ad_id)::BIGINT AS ad_count,
  (date, user_id) IN (SELECT (date, user_id) FROM reasons WHERE n > 100) AS banned
FROM accepted GROUP BY date, user_id"""

AD_CLICK_TREND_LAST_HOUR_SQL = f"""WITH {CLICKS_CTES},
trend AS (
  SELECT date_trunc('minute', event_time) AS minute_start, ad_id, count(*)::BIGINT AS click_count FROM accepted GROUP BY ALL
),
bound AS (SELECT date_trunc('minute', max(event_time)) AS m FROM accepted)
SELECT * FROM trend
WHERE minute_start <= (SELECT m FROM bound) AND minute_start >= (SELECT m FROM bound) - INTERVAL 59 MINUTE"""

AD_CLICK_TREND_WATERMARKED_SQL = f"""WITH {CLICKS_CTES},
bmax AS (SELECT batch_id, max(event_time) AS m FROM clicks GROUP BY batch_id),
marks AS (
  SELECT batch_id,
    max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 MINUTE AS wm
  FROM bmax
)
SELECT date_trunc('minute', event_time) AS minute_start, ad_id, count(*)::BIGINT AS click_count
FROM clicks JOIN marks USING (batch_id) WHERE wm IS NULL OR event_time >= wm GROUP BY ALL"""
