"""Ad-click feed: parsing, the click-threshold blacklist and click reports.

Every record belongs to a 5-second micro-batch numbered from an origin by its
arrival time.  A user is banned in the first batch in which their clicks so
far on one (day, ad) exceed the threshold; the ban drops the user's clicks of
all later batches.  Because the ban batch depends only on cumulative counts
of the user's own clicks, it is computed here without iteration: count clicks
per (user, day, ad, batch), take a running sum over batches and keep the first
batch above the threshold.  The same functions serve the stream job, which
passes in the totals stored by earlier micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

BATCH_SECONDS = 5
DEFAULT_BATCH_ORIGIN = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
CLICK_THRESHOLD = 100

# \z, unlike $, does not match before a final line end
_CLICK_LINE = r"^[+-]?[0-9]+ [^ ]+ [^ ]+ [+-]?[0-9]+ [+-]?[0-9]+\z"
# epoch milliseconds of the years 1 to 9999
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

CLICK_COLUMNS = [
    "record_id",
    "batch_id",
    "event_time",
    "date",
    "hour",
    "minute",
    "province",
    "city",
    "user_id",
    "ad_id",
]


def _origin_micros(origin: dt.datetime) -> int:
    if origin.tzinfo is None:
        origin = origin.replace(tzinfo=dt.timezone.utc)
    return int(origin.timestamp()) * 1_000_000 + origin.microsecond


def batch_id(arrival_time: Column, origin: dt.datetime = DEFAULT_BATCH_ORIGIN, seconds: int = BATCH_SECONDS) -> Column:
    """floor((arrival_time - origin) / seconds), exact in integer microseconds."""
    delta = F.unix_micros(arrival_time) - F.lit(_origin_micros(origin))
    width = seconds * 1_000_000
    return ((delta - F.pmod(delta, F.lit(width))) / width).cast("bigint")


def _fields(line: Column) -> list[Column]:
    """The first five fields of a line, NULL where it has fewer."""
    fields = F.split(line, " ", -1)
    return [F.get(fields, F.lit(i)) for i in range(5)]


def _event_millis(field: Column) -> Column:
    """The event time, or NULL outside the years 1 to 9999."""
    millis = field.try_cast("bigint")
    return F.when(millis.between(_FIRST_MILLIS, _LAST_MILLIS), millis)


def valid_line(line: Column) -> Column:
    """Exactly five single-space-separated fields; fields 1, 4 and 5 are 64-bit
    decimal integers, field 1 is a time in the years 1 to 9999, and fields 2
    and 3 are not empty.  NULL is invalid."""
    f = _fields(line)
    ok = (
        line.rlike(_CLICK_LINE)
        & _event_millis(f[0]).isNotNull()
        & f[3].try_cast("bigint").isNotNull()
        & f[4].try_cast("bigint").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def parse_ad_clicks(
    log: DataFrame, origin: dt.datetime = DEFAULT_BATCH_ORIGIN, keep_arrival: bool = False
) -> DataFrame:
    """Typed clicks of the valid log lines, with batch id and UTC reporting keys."""
    return _typed(log.where(valid_line(F.col("line"))), origin, ["arrival_time"] if keep_arrival else [])


def parsed_log(log: DataFrame, origin: dt.datetime = DEFAULT_BATCH_ORIGIN) -> DataFrame:
    """Every log record with the columns of ``parse_ad_clicks`` and whether its line is ``valid``.

    Stored, it serves both the clicks and the rejects, and each line is taken apart once.
    """
    checked = log.withColumn("valid", valid_line(F.col("line")))
    typed = _typed(checked, origin, ["arrival_time", "valid", "line"])
    return typed.withColumn("line", F.when(~F.col("valid"), F.col("line")))  # the rejects alone need it


def _typed(log: DataFrame, origin: dt.datetime, kept: list[str]) -> DataFrame:
    f = _fields(F.col("line"))
    parsed = log.select(
        "record_id",
        *kept,
        batch_id(F.col("arrival_time"), origin).alias("batch_id"),
        F.timestamp_millis(_event_millis(f[0])).alias("event_time"),
        f[1].alias("province"),
        f[2].alias("city"),
        f[3].try_cast("bigint").alias("user_id"),
        f[4].try_cast("bigint").alias("ad_id"),
    )
    return parsed.select(
        "record_id",
        "batch_id",
        "event_time",
        F.to_date("event_time").alias("date"),
        F.hour("event_time").alias("hour"),
        F.minute("event_time").alias("minute"),
        "province",
        "city",
        "user_id",
        "ad_id",
        *kept,
    )


def ad_click_rejects(log: DataFrame) -> DataFrame:
    """Records whose line cannot be parsed, unchanged."""
    return log.where(~valid_line(F.col("line"))).select("record_id", "arrival_time", "line")


def batch_click_counts(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (user, day, ad, batch): the input of the ban rule.

    Clicks are counted before they are shuffled, so a user who clicks one ad
    without end does not send every click to one task.
    """
    return (
        clicks.select("user_id", "date", "ad_id", "batch_id")
        .groupBy("user_id", "date", "ad_id", "batch_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def ban_candidates(per_batch: DataFrame, prior_totals: DataFrame | None, threshold: int) -> DataFrame:
    """(user, day, ad, batch, running count) for every batch whose running
    count on one (day, ad) exceeds the threshold.

    ``prior_totals`` (user_id, date, ad_id, click_count) are the counts stored
    by earlier micro-batches; they start each running sum.  The window is
    partitioned by (user, day, ad) over pre-aggregated batch counts, so its
    largest group is bounded by the number of batches in a day.
    """
    w = Window.partitionBy("user_id", "date", "ad_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.sum("clicks").over(w)
    if prior_totals is not None:
        per_batch = per_batch.join(
            prior_totals.select("user_id", "date", "ad_id", F.col("click_count").alias("_prior")),
            ["user_id", "date", "ad_id"],
            "left",
        )
        running = running + F.coalesce(F.col("_prior"), F.lit(0))
    return per_batch.select("user_id", "date", "ad_id", "batch_id", running.alias("click_count")).where(
        F.col("click_count") > threshold
    )


def ad_blacklist(clicks: DataFrame, threshold: int = CLICK_THRESHOLD) -> DataFrame:
    """Banned users with the batch of their ban (first batch over the threshold)."""
    over = ban_candidates(batch_click_counts(clicks), None, threshold)
    return over.groupBy("user_id").agg(F.min("batch_id").alias("banned_batch"))


def accepted_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Valid clicks minus those of a user in batches after the user's ban.

    The blacklist grows with the number of users, so it is joined by key and
    adaptive execution decides at run time whether it is small enough to
    broadcast.
    """
    bans = blacklist.select("user_id", "banned_batch")
    joined = clicks.join(bans, "user_id", "left")
    return joined.where(F.col("banned_batch").isNull() | (F.col("batch_id") <= F.col("banned_batch"))).drop(
        "banned_batch"
    )


def accepted_from_log(log: DataFrame, threshold: int = CLICK_THRESHOLD) -> DataFrame:
    """Accepted clicks of a whole log read as one batch."""
    clicks = parse_ad_clicks(log)
    # written out, the bans have a known size: Spark broadcasts them or splits a heavy user
    return accepted_clicks(clicks, materialize(ad_blacklist(clicks, threshold)))


def ad_ban_reasons(clicks: DataFrame, blacklist: DataFrame, threshold: int = CLICK_THRESHOLD) -> DataFrame:
    """For each banned user, every (day, ad) whose clicks up to and including
    the ban batch exceed the threshold, with that count."""
    per_batch = batch_click_counts(clicks).join(blacklist.select("user_id", "banned_batch"), "user_id")
    upto = per_batch.where(F.col("batch_id") <= F.col("banned_batch"))
    totals = upto.groupBy("user_id", "banned_batch", "date", "ad_id").agg(F.sum("clicks").alias("click_count"))
    return totals.where(F.col("click_count") > threshold).select(
        "user_id", "banned_batch", "date", "ad_id", F.col("click_count").cast("bigint")
    )


def click_counts(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per minute, place, user and ad: what every result table is added up from."""
    keys = ["date", "hour", "minute", "province", "city", "user_id", "ad_id"]
    return accepted.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def ad_user_click_count(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (day, user, ad)."""
    return accepted.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def ad_user_daily_profile(clicks: DataFrame, blacklist: DataFrame, threshold: int = CLICK_THRESHOLD) -> DataFrame:
    """Per (day, user): accepted clicks, distinct ads, and whether that day's clicks led to a ban."""
    per_ad = ad_user_click_count(accepted_clicks(clicks, blacklist))
    banned = ad_ban_reasons(clicks, blacklist, threshold).select("date", "user_id", F.lit(True).alias("banned"))
    return (
        per_ad.groupBy("date", "user_id")
        .agg(F.sum("click_count").alias("click_count"), F.count(F.lit(1)).alias("ad_count"))
        .join(banned.distinct(), ["date", "user_id"], "left")
        .na.fill(False, ["banned"])
    )


def ad_stat(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (day, province, city, ad)."""
    return accepted.groupBy("date", "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def province_ad_clicks(city_totals: DataFrame) -> DataFrame:
    """City totals (or clicks with a ``click_count`` of 1 each) summed per province."""
    return city_totals.groupBy("date", "province", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def province_top_ads(province_totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` ads with the most clicks per (day, province), ties by the smaller id."""
    w = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    return (
        province_totals.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("date", "province", "ad_id", "click_count")
    )


def ad_click_trend(accepted: DataFrame) -> DataFrame:
    """Clicks per ad and UTC event minute, kept as history."""
    return accepted.groupBy("date", "hour", "minute", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def minute_start(date: Column, hour: Column, minute: Column) -> Column:
    """The start of a UTC minute from its date, hour and minute."""
    return F.timestamp_seconds(
        F.unix_seconds(date.cast("timestamp")) + hour.cast("bigint") * 3600 + minute.cast("bigint") * 60
    )


def latest_minute(trend: DataFrame) -> Column:
    """The latest minute of a trend table, as a scalar subquery (the minute of
    the latest click, since every click falls in its own minute)."""
    start = minute_start(F.col("date"), F.col("hour"), F.col("minute"))
    return trend.select(F.max(start)).scalar()


def trend_last_hour(trend: DataFrame, as_of: Column, minutes: int = 60) -> DataFrame:
    """The minutes of ``trend`` in the ``minutes`` one-minute buckets ending at
    ``as_of`` truncated to the minute."""
    start = minute_start(F.col("date"), F.col("hour"), F.col("minute"))
    end = F.date_trunc("minute", as_of)
    return trend.select(start.alias("minute_start"), "ad_id", "click_count").where(
        (F.col("minute_start") <= end)
        & (F.col("minute_start") >= end - F.expr(f"INTERVAL {minutes - 1} MINUTES"))
    )


def ad_province_share(province_totals: DataFrame) -> DataFrame:
    """Each ad's share of its (day, province) clicks; the window runs over
    pre-aggregated totals (one row per ad), not over clicks."""
    total = F.sum("click_count").over(Window.partitionBy("date", "province"))
    return province_totals.select(
        "date", "province", "ad_id", "click_count", (F.col("click_count") / total).alias("share")
    )


def ad_daily_totals(accepted: DataFrame) -> DataFrame:
    """Per (day, ad): accepted clicks and the distinct users and provinces they came from."""
    return accepted.groupBy("date", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("province").alias("province_count"),
    )


def blacklist_impact(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per event day: valid, accepted and dropped clicks and users with a dropped click."""
    joined = clicks.join(blacklist.select("user_id", "banned_batch"), "user_id", "left")
    dropped = F.col("banned_batch").isNotNull() & (F.col("batch_id") > F.col("banned_batch"))
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("valid_clicks"),
        F.count_if(~dropped).alias("accepted_clicks"),
        F.count_if(dropped).alias("dropped_clicks"),
        F.countDistinct(F.when(dropped, F.col("user_id"))).alias("banned_users"),
    )


LATENESS_BANDS = [
    ("early", None, 0),
    ("lt_1s", 0, 1_000),
    ("lt_1m", 1_000, 60_000),
    ("lt_1h", 60_000, 3_600_000),
    ("ge_1h", 3_600_000, None),
]


def ad_click_lateness(clicks_with_arrival: DataFrame) -> DataFrame:
    """Valid clicks per arrival day and lateness band (arrival minus event time)."""
    late_ms = F.unix_millis("arrival_time") - F.unix_millis("event_time")
    band = None
    for name, low, high in LATENESS_BANDS:
        cond = late_ms < high if low is None else (late_ms >= low if high is None else (late_ms >= low) & (late_ms < high))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (
        clicks_with_arrival.select(F.to_date("arrival_time").alias("arrival_day"), band.alias("band"), late_ms.alias("late_ms"))
        .groupBy("arrival_day", "band")
        .agg(F.count(F.lit(1)).alias("click_count"), F.max("late_ms").alias("max_lateness_ms"))
    )


def approx_distinct_users_per_ad(clicks: DataFrame) -> DataFrame:
    """Sketched distinct users per (day, ad); sketches merge in any order, so
    the estimate does not depend on partitioning."""
    from clicklens.functions.columns import approx_distinct

    return clicks.groupBy("date", "ad_id").agg(approx_distinct("user_id").alias("approx_users"))


def running_max_before(per_batch: DataFrame, value: str, block_batches: int = 720) -> DataFrame:
    """For each batch, the largest ``value`` over all earlier batches.

    Two-level prefix maximum: batches are grouped into blocks (an hour of
    5-second batches by default); block maxima get an exclusive prefix max
    over the (few) blocks, and each block then runs its own window.  No window
    ever holds more than one block, or more rows than there are blocks.
    """
    keyed = per_batch.withColumn("_block", F.floor(F.col("batch_id") / block_batches))
    blocks = keyed.groupBy("_block").agg(F.max(value).alias("_bmax"))
    before_block = blocks.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_blocks"),
    )
    w = Window.partitionBy("_block").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = keyed.withColumn("_prev_inside", F.max(value).over(w))
    return inside.join(before_block, "_block").select(
        "batch_id", F.greatest("_prev_inside", "_prev_blocks").alias(f"max_{value}_before")
    )


def latest_event_times(seen: DataFrame, kept_batches: int = 720) -> DataFrame:
    """The largest event time of each of the last ``kept_batches`` feed batches of
    ``seen`` (``batch_id``, ``event_time``); older ones count to the first of these."""
    first = seen.agg(F.max("batch_id") - kept_batches).scalar()
    return seen.groupBy(F.greatest("batch_id", first).alias("batch_id")).agg(F.max("event_time").alias("event_time"))


def watermarked_minute_counts(clicks: DataFrame, earlier: DataFrame | None = None, delay_minutes: int = 60) -> DataFrame:
    """Per-minute clicks per ad, dropping clicks behind the watermark.

    Before batch b the watermark is the largest event time of earlier batches
    minus ``delay_minutes``; a click earlier than it is dropped.
    ``earlier`` (``batch_id``, ``event_time``) has the event times that a stream has seen before.
    """
    seen = clicks.select("batch_id", "event_time")
    if earlier is not None:
        seen = seen.unionByName(earlier)
    before = running_max_before(seen.groupBy("batch_id").agg(F.max("event_time").alias("event_time")), "event_time")
    watermark = F.col("max_event_time_before") - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    kept = clicks.join(before.select("batch_id", watermark.alias("_watermark")), "batch_id").where(
        F.col("_watermark").isNull() | (F.col("event_time") >= F.col("_watermark"))
    )
    return kept.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"), "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )
