import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from clicklens.operators import ads
from clicklens.plans import stream_reports
from clicklens.streaming.ad_stream import AdStreamJob, CityClickTotalsStream, WatermarkedTrendStream
from clicklens.sinks.stream_tables import StreamTable
from clicklens.streaming.sources import file_log_stream
from tests.builders import log_df

ORIGIN = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def _ms(t):
    return int(t.timestamp() * 1000)


def golden_batches():
    """Made-up feed: threshold 2, one province, user 1 in city a, user 2 in city b,
    feed batch n arrives in seconds [5n, 5n + 5) and its clicks happen in minute n."""
    batches = []
    rid = 0
    plan = {
        0: [(1, "a", 1, 2), (2, "b", 1, 1)],
        1: [(1, "a", 1, 2), (2, "b", 2, 2)],
        2: [(1, "a", 2, 5), (2, "b", 1, 1)],
    }
    for b, clicks in plan.items():
        rows = []
        arrival = ORIGIN + dt.timedelta(seconds=5 * b + 1)
        event = ORIGIN + dt.timedelta(minutes=b, seconds=30)
        for user, city, ad, n in clicks:
            for _ in range(n):
                rid += 1
                rows.append((rid, arrival, f"{_ms(event)} P {city} {user} {ad}"))
        if b == 2:
            rid += 1
            rows.append((rid, arrival, f"{_ms(event)} P a 1"))
        batches.append(rows)
    return batches


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def _assert_golden_tables(user_counts, bans, stat, top, trend):
    d = dt.date(2026, 5, 1)
    assert _as_set(user_counts) == [(d, 1, 1, 4), (d, 2, 1, 2), (d, 2, 2, 2)]
    assert _as_set(bans) == [(1, 1)]
    assert _as_set(stat) == [(d, "P", "a", 1, 4), (d, "P", "b", 1, 2), (d, "P", "b", 2, 2)]
    assert _as_set(top) == [(d, "P", 1, 6), (d, "P", 2, 2)]
    assert _as_set(trend) == [(d, 0, 0, 1, 3), (d, 0, 1, 1, 2), (d, 0, 1, 2, 2), (d, 0, 2, 1, 1)]


def test_golden_feed_as_one_batch(spark):
    log = log_df(spark, [r for b in golden_batches() for r in b])
    clicks = ads.parse_ad_clicks(log)
    bans = ads.ad_blacklist(clicks, threshold=2)
    acc = ads.accepted_clicks(clicks, bans)
    _assert_golden_tables(
        ads.ad_user_click_count(acc),
        bans,
        ads.ad_stat(acc),
        ads.province_top_ads(ads.province_ad_clicks(ads.ad_stat(acc))),
        ads.ad_click_trend(acc),
    )
    assert ads.ad_click_rejects(log).count() == 1
    reasons = _as_set(ads.ad_ban_reasons(clicks, bans, threshold=2))
    assert reasons == [(1, 1, dt.date(2026, 5, 1), 1, 4)]


def _job_tables(job):
    return (
        job.read("ad_user_click_count"),
        job.read("ad_blacklist"),
        job.read("ad_stat"),
        job.read("ad_province_top3"),
        job.read("ad_click_trend"),
    )


def test_golden_feed_as_stream_with_restart(spark, scratch):
    src = f"{scratch}/feed"
    batches = golden_batches()
    for i, rows in enumerate(batches[:2]):
        log_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{src}/batch={i}")
    job = AdStreamJob(spark, f"{scratch}/tables", threshold=2)
    stream = file_log_stream(spark, src, glob="*.parquet")
    q = job.start(stream, f"{scratch}/ckpt", available_now=True)
    q.awaitTermination()
    # the stream stops; a new file arrives; the job resumes from its checkpoint
    log_df(spark, batches[2]).coalesce(1).write.mode("overwrite").parquet(f"{src}/batch=2")
    job2 = AdStreamJob(spark, f"{scratch}/tables", threshold=2)
    q2 = job2.start(file_log_stream(spark, src, glob="*.parquet"), f"{scratch}/ckpt", available_now=True)
    q2.awaitTermination()
    _assert_golden_tables(*_job_tables(job2))
    assert job2.read("ad_click_rejects").count() == 1


def test_rerunning_an_epoch_changes_nothing(spark, scratch):
    job = AdStreamJob(spark, f"{scratch}/tables", threshold=2)
    batches = golden_batches()
    for epoch, rows in enumerate(batches):
        job.process_batch(log_df(spark, rows), epoch)
    before = [_as_set(t) for t in _job_tables(job)]
    job.process_batch(log_df(spark, batches[2]), 2)
    job.process_batch(log_df(spark, batches[1]), 1)
    job.process_batch(log_df(spark, batches[2]), 2)
    assert [_as_set(t) for t in _job_tables(job)] == before
    _assert_golden_tables(*_job_tables(job))


def test_periods_keep_results_and_reruns_exact(spark, scratch):
    batches = golden_batches()
    for period in (1, 2):
        job = AdStreamJob(spark, f"{scratch}/{period}", threshold=2, period=period)
        for epoch, rows in enumerate(batches):
            job.process_batch(log_df(spark, rows), epoch)
        _assert_golden_tables(*_job_tables(job))
        # a new process runs the last epoch again
        resumed = AdStreamJob(spark, f"{scratch}/{period}", threshold=2, period=period)
        resumed.process_batch(log_df(spark, batches[2]), 2)
        _assert_golden_tables(*_job_tables(resumed))


def test_an_epoch_reads_a_bounded_part_of_the_history(spark, scratch):
    schema = StructType([StructField("date", DateType()), StructField("ad_id", LongType()), StructField("n", LongType())])
    table = StreamTable(f"{scratch}/totals", schema, ("date", "ad_id"), "n", period=4)
    days = [dt.date(2026, 5, 1 + i) for i in range(6)]
    for epoch in range(24):
        day = days[epoch // 4]
        rows = spark.createDataFrame([(day, 1, 1), (day, epoch, 1)], schema)
        earlier = table.before(spark, epoch, [day])
        assert len(earlier.inputFiles()) <= 5 and all(f"date={day}" in name for name in earlier.inputFiles())
        table.write(rows, epoch, [day])
    table.write(spark.createDataFrame([(days[0], 1, 5)], schema), 24, [days[0]])
    totals = {(r.date, r.ad_id): r.n for r in table.read(spark).collect()}
    assert totals[days[0], 1] == 4 + 1 + 5 and totals[days[5], 1] == 4 and len(totals) == 6 * 5 - 1


def test_per_batch_epochs_equal_one_epoch(spark, scratch):
    batches = golden_batches()
    one = AdStreamJob(spark, f"{scratch}/one", threshold=2)
    one.process_batch(log_df(spark, [r for b in batches for r in b]), 0)
    _assert_golden_tables(*_job_tables(one))


def test_parse_rules(spark):
    t = ORIGIN + dt.timedelta(seconds=12)
    rows = [
        (1, t, "1777593679124 Sidra Sidra-Dong 2147483151 105"),
        (2, t, "1777593679124  Sidra Sidra-Dong 2147483151 105"),  # doubled space
        (3, t, "user1777593679124 Sidra Sidra-Dong 2147483151 105"),  # prefixed time
        (4, t, "1777593679124 Sidra 2147483151 105"),  # four fields
        (5, t, "1777593679124 Sidra Sidra-Dong 2147483151 105 extra"),  # six fields
        (6, t, ""),
        (7, t, None),
        (8, t, "1777593679124 Sidra Sidra-Dong 99999999999999999999 105"),  # beyond 64 bits
        (9, ORIGIN - dt.timedelta(seconds=1), "0 a b 9223372036854775807 1"),
    ]
    log = log_df(spark, rows)
    clicks = {r.record_id: r for r in ads.parse_ad_clicks(log).collect()}
    assert sorted(clicks) == [1, 9]
    c = clicks[1]
    assert c.batch_id == 2 and c.user_id == 2147483151 and c.ad_id == 105 and (c.province, c.city) == ("Sidra", "Sidra-Dong")
    assert c.event_time == dt.datetime(2026, 5, 1, 0, 1, 19, 124000) and c.hour == 0 and c.minute == 1
    assert clicks[9].batch_id == -1 and clicks[9].user_id == 9223372036854775807
    assert sorted(r.record_id for r in ads.ad_click_rejects(log).collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_user_above_32_bits_is_banned_exactly(spark):
    big = 2**40 + 5
    t = ORIGIN + dt.timedelta(seconds=1)
    ev = _ms(ORIGIN + dt.timedelta(minutes=1))
    rows = [(i, t + dt.timedelta(seconds=5 * i), f"{ev} P c {big} 3") for i in range(4)]
    rows.append((10, t + dt.timedelta(seconds=60), f"{ev} P c {big + 2**32} 3"))
    clicks = ads.parse_ad_clicks(log_df(spark, rows))
    assert _as_set(ads.ad_blacklist(clicks, threshold=2)) == [(big, 2)]


def test_watermark_drops_only_clicks_behind_it(spark, scratch):
    base = ORIGIN + dt.timedelta(hours=5)
    rows = [
        (1, ORIGIN + dt.timedelta(seconds=1), f"{_ms(base)} P c 1 1"),
        # next batch: 61 minutes behind the first click -> dropped; 59 minutes behind -> kept
        (2, ORIGIN + dt.timedelta(seconds=6), f"{_ms(base - dt.timedelta(minutes=61))} P c 1 1"),
        (3, ORIGIN + dt.timedelta(seconds=6), f"{_ms(base - dt.timedelta(minutes=59))} P c 1 1"),
        # same batch as the first click: no watermark from its own batch
        (4, ORIGIN + dt.timedelta(seconds=2), f"{_ms(base - dt.timedelta(minutes=90))} P c 1 1"),
    ]
    clicks = ads.parse_ad_clicks(log_df(spark, rows))
    got = _as_set(ads.watermarked_minute_counts(clicks))
    naive = base.replace(tzinfo=None)
    assert got == sorted([
        (naive, 1, 1),
        (naive - dt.timedelta(minutes=59), 1, 1),
        (naive - dt.timedelta(minutes=90), 1, 1),
    ])
    # the same through the stream, one file per feed batch
    src = f"{scratch}/feed"
    log_df(spark, [rows[0], rows[3]]).coalesce(1).write.parquet(f"{src}/b=0")
    job = WatermarkedTrendStream(spark, f"{scratch}/wm")
    job.start(file_log_stream(spark, src, glob="*.parquet"), f"{scratch}/wm_ckpt", available_now=True).awaitTermination()
    log_df(spark, rows[1:3]).coalesce(1).write.parquet(f"{src}/b=1")
    job.start(file_log_stream(spark, src, glob="*.parquet"), f"{scratch}/wm_ckpt", available_now=True).awaitTermination()
    assert _as_set(job.read()) == got


def test_feed_batch_split_over_two_epochs_counts_as_one(spark, scratch):
    base = ORIGIN + dt.timedelta(hours=5)
    first, second = (ORIGIN + dt.timedelta(seconds=s) for s in (1, 6))
    rows = [
        (1, first, f"{_ms(base)} P c 1 1"),
        # the second feed batch: 100 minutes later, and, in its later part, 90 minutes behind that
        (2, second, f"{_ms(base + dt.timedelta(minutes=100))} P c 1 1"),
        (3, second, f"{_ms(base + dt.timedelta(minutes=10))} P c 1 1"),
        (4, second + dt.timedelta(seconds=5), f"{_ms(base + dt.timedelta(minutes=41))} P c 1 1"),
        (5, second + dt.timedelta(seconds=5), f"{_ms(base + dt.timedelta(minutes=39))} P c 1 1"),
    ]
    tables = []
    for name, epochs in (("one", [rows]), ("split", [rows[:2], rows[2:3], rows[3:4], rows[4:]])):
        job = WatermarkedTrendStream(spark, f"{scratch}/{name}")
        for epoch, part in enumerate(epochs):
            job.process_batch(log_df(spark, part), epoch)
            job.process_batch(log_df(spark, part), epoch)  # again after a failure
        tables.append(_as_set(job.read()))
    assert tables[0] == tables[1] and len(tables[0]) == 4
    # minutes behind the watermark are final, and not handed on
    last = spark.read.parquet(f"{scratch}/split/ad_click_trend_watermarked/open/epoch=3")
    naive = base.replace(tzinfo=None)
    assert _as_set(last) == [(naive + dt.timedelta(minutes=m), 1, 1) for m in (41, 100)]


STREAM_REPORTS = [
    "ad_stream_job", "ad_user_click_count", "ad_blacklist", "ad_stat", "ad_province_top3", "ad_click_trend",
    "ad_city_click_totals", "ad_click_trend_watermarked", "ad_click_rejects",
]


@pytest.mark.parametrize("report", STREAM_REPORTS)
def test_stream_reports_read_a_log_of_one_file_by_uri(spark, small_dir, report):
    assert getattr(stream_reports, report)(spark, f"file://{small_dir}").count() > 0


def test_city_totals_stream_counts_every_valid_click(spark, scratch):
    src = f"{scratch}/feed"
    batches = golden_batches()
    log_df(spark, [r for b in batches for r in b]).coalesce(1).write.parquet(f"{src}/b=0")
    job = CityClickTotalsStream(spark, f"{scratch}/city")
    job.start(file_log_stream(spark, src, glob="*.parquet"), f"{scratch}/ckpt", available_now=True).awaitTermination()
    d = dt.date(2026, 5, 1)
    assert _as_set(job.read()) == [(d, "P", "a", 1, 4), (d, "P", "a", 2, 5), (d, "P", "b", 1, 2), (d, "P", "b", 2, 2)]


def test_stream_reports_follow_a_growing_log(spark, scratch):
    log = f"{scratch}/ad_click_log.parquet"
    first, second, third = golden_batches()
    log_df(spark, first).coalesce(1).write.parquet(log)
    report = stream_reports.ad_click_trend_watermarked
    before = report(spark, scratch)
    log_df(spark, second).coalesce(1).write.mode("append").parquet(log)
    assert report(spark, scratch).agg(F.sum("click_count")).first()[0] == 7
    assert before.agg(F.sum("click_count")).first()[0] == 3  # still readable
    # files that were replaced count once
    log_df(spark, first + second + third).coalesce(1).write.mode("overwrite").parquet(log)
    assert report(spark, scratch).agg(F.sum("click_count")).first()[0] == 13


def test_lateness_bands(spark):
    ev = ORIGIN + dt.timedelta(hours=2)
    rows = [
        (1, ev - dt.timedelta(seconds=1), f"{_ms(ev)} P c 1 1"),
        (2, ev, f"{_ms(ev)} P c 1 1"),
        (3, ev + dt.timedelta(seconds=30), f"{_ms(ev)} P c 1 1"),
        (4, ev + dt.timedelta(minutes=59), f"{_ms(ev)} P c 1 1"),
        (5, ev + dt.timedelta(hours=1), f"{_ms(ev)} P c 1 1"),
    ]
    clicks = ads.parse_ad_clicks(log_df(spark, rows), keep_arrival=True)
    got = {r.band: (r.click_count, r.max_lateness_ms) for r in ads.ad_click_lateness(clicks).collect()}
    assert got == {"early": (1, -1000), "lt_1s": (1, 0), "lt_1m": (1, 30000), "lt_1h": (1, 3540000), "ge_1h": (1, 3600000)}


def test_stream_takes_each_line_apart_once(spark, scratch, monkeypatch):
    checks, valid_line = [], ads.valid_line
    monkeypatch.setattr(ads, "valid_line", lambda line: checks.append(line) or valid_line(line))
    good = f"{_ms(ORIGIN)} P a +1 7"
    # made-up broken lines: too few and too many fields, empty ones, no numbers, too large, a line end
    bad = [None, "", "5", "1 P a 1", good + " 8", good + "\n", f"{_ms(ORIGIN)}  a 1 7", "x P a 1 7", "1 P a 9223372036854775808 7", "9" * 18 + " P a 1 7"]
    job = AdStreamJob(spark, f"{scratch}/ads")
    job.process_batch(log_df(spark, [(i, ORIGIN, line) for i, line in enumerate([good, *bad])]), 0)
    assert len(checks) == 1
    assert {r.record_id: r.line for r in job.read("ad_click_rejects").collect()} == dict(enumerate(bad, 1))
    assert [tuple(r)[1:] for r in job.read("ad_user_click_count").collect()] == [(1, 7, 1)]
