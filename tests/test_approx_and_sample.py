"""Reports without an exact reference: approximate ones are checked against
the exact answer within their stated tolerance, the sample against its quotas."""

import os

from pyspark.sql import functions as F

from clicklens.operators import ads, sessions
from clicklens.plans import activity_reports, ad_reports, inputs, session_reports


def _folders(root):
    return [os.path.join(root, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, n))]


def test_approx_distinct_users_per_ad_within_five_percent(spark, data_root):
    for folder in _folders(data_root):
        approx = ad_reports.approx_distinct_users_per_ad(spark, folder)
        exact = ads.parse_ad_clicks(inputs.ad_log(spark, folder)).groupBy("date", "ad_id").agg(
            F.countDistinct("user_id").alias("exact")
        )
        joined = exact.join(approx, ["date", "ad_id"], "full")
        assert joined.where(F.col("exact").isNull() | F.col("approx_users").isNull()).count() == 0
        assert joined.where(F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_distinct_sessions_per_page_within_five_percent(spark, data_root):
    for folder in _folders(data_root):
        approx = activity_reports.approx_distinct_sessions_per_page(spark, folder)
        exact = inputs.actions(spark, folder).groupBy("date", "page_id").agg(
            F.count(F.lit(1)).alias("views"),
            F.countDistinct("session_id").alias("sessions"),
            F.countDistinct("user_id").alias("users"),
        )
        joined = exact.join(approx, ["date", "page_id"], "full")
        assert joined.where(F.col("views") != F.col("view_count")).count() == 0
        bad = joined.where(
            (F.abs(F.col("approx_sessions") - F.col("sessions")) > 0.05 * F.col("sessions"))
            | (F.abs(F.col("approx_users") - F.col("users")) > 0.05 * F.col("users"))
        )
        assert bad.count() == 0
        assert joined.count() == approx.count() == exact.count()


def test_approx_quantiles_follow_rank_rule(spark, data_root):
    for folder in _folders(data_root):
        approx = {r.day: r for r in activity_reports.approx_visit_length_quantiles(spark, folder).collect()}
        summary = sessions.session_summary(inputs.actions(spark, folder))
        per_day = {}
        for r in summary.select(F.to_date("start_time").alias("day"), "visit_length").collect():
            per_day.setdefault(r.day, []).append(r.visit_length)
        assert set(per_day) == set(approx)
        for day, values in per_day.items():
            values.sort()
            n = len(values)
            row = approx[day]
            assert row.session_count == n
            for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n), (day, q)


def test_sample_meets_quotas_on_tables(spark, data_root):
    for folder in _folders(data_root):
        quotas = {(r.day, r.hour): r.quota for r in session_reports.sample_quotas(spark, folder).collect()}
        rows = session_reports.session_random_extract(spark, folder).collect()
        assert len({r.session_id for r in rows}) == len(rows)
        per_hour = {}
        for r in rows:
            key = (r.start_time.date(), r.start_time.hour)
            per_hour[key] = per_hour.get(key, 0) + 1
        assert per_hour == quotas
        cohort_ids = {r.session_id for r in session_reports.session_cohort(spark, folder).select("session_id").collect()}
        assert {r.session_id for r in rows} <= cohort_ids
        again = sorted(r.session_id for r in session_reports.session_random_extract(spark, folder).collect())
        assert again == sorted(r.session_id for r in rows)


def test_sketch_error_on_large_groups(spark):
    from clicklens.functions.columns import approx_distinct

    d = spark.range(0, 1_000_000).select((F.col("id") % 20).alias("g"), F.col("id"))
    out = d.groupBy("g").agg(approx_distinct("id").alias("approx")).collect()
    assert all(abs(r.approx - 50_000) <= 0.05 * 50_000 for r in out)
    again = d.repartition(7).groupBy("g").agg(approx_distinct("id").alias("approx")).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out)
