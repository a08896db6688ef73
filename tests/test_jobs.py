import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicklens.operators import sessions
from clicklens.operators.actions import normalize_actions
from clicklens.params import InvalidParameters, TaskParams
from clicklens.plans import jobs, session_reports
from clicklens.plans.catalog import publish_table
from clicklens.sinks.reports import append_report, read_report
from clicklens.sources.files import matching
from clicklens.sources.tables import read_table
from tests.builders import action, actions_df
from tests.test_sessions import golden_users


def _raw(spark):
    rows = [
        action("s1", 1, "2026-05-02 9:00:00", 1, keyword="phone", click=3, product=7),
        action("s1", 1, "2026-05-02 9:01:00", 2, orders="3"),
        action("s2", 2, "2026-05-02 10:00:00", 1, click=4, product=8),
        action("s2", 2, "2026-05-03 10:00:00", 2, click=4, product=8, date="2026-05-03"),
        action("s3", 1, "2026-05-04 11:00:00", 3, click=3, product=8),
        action("s3", 1, "2026-05-04 11:00:00", 3, click=3, product=8),
    ]
    return actions_df(spark, rows)


def test_session_job_appends_tagged_runs(spark, scratch):
    params = {"start_date": "2026-05-01", "end_date": "2026-05-28", "start_age": "20", "end_age": 50}
    out1 = {r.table_name: r.row_count for r in jobs.run_session_job(spark, _raw(spark), golden_users(spark), params, "r1", scratch).collect()}
    out2 = {r.table_name: r.row_count for r in jobs.run_session_job(spark, _raw(spark), golden_users(spark), params, "r2", scratch).collect()}
    assert out1 == out2 and out1["session_stat_ratio"] == 1 and out1["top10_category"] == 2
    ratio = spark.read.parquet(f"{scratch}/session_stat_ratio")
    assert sorted(r.task_id for r in ratio.collect()) == ["r1", "r2"]
    top = spark.read.parquet(f"{scratch}/top10_category").where(F.col("task_id") == "r2")
    assert [(r.category_id, r.click_count, r.order_count) for r in top.orderBy(F.desc("click_count")).collect()] == [
        (3, 3, 1),
        (4, 2, 0),
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"start_date": "2026-05-10", "end_date": "2026-05-01"},
        {"start_age": "twenty", "end_age": 50},
        {"start_age": 20.5, "end_age": 50},
        {"start_date": "May 1st"},
    ],
)
def test_invalid_parameters_are_rejected_before_writing(spark, scratch, bad):
    with pytest.raises(InvalidParameters):
        jobs.run_session_job(spark, _raw(spark), golden_users(spark), bad, "r", scratch)
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/session_stat_ratio").count()


def _sorted_rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_loading_by_date_replaces_only_loaded_dates(spark, scratch):
    raw = _raw(spark)
    path = f"{scratch}/actions"
    for d in ["2026-05-04", "2026-05-02", "2026-05-03", "2026-05-02"]:
        jobs.load_actions(raw.where(F.col("date") == d), path)
    whole = normalize_actions(raw)
    assert _sorted_rows(jobs.read_actions(spark, path)) == _sorted_rows(whole)
    jobs.write_actions(raw, f"{scratch}/whole")
    assert _sorted_rows(jobs.read_actions(spark, f"{scratch}/whole")) == _sorted_rows(whole)


def test_incremental_summaries_equal_one_pass(spark, scratch):
    acts = normalize_actions(_raw(spark))
    store = jobs.IncrementalSessions(spark, f"{scratch}/store")
    store.apply_load(acts.where(F.col("date") <= F.lit("2026-05-02").cast("date")))
    merged = store.apply_load(acts.where(F.col("date") > F.lit("2026-05-02").cast("date")))
    assert _sorted_rows(merged) == _sorted_rows(sessions.session_summary(acts))
    s2 = {r.session_id: (r.visit_length, r.step_length) for r in merged.collect()}["s2"]
    assert s2 == (86400, 2)
    report = store.report(golden_users(spark), TaskParams(start_age=None, end_age=None), "inc").collect()[0]
    assert report.session_count == 3


def test_failed_load_can_be_repeated_and_small_loads_rewrite_few_parts(spark, scratch, monkeypatch):
    acts = normalize_actions(_raw(spark))
    first, second = (acts.where(F.col("session_id") == "s1"), acts.where(F.col("session_id") != "s1"))
    store = jobs.IncrementalSessions(spark, f"{scratch}/store")
    store.apply_load(first)
    with monkeypatch.context() as broken:
        # all files are written, but the load is never completed
        broken.setattr(type(spark), "range", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.apply_load(second)
    assert _sorted_rows(store.current()) == _sorted_rows(sessions.session_summary(first))
    again = jobs.IncrementalSessions(spark, f"{scratch}/store")
    assert _sorted_rows(again.apply_load(second)) == _sorted_rows(sessions.session_summary(acts))
    # another load of one session writes one part
    again.apply_load(first)
    assert len(matching(spark, f"{scratch}/store/part=*/load=4")) == 1


def test_repeated_run_replaces_only_its_own_rows(spark, scratch):
    report = spark.range(3).withColumn("task_id", F.lit("a/1"))
    append_report(report, f"{scratch}/report", "a/1")
    append_report(report.withColumn("task_id", F.lit("b")), f"{scratch}/report", "b")
    append_report(report.where("id = 0"), f"{scratch}/report", "a/1")
    assert _sorted_rows(read_report(spark, f"{scratch}/report")) == [("0", "a/1"), ("0", "b"), ("1", "b"), ("2", "b")]


def test_reload_of_an_emptied_date_removes_its_rows(spark, scratch):
    raw, day = _raw(spark), dt.date(2026, 5, 2)
    jobs.write_actions(raw, f"{scratch}/actions")
    jobs.load_actions(raw.limit(0), f"{scratch}/actions", day)
    rest = normalize_actions(raw).where(F.col("date") != F.lit(day))
    assert _sorted_rows(jobs.read_actions(spark, f"{scratch}/actions")) == _sorted_rows(rest)


def test_tables_are_published_whole_and_read_by_name(spark, scratch, small_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop LOCATION '{scratch}/shop'")
    for name in ("user_visit_action", "user_info"):
        publish_table(read_table(spark, small_dir, name), f"shop.{name}", f"{scratch}/1/{name}")
    by_path, by_name = (session_reports.top10_category(spark, base) for base in (small_dir, "catalog:shop"))
    assert _sorted_rows(by_name) == _sorted_rows(by_path) != []
    users = spark.table("shop.user_info").count()
    with pytest.raises(Exception):
        failing = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("user_id"))
        publish_table(failing, "shop.user_info", f"{scratch}/2/user_info")
    assert spark.table("shop.user_info").count() == users
    publish_table(spark.table("shop.user_info").limit(7), "shop.user_info", f"{scratch}/3/user_info")
    assert spark.table("shop.user_info").count() == 7
    publish_table(spark.range(2).withColumnRenamed("id", "user_id"), "shop.user_info", f"{scratch}/4/user_info")
    with pytest.raises(ValueError, match="username"):
        read_table(spark, "catalog:shop", "user_info")


def test_page_and_area_jobs_append(spark, scratch):
    from tests.builders import cities_df, products_df

    acts = normalize_actions(_raw(spark))
    params = TaskParams()
    pages = jobs.run_page_job(spark, acts, params, "p1", scratch).collect()
    assert [r.page_split for r in pages] and {r.task_id for r in pages} == {"p1"}
    cities = cities_df(spark, [(1, "c1", "华东")])
    products = products_df(spark, [(7, "mug", '{"product_status": 0}'), (8, "lamp", "{}")])
    top = jobs.run_area_job(spark, acts, cities, products, params, "a1", scratch).collect()
    assert [(r.product_id, r.click_count, r.rn) for r in sorted(top, key=lambda r: r.rn)] == [(8, 4, 1), (7, 1, 2)]


def test_repaired_actions_are_shuffled_once(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "replace_table_by_date", lambda df, path: written.append(df))
    jobs.repair_actions(_raw(spark), f"{scratch}/actions", f"{scratch}/untimed")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_a_large_input_file_is_written_by_many_tasks(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "replace_table_by_date", lambda df, path: written.append(df))
    monkeypatch.setattr(jobs, "replace_dates", lambda df, path: written.append(df))
    rows = [action(f"s{i}", i, "2026-05-02 9:00:00", 1) for i in range(400)]
    raw = actions_df(spark, rows).coalesce(1)
    jobs.write_actions(raw, f"{scratch}/actions")
    jobs.load_actions(raw, f"{scratch}/actions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins tasks with few rows
    try:
        for df in written:
            tasks = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(tasks) == 400 and max(tasks) < 200
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
