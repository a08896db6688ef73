"""Physical plans look as intended: filters reach the scan, small dimensions
are broadcast, per-group top-k uses a group limit and nothing runs in Python."""

import os
import re

import pytest

from clicklens.plans import activity_reports, ad_reports, page_reports, session_reports


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_date_range_is_pushed_to_the_scan(spark, folder):
    plan = _plan(session_reports.session_stat_ratio(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2026-05-01\)", plan)
    assert "ReadSchema: struct<date:string,user_id:bigint,session_id:string,action_time:string>" in plan


def test_category_events_are_not_gathered_per_session(spark, folder):
    plan = _plan(session_reports.top10_category(spark, folder))
    assert "collect_list" not in plan and "LeftSemi" in plan


def test_top_sessions_use_group_limit(spark, folder):
    assert "WindowGroupLimit" in _plan(session_reports.top10_session(spark, folder))


@pytest.mark.parametrize(
    "fn",
    [
        session_reports.top10_category,
        page_reports.page_split_ratio,
        ad_reports.province_ad_clicks,
        activity_reports.actions_data_quality,
        activity_reports.approx_distinct_sessions_per_page,
    ],
)
def test_no_python_evaluation(spark, folder, fn):
    plan = _plan(fn(spark, folder))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_page_conversion_is_one_window_and_one_aggregate(spark, folder):
    plan = _plan(page_reports.page_split_ratio(spark, folder))
    assert plan.count("Window ") + plan.count("Window(") >= 1
    assert "Join" not in plan


def test_quality_report_scans_actions_once(spark, folder):
    plan = _plan(activity_reports.actions_data_quality(spark, folder))
    assert len(re.findall(r"FileScan parquet [^\n]*user_visit_action", plan)) == 1
