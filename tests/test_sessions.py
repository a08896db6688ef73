import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.operators import categories as cat
from clicklens.operators import sessions
from clicklens.operators.actions import category_events, normalize_actions
from clicklens.params import TaskParams
from tests.builders import action, actions_df, users_df

PARAMS = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", start_age=20, end_age=50)


def golden_actions(spark):
    rows = [
        action("s1", 1, "2026-05-02 9:00:00", 1, city=0, keyword="phone case"),
        action("s1", 1, "2026-05-02 9:00:02", 2, city=0, keyword="phone"),
        action("s1", 1, "2026-05-02 9:00:05", 3, city=0, click=11, product=7),
        action("s1", 1, "2026-05-02 10:00:00", 1, city=1, click=1, product=7),
        action("s2", 2, "2026-05-02 09:30:00", 1, city=1, click=1, product=8),
        action("s2", 2, "2026-05-02 09:30:03", 2, city=1, orders="1,11"),
        action("s2", 2, "2026-05-02 09:30:30", 4, city=1, pays="11"),
        action("s3", 2, "2026-05-02 11:00:00", 1, city=2, click=11, product=7),
        action("s4", 3, "2026-05-02 11:10:00", 2, city=9, click=5, product=8),
        action("s5", 9, "2026-05-02 12:00:00", 1, city=0, keyword="tea"),
    ]
    return normalize_actions(actions_df(spark, rows))


def golden_users(spark):
    return users_df(spark, [(1, 20, "engineer", "city1", "male"), (2, 50, "nurse", "city2", "female"), (3, 51, None, None, None)])


def test_session_summary_golden(spark):
    rows = {r.session_id: r for r in sessions.session_summary(golden_actions(spark)).collect()}
    s1 = rows["s1"]
    assert (s1.visit_length, s1.step_length) == (3600, 4)
    assert s1.search_keywords == ["phone", "phone case"]
    assert s1.click_category_ids == [1, 11]
    assert rows["s3"].visit_length == 0 and rows["s3"].search_keywords == [] and rows["s3"].click_category_ids == [11]


def test_cohort_and_ratio_golden(spark):
    cohort = sessions.session_cohort(golden_actions(spark), golden_users(spark), PARAMS)
    assert sorted(r.session_id for r in cohort.collect()) == ["s1", "s2", "s3"]
    row = sessions.session_stat_ratio(cohort, "t1").collect()[0].asDict()
    assert row["task_id"] == "t1" and row["session_count"] == 3
    assert row["visit_length_30s_60s_ratio"] == 0.33 and row["visit_length_30m_ratio"] == 0.33
    assert row["step_length_1_3_ratio"] == 0.67 and row["step_length_4_6_ratio"] == 0.33
    others = [k for k in sessions.RATIO_COLUMNS if k not in (
        "visit_length_30s_60s_ratio", "visit_length_30m_ratio", "step_length_1_3_ratio", "step_length_4_6_ratio")]
    assert all(row[k] == 0.0 for k in others)


def test_top_categories_and_sessions_golden(spark):
    actions = golden_actions(spark)
    cohort = sessions.session_cohort(actions, golden_users(spark), PARAMS)
    events = category_events(cat.cohort_actions(actions, cohort, PARAMS))
    top = cat.top_categories(cat.category_scorecard(events), 10, "t1")
    assert [tuple(r)[1:] for r in top.collect()] == [(11, 2, 1, 1), (1, 2, 1, 0)]
    sess = cat.top_sessions(cat.category_session_clicks(events), top, 10, "t1")
    got = sorted((r.category_id, r.order_rn, r.session_id, r.click_count) for r in sess.collect())
    assert got == [(1, 1, "s1", 1), (1, 2, "s2", 1), (11, 1, "s1", 1), (11, 2, "s3", 1)]


def test_dates_on_range_ends_are_excluded(spark):
    rows = [
        action("a", 1, "2026-05-01 10:00:00", 1),
        action("b", 1, "2026-05-02 10:00:00", 1),
        action("c", 1, "2026-05-03 10:00:00", 1),
    ]
    acts = normalize_actions(actions_df(spark, rows))
    cohort = sessions.session_cohort(acts, golden_users(spark), PARAMS)
    assert [r.session_id for r in cohort.collect()] == ["b"]


def test_empty_cohort_reports_zero(spark):
    acts = normalize_actions(actions_df(spark, [action("a", 77, "2026-05-02 10:00:00", 1)]))
    cohort = sessions.session_cohort(acts, golden_users(spark), PARAMS)
    row = sessions.session_stat_ratio(cohort, "t").collect()[0]
    assert row.session_count == 0 and all(row[c] == 0.0 for c in sessions.RATIO_COLUMNS)
    hist = sessions.visit_length_histogram(cohort).collect()
    assert len(hist) == 9 and all(r.session_count == 0 for r in hist)


def test_one_age_bound_switches_age_filter_off(spark):
    params = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", start_age=20, end_age=None)
    cohort = sessions.session_cohort(golden_actions(spark), golden_users(spark), params)
    assert sorted(r.session_id for r in cohort.collect()) == ["s1", "s2", "s3", "s4"]


def test_optional_filters(spark):
    acts, users = golden_actions(spark), golden_users(spark)
    by_kw = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", keywords=["phone"])
    assert [r.session_id for r in sessions.session_cohort(acts, users, by_kw).collect()] == ["s1"]
    by_cat = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", category_ids=[11])
    assert sorted(r.session_id for r in sessions.session_cohort(acts, users, by_cat).collect()) == ["s1", "s3"]
    by_sex = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", sex="female")
    assert sorted(r.session_id for r in sessions.session_cohort(acts, users, by_sex).collect()) == ["s2", "s3"]
    by_sex_case = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", sex="Female")
    assert sessions.session_cohort(acts, users, by_sex_case).count() == 0


def test_histograms_add_up(spark):
    rows = []
    for i, steps in enumerate([1, 3, 4, 6, 7, 9, 10, 29, 30, 60, 61]):
        for j in range(steps):
            rows.append(action(f"s{i}", 1, f"2026-05-02 10:{j // 60:02d}:{j % 60:02d}", 1))
    acts = normalize_actions(actions_df(spark, rows))
    cohort = sessions.session_cohort(acts, golden_users(spark), PARAMS)
    hist = {r.bucket: r.session_count for r in sessions.step_length_histogram(cohort).collect()}
    assert hist == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}


def _summary_rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.booleans(), min_size=10, max_size=10))
def test_merge_equals_whole_summary_for_any_split(spark, sides):
    acts = golden_actions(spark).withColumn("_i", F.monotonically_increasing_id())
    ids = [r._i for r in acts.select("_i").collect()]
    first_ids = [i for i, side in zip(ids, sides) if side]
    first = acts.where(F.col("_i").isin(first_ids)).drop("_i")
    second = acts.where(~F.col("_i").isin(first_ids)).drop("_i")
    merged = sessions.merge_session_summaries(sessions.session_summary(first), second)
    whole = sessions.session_summary(acts.drop("_i"))
    assert _summary_rows(merged) == _summary_rows(whole)


def test_result_does_not_depend_on_partitioning(spark):
    acts = golden_actions(spark)
    a = _summary_rows(sessions.session_summary(acts))
    b = _summary_rows(sessions.session_summary(acts.repartition(7)))
    assert a == b


def test_observed_counters_match_cohort(spark):
    cohort = sessions.session_cohort(golden_actions(spark), golden_users(spark), PARAMS)
    observed, obs = sessions.observe_cohort(cohort)
    observed.count()
    got = obs.get
    assert got["sessions"] == 3 and got["zero_length_sessions"] == 1
    assert got["visit_length_30m"] == 1 and got["step_length_1_3"] == 2


def test_time_keys(spark):
    import datetime as dt

    from clicklens.functions.columns import json_field, time_keys

    df = spark.createDataFrame([(dt.datetime(2026, 5, 3, 9, 4, 5), '{"a": 0}')], "t timestamp, j string")
    row = df.select(*time_keys(F.col("t")), json_field(F.col("j"), "a").alias("a")).collect()[0]
    assert tuple(row) == ("2026-05-03_09", "20260503", "202605030904", "2026-05-03 09:04:05", "0")
