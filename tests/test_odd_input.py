"""Malformed times and restarts that must not lose or invent rows (input made up for the tests)."""

from pyspark.sql import functions as F

from clicklens.operators import ads
from clicklens.operators.actions import normalize_actions
from clicklens.plans.jobs import IncrementalSessions, read_actions, write_actions
from tests.builders import action, actions_df


def test_ad_lines_with_line_ends_or_impossible_times_are_rejected(spark):
    lines = ["1777593600000 p c 5 6", "1777593600000 p c 5 6\n", "1777593600000 p c 5 6\r", "1777593600000000000 p c 5 6"]
    log = spark.createDataFrame(list(enumerate(lines)), "record_id long, line string").withColumn(
        "arrival_time", F.timestamp_seconds(F.lit(1777593600))
    )
    assert [r.record_id for r in ads.parse_ad_clicks(log).collect()] == [0]
    assert sorted(r.record_id for r in ads.ad_click_rejects(log).collect()) == [1, 2, 3]


def test_hour_of_three_digits_is_no_time(spark):
    rows = [action("a", 1, t, 1) for t in ("2026-05-03 009:04:05", "2026-05-03 9:04:05")]
    assert sorted(r.action_time is None for r in normalize_actions(actions_df(spark, rows)).collect()) == [False, True]


def test_empty_action_table_is_read_back(spark, scratch):
    write_actions(actions_df(spark, [action("a", 1, "2026-05-03 9:04:05", 1)]).limit(0), f"{scratch}/actions")
    assert read_actions(spark, f"{scratch}/actions").collect() == []


def test_session_store_continues_after_a_restart(spark, scratch):
    for session in ("a", "b"):
        load = normalize_actions(actions_df(spark, [action(session, 1, "2026-05-03 9:04:05", 1)]))
        stored = IncrementalSessions(spark, f"{scratch}/store").apply_load(load)
    assert sorted(r.session_id for r in stored.collect()) == ["a", "b"]
