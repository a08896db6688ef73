"""Visits, searches, purchase funnel, user scores and repaired actions on a few made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from clicklens.operators import orders, visits
from clicklens.operators.actions import normalize_actions
from clicklens.operators.ranking import with_rows_before, with_scores
from clicklens.plans import jobs
from tests.builders import action, actions_df


def _actions(spark, rows):
    return normalize_actions(actions_df(spark, rows))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_visits_are_cut_by_pauses_and_not_by_sessions(spark):
    acts = _actions(
        spark,
        [
            action("a", 1, "2026-05-02 23:50:00", 1),
            action("b", 1, "2026-05-03 00:20:00", 1),  # exactly 30 minutes later
            action("b", 1, "2026-05-03 00:20:00", 1),
            action("b", 1, "2026-05-03 00:50:01", 1),  # one second more
            action("a", 2, "2026-05-02 23:50:00", 1),
        ],
    )
    got = _rows(visits.user_visits(acts).select("user_id", "visit_no", "visit_length", "action_count", "session_count"))
    assert got == [(1, 1, 1800, 3, 2), (1, 2, 0, 1, 1), (2, 1, 0, 1, 1)]


def test_a_search_covers_its_session_until_the_next_search(spark):
    acts = _actions(
        spark,
        [
            action("a", 1, "2026-05-02 9:00:00", 1, click=5),  # before any search
            action("a", 1, "2026-05-02 9:01:00", 1, keyword=" Mug"),
            action("a", 1, "2026-05-02 9:02:00", 1, click=5),
            action("a", 1, "2026-05-02 9:03:00", 1, keyword="mug "),
            action("a", 1, "2026-05-02 9:03:00", 1, keyword="lamp"),
            action("a", 1, "2026-05-02 9:04:00", 1, orders="5"),
            action("b", 1, "2026-05-02 9:01:30", 1, pays="5"),
        ],
    )
    assert _rows(visits.search_conversion(acts)) == [("lamp", 1, 0, 1, 0, 1.0), ("mug", 2, 1, 1, 0, 0.5)]


def test_funnel_steps_follow_each_other(spark):
    rows = [(1, 0, 7, None, None), (1, 10, None, [7], None), (1, 40, None, None, [7]), (1, 5, None, None, [7]),
            (2, 9, 7, None, None), (2, 3, None, [7], None), (3, 0, 7, [7], [7]), (4, 0, None, [8], [8])]
    start = dt.datetime(2026, 5, 2)
    acts = spark.createDataFrame(
        [(u, start + dt.timedelta(seconds=s), c, o, p) for u, s, c, o, p in rows],
        "user_id long, action_time timestamp, click_product_id long, order_product_ids array<long>, pay_product_ids array<long>",
    )
    # user 2 ordered before the click; user 3 did all three at once
    assert _rows(visits.product_purchase_funnel(acts)) == [(7, 3, 2, 2, 20.0)]


def test_scores_and_positions_over_many_tasks(spark):
    values = spark.range(1000).select("id", (F.col("id") % 7).alias("a"), F.lit(3).alias("b"))
    got = with_scores(values.repartition(5), {"a": "a_score", "b": "b_score"}).collect()
    held = [i % 7 for i in range(1000)]
    for row in got:
        assert row.a_score == 1 + 5 * sum(v < row.a for v in held) // 1000 and row.b_score == 1
    assert with_scores(values.limit(0), {"a": "a_score"}).collect() == []
    ranked = with_rows_before(values.repartition(5), [F.desc("a"), F.asc("id")]).collect()
    order = sorted(ranked, key=lambda r: (-r.a, r.id))
    assert [r.rows_before for r in order] == list(range(1000))


def test_payments_of_no_product_do_not_count(spark):
    when = dt.datetime(2026, 5, 2)
    acts = spark.createDataFrame(
        [(1, when, [1, 1]), (1, when, [2]), (2, when, []), (3, None, [1])],
        "user_id long, action_time timestamp, pay_product_ids array<long>",
    )
    assert _rows(orders.paying_user_scores(acts)) == [(1, when, 2, 3, 1, 1, 1)]


def test_loading_everything_twice_repairs_to_the_same_table(spark, scratch):
    raw = actions_df(
        spark,
        [
            action("a", 1, "2026-05-02 9:00:00", 1, keyword="Mug"),
            action("a", 1, "2026-05-02 9:00:00", 1, keyword="mug"),
            action("a", 1, "2026-05-02 9:00:00", 1, keyword="mug", date="2026-05-09"),
            action("a", 1, "soon", 1, date="2026-05-09"),
        ],
    )
    twice = raw.unionByName(raw.withColumn("date", F.lit("2026-05-20")))
    for name, table in (("once", raw), ("twice", twice)):
        jobs.repair_actions(table, f"{scratch}/{name}", f"{scratch}/{name}_untimed")
    once = jobs.read_actions(spark, f"{scratch}/once")
    assert sorted(r.search_keyword for r in once.collect()) == ["Mug", "mug"]
    assert {r.date for r in once.collect()} == {dt.date(2026, 5, 2)}
    again = jobs.read_actions(spark, f"{scratch}/twice")
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    assert [r.action_time for r in spark.read.parquet(f"{scratch}/twice_untimed").collect()] == ["soon", "soon"]
