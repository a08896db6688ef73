import datetime as dt

from pyspark.sql import functions as F

from clicklens.operators import sampling


def _cohort(spark, per_hour):
    rows = []
    for (day, hour), n in per_hour.items():
        for i in range(n):
            rows.append((f"{day}-{hour}-{i}", dt.datetime(2026, 5, day, hour, i % 60, 0), ["kw"], [1]))
    return spark.createDataFrame(rows, "session_id string, start_time timestamp, search_keywords array<string>, click_category_ids array<bigint>")


def test_quotas_and_exact_sample(spark):
    per_hour = {(2, 9): 30, (2, 10): 10, (3, 0): 5, (4, 23): 1}
    cohort = _cohort(spark, per_hour)
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(cohort), 100)
    q = {(r.day.day, r.hour): r.quota for r in quotas.collect()}
    # 3 days -> 33 per day; day 2 has 40 sessions
    assert q == {(2, 9): min(30, 30 * 33 // 40 + 1), (2, 10): min(10, 10 * 33 // 40 + 1), (3, 0): 5, (4, 23): 1}
    sample = sampling.sample_sessions(cohort, quotas, seed=7, budget=100, task_id="t")
    rows = sample.collect()
    assert len({r.session_id for r in rows}) == len(rows)
    per = {}
    for r in rows:
        key = (r.start_time.day, r.start_time.hour)
        per[key] = per.get(key, 0) + 1
    assert per == q


def test_sample_is_stable_under_repartitioning(spark):
    cohort = _cohort(spark, {(2, 9): 50, (5, 1): 20})
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(cohort), 10)
    a = sorted(r.session_id for r in sampling.sample_sessions(cohort, quotas, 3, 10, "t").collect())
    b = sorted(r.session_id for r in sampling.sample_sessions(cohort.repartition(5), quotas, 3, 10, "t").collect())
    c = sorted(r.session_id for r in sampling.sample_sessions(cohort, quotas, 4, 10, "t").collect())
    assert a == b and a != c


def test_more_than_budget_days_gives_one_per_hour(spark):
    per_hour = {(d, 12): 3 for d in range(1, 29)}
    cohort = _cohort(spark, per_hour)
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(cohort), 10)
    assert {r.quota for r in quotas.collect()} == {1}


def test_empty_cohort_gives_no_sample(spark):
    cohort = _cohort(spark, {}).where(F.lit(False))
    quotas = sampling.sample_quotas(sampling.sessions_per_hour(cohort), 100)
    assert quotas.count() == 0
    assert sampling.sample_sessions(cohort, quotas, 1, 100, "t").count() == 0
