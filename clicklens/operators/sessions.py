"""Session summaries, the user cohort and the length/depth reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import (
    STEP_BUCKETS,
    VISIT_BUCKETS,
    rounded_share,
    step_bucket,
    visit_bucket,
)
from clicklens.operators.actions import actions_in_range
from clicklens.params import TaskParams

SUMMARY_COLUMNS = [
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
    "search_keywords",
    "click_category_ids",
]
USER_COLUMNS = ["age", "professional", "city", "sex"]

RATIO_COLUMNS = [f"visit_length_{name}_ratio" for name, _, _ in VISIT_BUCKETS] + [
    f"step_length_{name}_ratio" for name, _, _ in STEP_BUCKETS
]


def _finish_summary(df: DataFrame) -> DataFrame:
    return df.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("visit_length"),
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: smallest user, first and last action time, visit
    length in seconds, step count and the sorted distinct keywords and
    clicked categories.

    Rows without a readable time are ignored.  The aggregation is split into
    partial and final steps by Spark, so a session's actions never need to
    meet in one place before being reduced.
    """
    timed = actions.where(F.col("action_time").isNotNull())
    agg = timed.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    )
    return _finish_summary(agg)


def merge_session_summaries(stored: DataFrame, new_actions: DataFrame) -> DataFrame:
    """Merge stored summaries with a new load of actions.

    The new load is summarized first and then combined with the stored rows
    by session: the smaller user, earlier start, later end, summed steps and
    the sorted union of keywords and categories.  The result equals
    ``session_summary`` over both loads together, for any split.
    """
    fresh = session_summary(new_actions)
    both = stored.select(*SUMMARY_COLUMNS).unionByName(fresh)
    merged = both.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("search_keywords")))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("click_category_ids")))).alias(
            "click_category_ids"
        ),
    )
    return _finish_summary(merged)


def session_users(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Attach age, profession, home city and sex; sessions of unknown users
    are dropped (inner join, strategy left to adaptive execution, which also
    splits the partition of a user with very many sessions)."""
    return summary.join(users.select("user_id", *USER_COLUMNS), "user_id", "inner").select(
        *SUMMARY_COLUMNS, *USER_COLUMNS
    )


def cohort_predicate(params: TaskParams) -> Column:
    """AND of the optional cohort conditions; unset ones are left out."""
    conds: list[Column] = []
    if params.start_age is not None and params.end_age is not None:
        conds.append(F.col("age").between(params.start_age, params.end_age))
    if params.professionals:
        conds.append(F.col("professional").isin(list(params.professionals)))
    if params.cities:
        conds.append(F.col("city").isin(list(params.cities)))
    if params.sex:
        conds.append(F.col("sex") == F.lit(params.sex))
    if params.keywords:
        conds.append(F.arrays_overlap("search_keywords", F.array(*[F.lit(k) for k in params.keywords])))
    if params.category_ids:
        conds.append(
            F.arrays_overlap(
                "click_category_ids", F.array(*[F.lit(int(c)).cast("bigint") for c in params.category_ids])
            )
        )
    if not conds:
        return F.lit(True)
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def range_summary(actions: DataFrame, params: TaskParams) -> DataFrame:
    """Session summaries over the session jobs' date range (both ends excluded)."""
    ranged = actions_in_range(actions, params.start_date, params.end_date, inclusive=False)
    return session_summary(ranged)


def session_cohort(actions: DataFrame, users: DataFrame, params: TaskParams) -> DataFrame:
    """Whole sessions of the date range whose user passes every set condition."""
    return session_users(range_summary(actions, params), users).where(cohort_predicate(params))


def length_depth_counts(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Session count and per-bucket counts, optionally per group."""
    named = sessions.select(
        *group_cols,
        visit_bucket("visit_length").alias("_visit"),
        step_bucket("step_length").alias("_step"),
    )
    aggs = [F.count(F.lit(1)).alias("session_count")]
    for name, _, _ in VISIT_BUCKETS:
        aggs.append(F.count_if(F.col("_visit") == name).alias(f"visit_length_{name}_n"))
    for name, _, _ in STEP_BUCKETS:
        aggs.append(F.count_if(F.col("_step") == name).alias(f"step_length_{name}_n"))
    if group_cols:
        return named.groupBy(*group_cols).agg(*aggs)
    return named.agg(*aggs)


def _shares(counts: DataFrame, *lead: Column) -> DataFrame:
    shares = [
        rounded_share(f"visit_length_{name}_n", "session_count").alias(f"visit_length_{name}_ratio")
        for name, _, _ in VISIT_BUCKETS
    ] + [
        rounded_share(f"step_length_{name}_n", "session_count").alias(f"step_length_{name}_ratio")
        for name, _, _ in STEP_BUCKETS
    ]
    return counts.select(*lead, F.col("session_count").cast("bigint").alias("session_count"), *shares)


def session_stat_ratio(cohort: DataFrame, task_id: str) -> DataFrame:
    """One row: the cohort's session count and its shares in the nine
    visit-length and six step-length buckets, rounded half up to two places.

    A single global aggregate (partial counts per task, one tiny final
    merge).  Zero-second sessions stay in the count but in no visit bucket;
    an empty cohort gives count 0 and all shares 0.0.
    """
    return _shares(length_depth_counts(cohort), F.lit(task_id).alias("task_id"))


def grouped_stat_ratio(sessions: DataFrame, group_col: str) -> DataFrame:
    """The same shares computed within each value of ``group_col``."""
    return _shares(length_depth_counts(sessions, group_col), F.col(group_col))


def _histogram(cohort: DataFrame, kind: str, buckets) -> DataFrame:
    """Every bucket with its session count (0 when empty), from the one-row
    global aggregate of ``length_depth_counts`` unpacked into rows."""
    counts = length_depth_counts(cohort)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("bucket"), F.col(f"{kind}_{name}_n").cast("bigint").alias("session_count"))
            for name, _, _ in buckets
        ]
    )
    return counts.select(F.inline(rows))


def visit_length_histogram(cohort: DataFrame) -> DataFrame:
    """Sessions per visit-length bucket, all nine present (zero-second sessions in none)."""
    return _histogram(cohort, "visit_length", VISIT_BUCKETS)


def step_length_histogram(cohort: DataFrame) -> DataFrame:
    """Sessions per step-length bucket, all six present."""
    return _histogram(cohort, "step_length", STEP_BUCKETS)


def cohort_funnel_counts(actions: DataFrame, users: DataFrame, params: TaskParams) -> DataFrame:
    """Where sessions leave the cohort: in range, with a known user, kept by
    the filters, and of those how many last zero seconds.  One pass: the
    range summary is left-joined to the users and every stage is a count."""
    summary = range_summary(actions, params)
    joined = summary.join(
        users.select("user_id", *USER_COLUMNS).withColumn("_known", F.lit(True)), "user_id", "left"
    )
    in_cohort = F.coalesce(F.col("_known"), F.lit(False)) & cohort_predicate(params)
    return joined.agg(
        F.count(F.lit(1)).alias("range_sessions"),
        F.count_if(F.col("_known").isNotNull()).alias("known_user_sessions"),
        F.count_if(in_cohort).alias("cohort_sessions"),
        F.count_if(in_cohort & (F.col("visit_length") == 0)).alias("zero_length_sessions"),
    )


def observe_cohort(cohort: DataFrame, name: str = "cohort_counters"):
    """Attach side counters to the cohort: sessions, zero-length sessions and
    sessions per visit and step bucket.  They are gathered while the cohort is
    computed (no extra pass) and read from the returned ``Observation`` after
    the first action on the returned DataFrame."""
    from pyspark.sql import Observation

    observation = Observation(name)
    counters = [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("visit_length") == 0).alias("zero_length_sessions"),
    ]
    counters += [
        F.count_if(visit_bucket("visit_length") == name_).alias(f"visit_length_{name_}")
        for name_, _, _ in VISIT_BUCKETS
    ]
    counters += [
        F.count_if(step_bucket("step_length") == name_).alias(f"step_length_{name_}")
        for name_, _, _ in STEP_BUCKETS
    ]
    return cohort.observe(observation, *counters), observation
