"""The batch jobs: validated parameters in, result tables appended or replaced.

* ``run_session_job``: one cohort, four appended session reports;
* ``run_page_job`` and ``run_area_job``: one appended report each;
* ``write_actions`` / ``load_actions``: the typed action table, partitioned
  by date, replaced whole or one loaded day at a time;
* ``IncrementalSessions``: session summaries kept current across loads.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import categories as cat
from clicklens.operators import pages, sessions
from clicklens.operators.actions import ACTION_COLUMNS, actions_in_range, dealt_by_date, normalize_actions
from clicklens.operators.areas import area_product_clicks, area_top_products, clicks_with_area, product_clicks
from clicklens.operators.quality import repaired_actions, untimed_actions
from clicklens.params import TaskParams
from clicklens.plans import session_reports as session_reports_of
from clicklens.plans.area_reports import AREA_TOP3_PRODUCT_SQL
from clicklens.plans.page_reports import PAGE_SPLIT_RATIO_SQL
from clicklens.plans.session_reports import session_random_extract_from, top10_session_from
from clicklens.plans.sql_common import ACTIONS_CTE
from clicklens.plans.workspace import materialize
from clicklens.sinks.reports import append_report, read_report, replace_date, replace_dates, replace_table_by_date
from clicklens.sources.files import matching
from clicklens.sources.tables import USER_INFO_SCHEMA, USER_VISIT_ACTION_SCHEMA, use_utc

SESSION_REPORTS = ("session_stat_ratio", "session_random_extract", "top10_category", "top10_session")


def _fixed(df: DataFrame, schema) -> DataFrame:
    """Project a DataFrame onto a fixed schema (names and types)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def session_reports(actions: DataFrame, users: DataFrame, params: TaskParams, task_id: str) -> dict[str, DataFrame]:
    """The four session reports of one run, all planned over one cohort,
    which is computed once and written to the shared checkpoint folder."""
    observed, counters = sessions.observe_cohort(sessions.session_cohort(actions, users, params))
    cohort = materialize(observed)
    events = materialize(cat.cohort_category_events(actions, cohort, params))
    top = cat.top_categories(cat.category_scorecard(events), params.top_categories, task_id)
    return {
        "_counters": counters,
        "session_stat_ratio": sessions.session_stat_ratio(cohort, task_id),
        "session_random_extract": session_random_extract_from(cohort, params, task_id),
        "top10_category": top,
        "top10_session": top10_session_from(events, params, task_id),
    }


def run_session_job(
    spark: SparkSession,
    raw_actions: DataFrame,
    raw_users: DataFrame,
    params: TaskParams | dict,
    task_id: str,
    out_dir: str,
) -> DataFrame:
    """Validate the parameters, build the cohort once and append the four
    session reports under ``out_dir``, each row tagged with ``task_id``.

    Returns (table_name, row_count): the rows this run appended per table.
    """
    if isinstance(params, dict):
        params = TaskParams.of(**params)
    params.validate()
    use_utc(spark)
    actions = normalize_actions(_fixed(raw_actions, USER_VISIT_ACTION_SCHEMA))
    users = _fixed(raw_users, USER_INFO_SCHEMA)
    reports = session_reports(actions, users, params, task_id)
    for name in SESSION_REPORTS:
        append_report(reports[name], f"{out_dir}/{name}", task_id)
    counts = [
        read_report(spark, f"{out_dir}/{name}")
        .where(F.col("task_id") == task_id)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in SESSION_REPORTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_page_job(spark: SparkSession, actions: DataFrame, params: TaskParams, task_id: str, out_dir: str) -> DataFrame:
    """Append the page conversion rates of one run to ``page_split_ratio``."""
    ranged = actions_in_range(actions, params.start_date, params.end_date, inclusive=True)
    report = pages.page_split_ratio(ranged, params.target_page_flow, task_id)
    append_report(report, f"{out_dir}/page_split_ratio", task_id)
    return read_report(spark, f"{out_dir}/page_split_ratio").where(F.col("task_id") == task_id)


def run_area_job(
    spark: SparkSession,
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    params: TaskParams,
    task_id: str,
    out_dir: str,
) -> DataFrame:
    """Append the top products per area of one run to ``area_top3_product``."""
    counts = area_product_clicks(clicks_with_area(product_clicks(actions, params), cities))
    top = area_top_products(counts, products, params.top_products)
    append_report(top.select(F.lit(task_id).alias("task_id"), *top.columns), f"{out_dir}/area_top3_product", task_id)
    return read_report(spark, f"{out_dir}/area_top3_product").where(F.col("task_id") == task_id)


def write_actions(raw_actions: DataFrame, path: str) -> None:
    """Type the raw actions and replace the table at ``path``, partitioned by date."""
    actions = normalize_actions(_fixed(raw_actions, USER_VISIT_ACTION_SCHEMA))
    replace_table_by_date(dealt_by_date(actions).drop("piece"), path)


def load_actions(raw_load: DataFrame, path: str, date: dt.date | None = None) -> None:
    """Type one load of raw actions and replace only the dates it holds.

    Reloading a date replaces that date's rows, and a late load of another
    date leaves the rest of the table untouched.  With ``date``, the load stands for all of
    that date: its rows are replaced even if the load has none.
    """
    actions = normalize_actions(_fixed(raw_load, USER_VISIT_ACTION_SCHEMA))
    if date is None:
        replace_dates(dealt_by_date(actions).drop("piece"), path)
    else:
        replace_date(actions.where(F.col("date") == F.lit(date)), path, date)


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """The typed action table written by ``write_actions`` / ``load_actions``."""
    typed = normalize_actions(spark.createDataFrame([], USER_VISIT_ACTION_SCHEMA)).select(*ACTION_COLUMNS)
    # with its schema given, an empty table can be read as well
    return spark.read.schema(typed.schema).parquet(path).select(*ACTION_COLUMNS)


def repair_actions(raw_actions: DataFrame, path: str, quarantine_path: str) -> None:
    """Write the repaired action table to ``path`` and the rows without a readable time to ``quarantine_path``."""
    raw = _fixed(raw_actions, USER_VISIT_ACTION_SCHEMA)
    untimed_actions(raw).write.mode("overwrite").parquet(quarantine_path)
    replace_table_by_date(repaired_actions(raw), path)


class IncrementalSessions:
    """Session summaries kept current across successive loads of actions.

    The store is split by session into ``PARTS``.  A load rewrites only the parts whose
    sessions it touches, as new folders, and counts once its marker is written after them.
    A load that failed half-way is not seen, and can simply be applied again.
    """

    PARTS = 256

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")

    def _numbers(self, pattern: str) -> set[int]:
        return {int(path.split("load=")[1].split("/")[0]) for path in matching(self.spark, f"{self.store_dir}/{pattern}")}

    def _stored(self, parts: list[int] | None = None) -> DataFrame | None:
        """The summaries of some parts (of all by default) as of the latest complete load."""
        complete, latest = self._numbers("_loads/load=*/_SUCCESS"), {}
        names = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        for folder in matching(self.spark, f"{self.store_dir}/part={names}/load=*"):
            part, _, number = folder.rpartition("/load=")
            if int(number) in complete:
                latest[part] = max(latest.get(part, 0), int(number))
        folders = [f"{part}/load={number}" for part, number in latest.items()]
        return self.spark.read.parquet(*folders) if folders else None

    def current(self) -> DataFrame | None:
        return self._stored()

    def apply_load(self, new_actions: DataFrame) -> DataFrame | None:
        """Merge a load of typed actions into the stored summaries and store the result."""
        # a number that no load has used, complete or not
        load = max(self._numbers("*/load=*"), default=0) + 1
        part = F.pmod(F.xxhash64("session_id"), F.lit(self.PARTS))
        touched = [row[0] for row in new_actions.select(part).distinct().collect()]
        stored = self._stored(touched) if touched else None
        merged = (
            sessions.session_summary(new_actions)
            if stored is None
            else sessions.merge_session_summaries(stored, new_actions)
        )
        (
            merged.withColumns({"part": part, "load": F.lit(load)})
            .hint("rebalance", "part")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "load")
            .parquet(self.store_dir)
        )
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.store_dir}/_loads/load={load}")
        return self.current()

    def report(self, users: DataFrame, params: TaskParams, task_id: str) -> DataFrame:
        """``session_stat_ratio`` over the stored summaries."""
        cohort = sessions.session_users(self.current(), users).where(sessions.cohort_predicate(params))
        return sessions.session_stat_ratio(cohort, task_id)


def session_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the session job with default parameters over a folder of tables,
    appending its reports under a fresh folder of the shared work area."""
    from clicklens.plans.workspace import new_run_dir
    from clicklens.sources.tables import read_table

    return run_session_job(
        spark,
        read_table(spark, base_dir, "user_visit_action"),
        read_table(spark, base_dir, "user_info"),
        TaskParams(),
        "session-job",
        new_run_dir(spark, "session_job"),
    )


def normalize_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the raw action table of a folder, write it partitioned by date
    under a fresh folder of the shared work area, and return it as read back."""
    from clicklens.plans.workspace import new_run_dir
    from clicklens.sources.tables import read_table

    path = f"{new_run_dir(spark, 'actions')}/user_visit_action"
    write_actions(read_table(spark, base_dir, "user_visit_action"), path)
    return read_actions(spark, path)


def repair_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the raw action table of a folder and return the table written.

    Both it and the quarantine table go to a fresh folder of the shared work area.
    """
    from clicklens.plans.workspace import new_run_dir
    from clicklens.sources.tables import read_table

    folder = new_run_dir(spark, "repaired_actions")
    repair_actions(read_table(spark, base_dir, "user_visit_action"), f"{folder}/user_visit_action", f"{folder}/untimed")
    return read_actions(spark, f"{folder}/user_visit_action")


def page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the page conversion job with default parameters over a folder of
    tables and return the rows it appended."""
    from clicklens.plans import inputs
    from clicklens.plans.session_reports import DEFAULT_TASK_ID
    from clicklens.plans.workspace import new_run_dir

    params = TaskParams()
    actions = inputs.ranged_actions(spark, base_dir, params)
    return run_page_job(spark, actions, params, DEFAULT_TASK_ID, new_run_dir(spark, "page_job"))


def area_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the area job with default parameters over a folder of tables and
    return the rows it appended."""
    from clicklens.plans import inputs
    from clicklens.plans.session_reports import DEFAULT_TASK_ID
    from clicklens.plans.workspace import new_run_dir

    params = TaskParams()
    return run_area_job(
        spark,
        inputs.ranged_actions(spark, base_dir, params),
        inputs.cities(spark, base_dir),
        inputs.products(spark, base_dir),
        params,
        DEFAULT_TASK_ID,
        new_run_dir(spark, "area_job"),
    )


# The key columns of each report whose figures a run returns.
REPORT_KEYS = {
    "session_stat_ratio": [],
    "top10_category": ["category_id"],
    "top10_session": ["category_id", "order_rn"],
    "page_split_ratio": ["page_split"],
    "area_top3_product": ["area", "rn"],
}


def report_figures(report: DataFrame, name: str) -> DataFrame:
    """Each count and ratio of a report as a row: (table_name, item, measure, value)."""
    figures = [c for c in report.columns if c.endswith(("count", "ratio"))]
    rows = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in figures))
    item = F.concat_ws(":", *(F.col(c).cast("string") for c in REPORT_KEYS[name]))
    return report.select(F.lit(name).alias("table_name"), item.alias("item"), F.inline(rows))


def run_catalog_reports(
    spark: SparkSession, database: str, cities: DataFrame, params: TaskParams, task_id: str, out_dir: str
) -> DataFrame:
    """Append all six batch reports of one run from tables read by name, and return the run's figures.

    All tables are looked up, and their columns checked, before any report is written.
    Repeating a run replaces its rows and leaves those of other runs.
    """
    from clicklens.sources.tables import CATALOG, read_table

    names = ("user_visit_action", "user_info", "product_info")
    raw_actions, users, products = (read_table(spark, f"{CATALOG}{database}", name) for name in names)
    actions = normalize_actions(raw_actions)
    run_session_job(spark, raw_actions, users, params, task_id, out_dir)
    run_page_job(spark, actions, params, task_id, out_dir)
    run_area_job(spark, actions, cities, products, params, task_id, out_dir)

    def rows(name: str) -> DataFrame:
        return read_report(spark, f"{out_dir}/{name}").where(F.col("task_id") == task_id)

    sampled = rows("session_random_extract").agg(F.count(F.lit(1)).cast("double").alias("value"))
    sampled = sampled.select(
        F.lit("session_random_extract").alias("table_name"), F.lit("").alias("item"), F.lit("row_count").alias("measure"), "value"
    )
    return reduce(DataFrame.unionByName, (report_figures(rows(name), name) for name in REPORT_KEYS), sampled)


def catalog_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the tables of a folder in the catalog and run all six batch reports on them."""
    from clicklens.plans import inputs
    from clicklens.plans.catalog import publish_catalog_tables
    from clicklens.plans.workspace import new_run_dir

    publish_catalog_tables(spark, base_dir)
    return run_catalog_reports(
        spark,
        spark.catalog.currentDatabase(),
        inputs.cities(spark, base_dir),
        TaskParams(),
        "nightly",
        new_run_dir(spark, "catalog_reports"),
    )


def _appended(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Append a run's rows to a table under a fresh folder of the shared work
    area, and return the table."""
    from clicklens.plans.workspace import new_run_dir

    path = f"{new_run_dir(spark, name)}/{name}"
    append_report(report, path, session_reports_of.DEFAULT_TASK_ID)
    return read_report(spark, path, report.schema)


def session_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the cohort's length and depth shares of one run."""
    return _appended(spark, session_reports_of.session_stat_ratio(spark, base_dir), "session_stat_ratio")


def session_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the sample of cohort sessions of one run."""
    return _appended(spark, session_reports_of.session_random_extract(spark, base_dir), "session_random_extract")


def top_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the ten leading categories of one run."""
    return _appended(spark, session_reports_of.top10_category(spark, base_dir), "top10_category")


def top_session_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the leading sessions of the leading categories of one run."""
    return _appended(spark, session_reports_of.top10_session(spark, base_dir), "top10_session")


# Reference SQL (DuckDB) for the jobs above.

REPAIR_ACTIONS_SQL = f"""WITH {ACTIONS_CTE}
SELECT DISTINCT * REPLACE (CAST(action_time AS DATE) AS date) FROM actions WHERE action_time IS NOT NULL"""


def _figures_sql(name: str, report_sql: str) -> str:
    item = " || ':' || ".join(f"{c}::VARCHAR" for c in REPORT_KEYS[name]) or "''"
    return (
        f"SELECT '{name}' AS table_name, {item} AS item, f.measure, f.value FROM ({report_sql}) r, "
        f"LATERAL (SELECT unnest(map_entries(CAST(to_json(r) AS MAP(VARCHAR, VARCHAR)))) AS e), "
        f"LATERAL (SELECT e.key AS measure, TRY_CAST(e.value AS DOUBLE) AS value) f "
        f"WHERE f.measure LIKE '%count' OR f.measure LIKE '%ratio'"
    )


CATALOG_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    [
        _figures_sql("session_stat_ratio", session_reports_of.SESSION_STAT_RATIO_SQL),
        _figures_sql("top10_category", session_reports_of.TOP10_CATEGORY_SQL),
        _figures_sql("top10_session", session_reports_of.TOP10_SESSION_SQL),
        _figures_sql("page_split_ratio", PAGE_SPLIT_RATIO_SQL),
        _figures_sql("area_top3_product", AREA_TOP3_PRODUCT_SQL),
        "SELECT 'session_random_extract', '', 'row_count', coalesce(sum(quota), 0)::DOUBLE "
        f"FROM ({session_reports_of.SAMPLE_QUOTAS_SQL})",
    ]
)
