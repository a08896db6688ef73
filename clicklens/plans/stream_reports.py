"""Ad stream results over a folder of tables.

The log table of ``base_dir`` is read as a file stream and drained with an
``availableNow`` trigger; results are kept in a run folder under the session's
shared folder.  Every call resumes the stream of its (application, folder) from
its checkpoint, so that it reads just the log files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans.workspace import materialize, new_run_dir
from clicklens.sources.files import is_file
from clicklens.sources.tables import table_path
from clicklens.streaming.ad_stream import AdStreamJob, CityClickTotalsStream, WatermarkedTrendStream
from clicklens.streaming.sources import file_log_stream

_RUNS: dict[tuple[str, str, str], tuple] = {}  # job, run folder and the log files it has read


def _log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    path = table_path(base_dir, "ad_click_log")
    if is_file(spark, path):
        # a stream reads folders
        folder, _, name = path.rpartition("/")
        return file_log_stream(spark, folder, glob=name)
    return file_log_stream(spark, path)


def _run(spark: SparkSession, base_dir: str, kind: str):
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), kind)
    files = spark.read.format("binaryFile").load(table_path(base_dir, "ad_click_log"))
    files = materialize(files.select("path", "modificationTime", "length"))
    job, run_dir, seen = _RUNS.get(key, (None, None, None))
    if job is None or not seen.subtract(files).isEmpty():
        # the file source reads a path only once, so a log whose files were rewritten is read anew
        run_dir = new_run_dir(spark, kind)
        job = {"ads": AdStreamJob, "city": CityClickTotalsStream, "watermark": WatermarkedTrendStream}[kind](
            spark, f"{run_dir}/tables"
        )
    query = job.start(_log_stream(spark, base_dir), f"{run_dir}/checkpoint", available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream job failed: {query.exception()}")
    _RUNS[key] = job, run_dir, files
    return job


def ad_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ad stream job over the log and report each output table's row count."""
    return _run(spark, base_dir, "ads").row_counts()


def ad_user_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per (day, user, ad) kept by the stream job."""
    return _run(spark, base_dir, "ads").read("ad_user_click_count")


def ad_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banned users with the feed batch of their ban, kept by the stream job."""
    return _run(spark, base_dir, "ads").read("ad_blacklist")


def ad_stat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running accepted clicks per (day, province, city, ad) kept by the stream job."""
    return _run(spark, base_dir, "ads").read("ad_stat")


def ad_province_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three leading ads per (day, province) kept by the stream job."""
    return _run(spark, base_dir, "ads").read("ad_province_top3")


def ad_click_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks per ad and event minute, kept as history by the stream job."""
    return _run(spark, base_dir, "ads").read("ad_click_trend")


def ad_city_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running valid clicks per (day, province, city, ad) from the standalone stream."""
    return _run(spark, base_dir, "city").read()


def ad_click_trend_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute clicks per ad from the standalone watermarked stream."""
    return _run(spark, base_dir, "watermark").read()


def ad_click_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose line cannot be parsed, set aside by the stream job."""
    return _run(spark, base_dir, "ads").read("ad_click_rejects")
