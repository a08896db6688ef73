"""Recommended Spark settings for the clicklens jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # all inputs are UTC; dates, hours and minutes are UTC ones
    "spark.sql.session.timeZone": "UTC",
    # re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (the heaviest user holds a tenth of all actions), and
    # broadcast join sides that turn out small
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # PySpark records the Python call site of every column call by default;
    # without it plans are built several times faster
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "clicklens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings (``conf`` entries override them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
