"""Result tables that a stream adds to in every micro-batch, as plain partitioned Parquet.

A table is partitioned by a column of its rows (the event date), then by period and
epoch.  An epoch (micro-batch) writes only its own partitions, in overwrite mode, so
running it again replaces its rows.  A period is a fixed number of epochs; when one
touches a date for the first time, it starts from the date's rows so far, merged.

So an epoch reads just the dates that it touches, and of each the current period: the
files it reads do not grow with the epochs before it.  Periods before a date's latest
one are not read any more, and may be expired with the storage's own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from clicklens.sources.files import matching


class StreamTable:
    """One result table: rows are added up by ``keys``, or replace earlier rows of the same keys."""

    def __init__(
        self, path: str, schema: StructType, keys: tuple[str, ...], total: str | None = None, by: str = "date", period: int = 20
    ):
        self.path = path
        self.schema = schema
        self.keys = keys
        self.total = total  # the column to add up; without one, the latest rows of a key count
        self.by = by
        self.period = period
        self._started: set[tuple[int, str]] = set()

    def _folders(self, spark: SparkSession, parts: list | None = None, period: int | str = "*") -> list[str]:
        names = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        return matching(spark, f"{self.path}/{self.by}={names}/period={period}")

    def _rows(self, spark: SparkSession, folders: list[str], before: int | None = None) -> DataFrame:
        """The current rows of some folders, each the latest period of its part."""
        stored = StructType([*self.schema.fields]).add("period", LongType()).add("epoch", LongType())
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(stored).option("basePath", self.path).parquet(*folders)
        if before is not None:
            rows = rows.where(F.col("epoch") < before)
        if self.total:
            return rows.groupBy(*self.keys).agg(F.sum(self.total).alias(self.total)).select(*self.schema.names)
        latest = F.max("epoch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("latest", latest).where("epoch = latest").select(*self.schema.names)

    def _write(self, rows: DataFrame, period: int, epoch: int) -> None:
        (
            rows.select(*self.schema.names, F.lit(period).alias("period"), F.lit(epoch).alias("epoch"))
            .hint("rebalance", self.by)  # few files a date, several for a heavy one
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.by, "period", "epoch")
            .parquet(self.path)
        )

    def _start_period(self, spark: SparkSession, parts: list, period: int) -> None:
        """Carry the rows of earlier periods over, for the parts that ``period`` has not touched yet."""
        new = [p for p in parts if (period, str(p)) not in self._started]
        if period > 0 and new:
            latest = {}
            for folder in self._folders(spark, new):
                part, number = folder.rsplit("/", 2)[-2:]
                latest[part] = max(latest.get(part, -1), int(number.partition("=")[2]))
            old = [f"{self.path}/{part}/period={number}" for part, number in latest.items() if number < period]
            if old:
                # as if written by the last epoch before the period
                self._write(self._rows(spark, old), period, period * self.period - 1)
        self._started.update((period, str(p)) for p in new)

    def before(self, spark: SparkSession, epoch: int, parts: list) -> DataFrame:
        """The rows of some parts as they were before ``epoch``."""
        period = epoch // self.period
        self._start_period(spark, parts, period)
        return self._rows(spark, self._folders(spark, parts, period), epoch)

    def write(self, rows: DataFrame, epoch: int, parts: list) -> None:
        """Store the rows of ``epoch``, all of which belong to ``parts``."""
        self._start_period(rows.sparkSession, parts, epoch // self.period)
        self._write(rows, epoch // self.period, epoch)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table as it is now."""
        latest = {}
        for folder in self._folders(spark):
            part, _, number = folder.rpartition("/period=")
            latest[part] = max(latest.get(part, -1), int(number))
        return self._rows(spark, [f"{part}/period={number}" for part, number in latest.items()])
