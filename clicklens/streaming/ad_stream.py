"""The ad stream job: one filtered click stream kept in five result tables.

Every Spark micro-batch (epoch) runs ``process_batch`` through
``foreachBatch``:

1. parse the records; malformed lines go to ``ad_click_rejects``;
2. read the stored bans, and the click counts of the days that the batch touches;
3. find new bans: per 5-second feed batch, a user's running count on one
   (day, ad) (stored total plus this epoch's batches so far) above the
   threshold bans the user from the next feed batch on;
4. count the accepted clicks (no ban, or a feed batch not after the ban) once, and
   add these counts to the result tables;
5. rank the ads of each touched (day, province) anew: counts only rise, so the
   leaders are among the old ones and those just clicked.

The feed batch of a record comes from its arrival time, so the tables are
the same however records are grouped into Spark micro-batches, and every
write is an overwrite of the epoch's own partition, so retries and restarts
from the checkpoint do not count anything twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from clicklens.operators import ads
from clicklens.sinks.stream_tables import StreamTable
from clicklens.sources.files import matching

BAN_BUCKETS = 4

USER_COUNT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("user_id", LongType()),
        StructField("ad_id", LongType()),
        StructField("click_count", LongType()),
    ]
)
BLACKLIST_SCHEMA = StructType(
    [StructField("user_id", LongType()), StructField("banned_batch", LongType()), StructField("bucket", IntegerType())]
)
AD_STAT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("province", StringType()),
        StructField("city", StringType()),
        StructField("ad_id", LongType()),
        StructField("click_count", LongType()),
    ]
)
PROVINCE_TOP_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("province", StringType()),
        StructField("ad_id", LongType()),
        StructField("click_count", LongType()),
    ]
)
TREND_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("ad_id", LongType()),
        StructField("click_count", LongType()),
    ]
)
REJECT_SCHEMA = StructType(
    [StructField("record_id", LongType()), StructField("arrival_time", TimestampType()), StructField("line", StringType())]
)

OUTPUT_TABLES = (
    "ad_user_click_count",
    "ad_blacklist",
    "ad_stat",
    "ad_province_top3",
    "ad_click_trend",
    "ad_click_rejects",
)


def _start(
    records: DataFrame, process, checkpoint_dir: str, available_now: bool, processing_time: str = "5 seconds", mode: str = "append"
) -> StreamingQuery:
    writer = records.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _days(clicks: DataFrame) -> list[dt.date]:
    return [row[0] for row in clicks.select("date").distinct().collect()]


class AdStreamJob:
    """Keeps the ad result tables under ``out_dir`` current from a click stream."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        threshold: int = ads.CLICK_THRESHOLD,
        top_k: int = 3,
        origin: dt.datetime = ads.DEFAULT_BATCH_ORIGIN,
        period: int = 20,
    ):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.threshold = threshold
        self.top_k = top_k
        self.origin = origin

        def table(name: str, schema: StructType, keys: tuple[str, ...], total: str | None = "click_count", by: str = "date"):
            return StreamTable(f"{self.out_dir}/{name}", schema, keys, total, by, period)

        self.tables = {
            "ad_user_click_count": table("ad_user_click_count", USER_COUNT_SCHEMA, ("date", "user_id", "ad_id")),
            "ad_blacklist": table("ad_blacklist", BLACKLIST_SCHEMA, ("user_id",), None, "bucket"),
            "ad_stat": table("ad_stat", AD_STAT_SCHEMA, ("date", "province", "city", "ad_id")),
            "ad_province_top3": table("ad_province_top3", PROVINCE_TOP_SCHEMA, ("date", "province"), None),
            "ad_click_trend": table("ad_click_trend", TREND_SCHEMA, ("date", "hour", "minute", "ad_id")),
            # the totals that the leaders are ranked by
            "province_totals": table("province_totals", PROVINCE_TOP_SCHEMA, ("date", "province", "ad_id")),
        }

    @property
    def _rejects(self) -> str:
        return f"{self.out_dir}/ad_click_rejects"

    def read(self, name: str) -> DataFrame:
        """The current content of one output table."""
        if name != "ad_click_rejects":
            return self.tables[name].read(self.spark).drop("bucket")
        written = matching(self.spark, f"{self._rejects}/epoch=*")
        return self.spark.read.schema(REJECT_SCHEMA).parquet(*written) if written else self.spark.createDataFrame([], REJECT_SCHEMA)

    def row_counts(self) -> DataFrame:
        """One row per output table with its current row count (lazy)."""
        parts = [
            self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in OUTPUT_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of raw log records; safe to run again for the same epoch."""
        spark = batch.sparkSession
        t = self.tables
        records = ads.parsed_log(batch, self.origin).persist()
        clicks = records.where("valid").select(*ads.CLICK_COLUMNS)
        rejects = records.where("NOT valid").select(*REJECT_SCHEMA.names)
        days, buckets = _days(clicks), list(range(BAN_BUCKETS))

        known_bans = t["ad_blacklist"].before(spark, epoch_id, buckets).drop("bucket")
        per_batch = ads.batch_click_counts(clicks).join(known_bans, "user_id", "left_anti")
        over = ads.ban_candidates(per_batch, t["ad_user_click_count"].before(spark, epoch_id, days), self.threshold)
        new_bans = over.groupBy("user_id").agg(F.min("batch_id").alias("banned_batch")).persist()

        accepted = ads.accepted_clicks(clicks, known_bans.unionByName(new_bans))
        counts = ads.click_counts(accepted).persist()
        counts.count()  # the writes below run at the same time, and share it

        def added(*keys: str) -> DataFrame:
            return counts.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))

        leaders = self._leaders(added("date", "province", "ad_id"), epoch_id, days)
        writes = [
            lambda: rejects.write.mode("overwrite").parquet(f"{self._rejects}/epoch={epoch_id}"),
            lambda: t["ad_blacklist"].write(
                new_bans.withColumn("bucket", F.pmod("user_id", F.lit(BAN_BUCKETS)).cast("int")), epoch_id, buckets
            ),
            *(
                lambda name=name: t[name].write(added(*t[name].keys), epoch_id, days)
                for name in ("ad_user_click_count", "ad_stat", "ad_click_trend", "province_totals")
            ),
            lambda: t["ad_province_top3"].write(leaders, epoch_id, days),
        ]
        with ThreadPoolExecutor(len(writes)) as pool:
            for done in [pool.submit(write) for write in writes]:
                done.result()
        for df in (counts, new_bans, records):
            df.unpersist()

    def _leaders(self, clicked: DataFrame, epoch_id: int, days: list[dt.date]) -> DataFrame:
        """The leading ads of the provinces with new clicks: ``clicked`` has these per day, province and ad."""
        spark, keys = clicked.sparkSession, ["date", "province", "ad_id"]
        earlier = self.tables["province_totals"].before(spark, epoch_id, days).join(clicked, keys, "left_semi")
        risen = ads.province_ad_clicks(earlier.unionByName(clicked))
        others = (
            self.tables["ad_province_top3"].before(spark, epoch_id, days)
            .join(clicked, ["date", "province"], "left_semi")
            .join(clicked, keys, "left_anti")
        )
        return ads.province_top_ads(risen.unionByName(others), self.top_k)

    def start(
        self, records: DataFrame, checkpoint_dir: str, processing_time: str = "5 seconds", available_now: bool = False
    ) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops when the input is drained."""
        return _start(records, self.process_batch, checkpoint_dir, available_now, processing_time)


class CityClickTotalsStream:
    """Standalone running click totals per (day, province, city, ad), no blacklist.

    A streaming aggregation in update mode: Spark's state store holds the
    totals and each micro-batch emits only its changed keys, which are
    written as new values of their keys.
    """

    def __init__(self, spark: SparkSession, out_dir: str, origin: dt.datetime = ads.DEFAULT_BATCH_ORIGIN):
        self.spark = spark
        self.origin = origin
        keys = ("date", "province", "city", "ad_id")
        self.table = StreamTable(f"{out_dir.rstrip('/')}/ad_city_click_totals", AD_STAT_SCHEMA, keys)

    def _write(self, changed: DataFrame, epoch_id: int) -> None:
        changed = changed.persist()
        self.table.write(changed, epoch_id, _days(changed))
        changed.unpersist()

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
        counts = (
            ads.parse_ad_clicks(records, self.origin)
            .groupBy("date", "province", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count"))
        )
        return _start(counts, self._write, checkpoint_dir, available_now, mode="update")

    def read(self) -> DataFrame:
        return self.table.read(self.spark)


MINUTE_SCHEMA = StructType(
    [StructField("minute_start", TimestampType()), StructField("ad_id", LongType()), StructField("click_count", LongType())]
)
SEEN_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("event_time", TimestampType())])


class WatermarkedTrendStream:
    """Standalone per-minute clicks per ad, dropping clicks behind the watermark.

    Before feed batch b the watermark is the largest event time of earlier feed
    batches minus ``delay_minutes``.  Minutes that end behind the watermark of the latest
    feed batch can no longer change: each epoch writes them once, as final rows.  The open
    minutes, and the largest event time of each recent feed batch, are handed from epoch
    to epoch, so an epoch reads what the one before it wrote and nothing else.

    Feed batches arrive in order.  One of them may span several epochs.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        delay_minutes: int = 60,
        origin: dt.datetime = ads.DEFAULT_BATCH_ORIGIN,
    ):
        self.spark = spark
        self.base = f"{out_dir.rstrip('/')}/ad_click_trend_watermarked"
        self.delay = f"INTERVAL {int(delay_minutes)} MINUTES"
        self.delay_minutes = delay_minutes
        self.origin = origin

    def _handed_over(self, spark: SparkSession, name: str, schema: StructType, epoch: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.base}/{name}/epoch={epoch}") if epoch >= 0 else spark.createDataFrame([], schema)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of raw log records; safe to run again for the same epoch."""
        spark = batch.sparkSession
        clicks = ads.parse_ad_clicks(batch, self.origin).persist()
        earlier = self._handed_over(spark, "seen", SEEN_SCHEMA, epoch_id - 1)
        counts = ads.watermarked_minute_counts(clicks, earlier, self.delay_minutes)
        minutes = (
            self._handed_over(spark, "open", MINUTE_SCHEMA, epoch_id - 1).unionByName(counts)
            .groupBy("minute_start", "ad_id").agg(F.sum("click_count").alias("click_count")).persist()
        )
        seen = ads.latest_event_times(clicks.select("batch_id", "event_time").unionByName(earlier)).persist()
        latest = seen.agg(F.max("batch_id")).scalar()
        watermark = seen.where(F.col("batch_id") < latest).agg(F.max("event_time") - F.expr(self.delay)).first()[0]
        closed = F.lit(False) if watermark is None else F.col("minute_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(watermark)
        # the open minutes come last: with them, the epoch is complete
        for name, rows in (("final", minutes.where(closed)), ("seen", seen), ("open", minutes.where(~closed))):
            rows.write.mode("overwrite").parquet(f"{self.base}/{name}/epoch={epoch_id}")
        for df in (minutes, seen, clicks):
            df.unpersist()

    def start(self, records: DataFrame, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
        return _start(records, self.process_batch, checkpoint_dir, available_now)

    def read(self) -> DataFrame:
        """The final minutes and those still open, as of the latest complete epoch."""
        done = [int(path.split("epoch=")[1].split("/")[0]) for path in matching(self.spark, f"{self.base}/open/epoch=*/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame([], MINUTE_SCHEMA)
        final = [path for path in matching(self.spark, f"{self.base}/final/epoch=*") if int(path.rpartition("=")[2]) <= max(done)]
        return self.spark.read.schema(MINUTE_SCHEMA).parquet(*final, f"{self.base}/open/epoch={max(done)}")
