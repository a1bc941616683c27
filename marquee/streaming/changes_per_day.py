"""Catalog changes per UTC day of change time, with a watermark that
separates late arrivals.

Event time is ``changed_at``; the delivery batch is ``batch_no``.  The
watermark in force for a delivery batch is the greatest change time of all
earlier delivery batches minus the allowed delay (none before the first
batch).  A change is late when its day ends at or before that watermark:
its day was already final, so it goes to a side table and is not added to
the day's on-time count.

The watermark is tied to delivery batches, not to Spark's micro-batch
boundaries, so a micro-batch may carry several delivery batches and the
result is the same.  Each micro-batch keeps one progress row per delivery
batch (its greatest change time), so the running maximum for the next
batches comes from a table of one row per batch, never from the changes.
Every output is written to a folder named after the micro-batch id and
rewritten on replay, so a restart never double-counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.streaming.catalog_changes import ANY_AGE

# Allowed lateness of a change behind the latest change time seen.
WATERMARK_DELAY_DAYS = 7
BATCH_COLUMN = "_microBatch"


def _progress(spark: SparkSession, out_root: str, before: int) -> DataFrame:
    path = f"{out_root}/progress"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], "batch_no bigint, maxChangedAt timestamp_ntz")
    return spark.read.parquet(path).where(F.col(BATCH_COLUMN) < before).select("batch_no", "maxChangedAt")


def classify(batch: DataFrame, earlier_progress: DataFrame, delay_days: int = WATERMARK_DELAY_DAYS) -> DataFrame:
    """Distinct changes of some delivery batches with ``day`` and ``late``,
    given the progress rows of all earlier delivery batches."""
    changes = batch.dropDuplicates(["change_seq"]).select(
        "change_seq", "batch_no", "changed_at", F.to_date("changed_at").alias("day"))
    here = changes.groupBy("batch_no").agg(F.max("changed_at").alias("maxChangedAt"))
    # A micro-batch has few delivery batches.  All earlier progress shrinks to one
    # maximum before each of them, so the window never sees the history.
    numbers = sorted(r["batch_no"] for r in here.select("batch_no").collect())
    following = F.array_min(F.filter(F.array(*map(F.lit, numbers)).cast("array<bigint>"), lambda n: n > F.col("batch_no")))
    before = earlier_progress.groupBy(following.alias("batch_no")).agg(F.max("maxChangedAt").alias("before"))
    in_order = Window.orderBy("batch_no")
    marks = here.join(before, "batch_no", "left").select("batch_no", F.greatest(
        F.max("before").over(in_order),
        F.max("maxChangedAt").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
    ).alias("_seen"))
    watermark = F.col("_seen") - F.expr(f"INTERVAL {delay_days} DAYS")
    day_end = F.to_timestamp_ntz(F.date_add("day", 1))
    return changes.join(marks, "batch_no").select(
        "change_seq", "batch_no", "changed_at", "day",
        F.coalesce(day_end <= watermark, F.lit(False)).alias("late"))


def start_changes_per_day(spark: SparkSession, landing_root: str, schema: StructType, out_root: str,
                          checkpoint: str, files_per_trigger: int = 16,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream over the change batch files under ``landing_root``."""
    out_root = out_root.rstrip("/")
    changes = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", ANY_AGE)
        .parquet(landing_root).select("change_seq", "batch_no", "changed_at")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        tagged = classify(batch, _progress(s, out_root, batch_id)).persist()
        suffix = f"{BATCH_COLUMN}={batch_id:08d}"
        tagged.where("late").write.mode("overwrite").parquet(f"{out_root}/late/{suffix}")
        tagged.groupBy("day").agg(
            F.count(F.when(~F.col("late"), 1)).alias("onTime"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
        ).write.mode("overwrite").parquet(f"{out_root}/daily/{suffix}")
        tagged.groupBy("batch_no").agg(F.max("changed_at").alias("maxChangedAt")).write.mode(
            "overwrite").parquet(f"{out_root}/progress/{suffix}")
        tagged.unpersist()
        _days_passed(s, out_root, batch_id, delay_days=WATERMARK_DELAY_DAYS).write.mode("overwrite").parquet(
            f"{out_root}/final/{suffix}")

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def changes_per_day(spark: SparkSession, out_root: str) -> DataFrame:
    """Per day: changes counted on time, and late changes reported apart."""
    daily = spark.read.parquet(f"{out_root.rstrip('/')}/daily")
    return daily.groupBy("day").agg(F.sum("onTime").cast("bigint").alias("onTime"),
                                    F.sum("late").cast("bigint").alias("late"))


def _days_passed(spark: SparkSession, out_root: str, batch_id: int, delay_days: int) -> DataFrame:
    """On-time counts of the days whose end the watermark passed in this micro-batch.
    No later change is added to them."""
    def watermark(before: int):
        seen = _progress(spark, out_root, before).agg(F.max("maxChangedAt")).first()[0]
        return seen and seen - dt.timedelta(days=delay_days)

    earlier, now = watermark(batch_id), watermark(batch_id + 1)
    end = F.to_timestamp_ntz(F.date_add("day", 1))
    passed = F.lit(False) if now is None else end <= F.lit(str(now)).cast("timestamp_ntz")
    if earlier is not None:
        passed &= end > F.lit(str(earlier)).cast("timestamp_ntz")
    daily = spark.read.parquet(f"{out_root}/daily").where(F.col(BATCH_COLUMN) <= batch_id)
    return daily.where(passed).groupBy("day").agg(F.sum("onTime").cast("bigint").alias("onTime")).where("onTime > 0")


def final_days(spark: SparkSession, out_root: str) -> DataFrame:
    """The days that are over for good, each with its final on-time count.  Days
    whose first change came late are not among them."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/final").select("day", "onTime")


def late_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """The side table of late changes."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/late").drop(BATCH_COLUMN)
