"""Newly listed movies that still have no rating when their time is up.

One streaming aggregate per title and year keeps when a movie was first listed and
when its first rating arrived.  Both are minima, so order, repeats and grouping of
arrivals cannot matter.  The clock is the latest change time seen: every change
also counts for a row without a title, whose maximum it is.

A micro-batch stores what it learnt of listed movies, and what that and the moved
clock change: movies that are overdue now, and earlier warnings that late arrivals
have taken back.  Folders are named after the micro-batch and rewritten if it runs
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.values import utc_instant
from marquee.plans.silver import ENTITY_KEY, catalog_typed, clean_ratings
from marquee.plans.timelines import has_score
from marquee.sources.feeds import as_bronze
from marquee.streaming.catalog_changes import BATCH_COLUMN, COMPACT_EVERY, finished_batches

#: Hours a movie may be listed without a rating.
GRACE_HOURS = 90 * 24
STATE = "title string, releaseYear int, listedAt timestamp, ratedAt timestamp, seenAt timestamp"


def first_moments(changes: DataFrame, ratings: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per title and year: listedAt, the first change that lists it as a movie, and
    ratedAt, the first arrival of a numeric rating; and the clock, seenAt, in the row
    without title and year.

    ``changes`` and ``ratings`` are raw feed rows, as streams or tables; ratings
    arrive when ``feed_files`` says their file did.
    """
    typed = catalog_typed(as_bronze(changes)).withColumn("at", utc_instant("changedAt"))
    lists = "type = 'Movie' AND title <> '' AND releaseYear IS NOT NULL"
    nothing = F.lit(None).cast("timestamp")
    listing = F.when(F.expr(lists), F.struct("title", "releaseYear", F.col("at").alias("listedAt"), nothing.alias("seenAt")))
    clock = F.struct(F.lit(None).cast("string").alias("title"), F.lit(None).cast("int").alias("releaseYear"),
                     nothing.alias("listedAt"), F.col("at").alias("seenAt"))
    listed = typed.select(F.explode(F.array_compact(F.array(listing, clock))).alias("event")).select("event.*")
    files = feed_files.select(F.col("file_path").alias("_sourceFile"), utc_instant("delivered_at").alias("ratedAt"))
    rated = clean_ratings(as_bronze(ratings)).where(has_score()).join(files, "_sourceFile").select(*ENTITY_KEY, "ratedAt")
    arrived = listed.unionByName(rated, allowMissingColumns=True)
    return arrived.groupBy(*ENTITY_KEY).agg(
        F.min("listedAt").alias("listedAt"), F.min("ratedAt").alias("ratedAt"), F.max("seenAt").alias("seenAt"))


def overdue(state: DataFrame) -> DataFrame:
    """Movies whose grace ended by the clock without a rating having arrived."""
    clock = state.agg(F.max("seenAt").alias("now"))
    due = F.col("listedAt") + F.expr(f"INTERVAL {GRACE_HOURS} HOURS")
    late = state.where("listedAt IS NOT NULL").withColumn("dueAt", due).where("ratedAt IS NULL OR ratedAt > dueAt")
    return late.join(F.broadcast(clock), F.col("dueAt") <= F.col("now")).select(*ENTITY_KEY, "listedAt", "dueAt")


def start_unrated_movies(changes: DataFrame, ratings: DataFrame, feed_files: DataFrame, catalog: DataFrame,
                         out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start watching; ``changes`` and ``ratings`` are streams as
    :func:`first_moments` takes them.  Movies that ``catalog`` (title, releaseYear)
    has already are not new."""
    out_root = out_root.rstrip("/")

    def sink(touched: DataFrame, batch_id: int) -> None:
        s, folder = touched.sparkSession, f"{BATCH_COLUMN}={batch_id:08d}"
        # Ratings of titles not listed yet wait in the stream's own state.
        known = touched.where("listedAt IS NOT NULL OR seenAt IS NOT NULL").join(catalog, ENTITY_KEY, "left_anti")
        known.write.mode("overwrite").parquet(f"{out_root}/touched/{folder}")
        before, now = overdue(_state(s, out_root, batch_id)), overdue(_state(s, out_root, batch_id + 1))
        news = now.exceptAll(before).withColumn("overdue", F.lit(True)).unionByName(
            before.exceptAll(now).withColumn("overdue", F.lit(False)))
        news.write.mode("overwrite").parquet(f"{out_root}/warnings/{folder}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            _state(s, out_root, batch_id + 1).write.mode("overwrite").parquet(f"{out_root}/snapshots/{folder}")

    writer = first_moments(changes, ratings, feed_files).writeStream.foreachBatch(sink).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _state(spark: SparkSession, out_root: str, before: int) -> DataFrame:
    """What was known of listed movies after the micro-batches below ``before``."""
    whole = finished_batches(spark, f"{out_root}/snapshots", before)[-1:]
    since = [i for i in finished_batches(spark, f"{out_root}/touched", before) if not whole or i > whole[0]]
    paths = [f"{out_root}/snapshots/{BATCH_COLUMN}={i:08d}" for i in whole]
    paths += [f"{out_root}/touched/{BATCH_COLUMN}={i:08d}" for i in since]
    rows = spark.read.schema(STATE).parquet(*paths) if paths else spark.createDataFrame([], STATE)
    return rows.groupBy(*ENTITY_KEY).agg(*[f(c).alias(c) for f, c in (
        (F.min, "listedAt"), (F.min, "ratedAt"), (F.max, "seenAt"))])


def unrated_movies(spark: SparkSession, out_root: str) -> DataFrame:
    """All movies overdue as of the last micro-batch."""
    return overdue(_state(spark, out_root.rstrip("/"), 1 << 62))


def warnings(spark: SparkSession, out_root: str) -> DataFrame:
    """Every warning in the order given, ``_microBatch`` by micro-batch; those with
    ``overdue`` false take an earlier one back."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/warnings")
