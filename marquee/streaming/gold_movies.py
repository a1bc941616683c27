"""Gold movies kept current while catalog changes and ratings both arrive.

One streaming aggregate per title and year keeps the catalog record of the
latest change batch and the best ratings row seen so far.  Both are maxima, so
the order and grouping of arrivals cannot matter, a ratings row may come long
before its movie, and one checkpoint holds the progress of all sources.

Every micro-batch stores the gold rows of the keys it touched in a folder of its
own, rewritten if the micro-batch runs again; every COMPACT_EVERY micro-batches
the whole table is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.survivorship import keep_first
from marquee.plans.changes import CATALOG_STATE_COLUMNS
from marquee.plans.gold import BEST, GOLD_COLUMNS, gold_rows
from marquee.plans.silver import ENTITY_KEY, SILVER_RATINGS_COLUMNS, catalog_before_dedupe, clean_ratings
from marquee.sources.feeds import as_bronze
from marquee.streaming.catalog_changes import BATCH_COLUMN, COMPACT_EVERY, finished_batches

RECORD = [c for c in CATALOG_STATE_COLUMNS if c not in ENTITY_KEY]
#: Ratings columns in the order that decides which row is best.
RATING = ["imdbRating", "imdbVotes", *sorted(
    c for c in SILVER_RATINGS_COLUMNS if c not in (*ENTITY_KEY, "imdbRating", "imdbVotes", "_sourceFile"))]


def latest_and_best(movies: DataFrame, changes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title and year: record, the catalog record that holds, and best, the
    best ratings row; either may be NULL.

    ``movies`` are the catalog movies before all changes, one per key;
    ``changes`` and ``ratings`` are raw feed rows.  All three may be streams.
    """
    def records(rows: DataFrame, batch: str, sequence: str) -> DataFrame:
        record = F.struct(F.expr(batch).alias("batch"), F.expr(sequence).alias("sequence"), *RECORD)
        return rows.select(*ENTITY_KEY, record.alias("record"))

    best = clean_ratings(as_bronze(ratings)).select(*ENTITY_KEY, F.struct(*RATING).alias("best"))
    arrived = records(movies, "-1L", "-1L").unionByName(
        records(catalog_before_dedupe(as_bronze(changes)), "batchNo", "changeSeq"))
    arrived = arrived.unionByName(best, allowMissingColumns=True)
    return arrived.groupBy(*ENTITY_KEY).agg(F.max("record").alias("record"), F.max("best").alias("best"))


def as_gold(keys: DataFrame) -> DataFrame:
    """The gold row of every key with a catalog record; type tells whether the
    record is a movie, that is, whether gold has the row."""
    enriched = keys.where("record IS NOT NULL").select(
        *ENTITY_KEY, *[F.col(f"record.{c}") for c in RECORD], *[F.col(f"best.{c}").alias(BEST + c) for c in RATING])
    return gold_rows(enriched, set(RATING)).select(*GOLD_COLUMNS)


def start_gold_movies(movies: DataFrame, changes: DataFrame, ratings: DataFrame, out_root: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping gold under ``out_root``; the frames are streams as
    :func:`latest_and_best` takes them."""
    def sink(touched: DataFrame, batch_id: int) -> None:
        folder = f"{BATCH_COLUMN}={batch_id:08d}"
        as_gold(touched).write.mode("overwrite").parquet(f"{out_root}/touched/{folder}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            whole = current_gold(touched.sparkSession, out_root, batch_id + 1)
            whole.write.mode("overwrite").parquet(f"{out_root}/snapshots/{folder}")

    writer = latest_and_best(movies, changes, ratings).writeStream.foreachBatch(sink).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_gold(spark: SparkSession, out_root: str, before: int = 1 << 62) -> DataFrame:
    """Gold as of the micro-batches below ``before``."""
    whole = finished_batches(spark, f"{out_root}/snapshots", before)[-1:]
    since = [i for i in finished_batches(spark, f"{out_root}/touched", before) if not whole or i > whole[0]]
    stored = [("snapshots", i) for i in whole] + [("touched", i) for i in since]
    schema = spark.read.parquet(f"{out_root}/{stored[0][0]}/{BATCH_COLUMN}={stored[0][1]:08d}").schema
    rows = None
    for kind, batch in stored:
        part = spark.read.schema(schema).parquet(f"{out_root}/{kind}/{BATCH_COLUMN}={batch:08d}")
        part = part.withColumn(BATCH_COLUMN, F.lit(batch))
        rows = part if rows is None else rows.unionByName(part)
    latest = keep_first(rows, ENTITY_KEY, [f"{BATCH_COLUMN} DESC"])
    return latest.where("type = 'Movie'").select(*GOLD_COLUMNS)
