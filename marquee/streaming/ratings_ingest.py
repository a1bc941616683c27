"""Continuous ingest of ratings files as they land.

A file stream source over ``<landing>/*/*.csv`` lists new files and records
them in its checkpoint, so each file is taken once across restarts.  Only
the file paths flow through the stream (the ``binaryFile`` source reads no
content when only ``path`` is selected); each micro-batch then reads its
files with the batch CSV reader, every file by its own header, and writes
them to a folder named after the micro-batch id.  Rewriting that folder is
idempotent, so a micro-batch replayed after a failure never appends twice.

Each micro-batch costs a few jobs, however small it is, so it takes thousands of
files where so many wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.runtime import checkpoint_frame
from marquee.sources.csv_files import first_lines, literal_path, plain_path, read_csv_feed
from marquee.sources.feeds import BRONZE_RATINGS_COLUMNS
from marquee.streaming.catalog_changes import ANY_AGE

BATCH_COLUMN = "_microBatch"
# The fixed schema of the binaryFile source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Files a micro-batch takes at most.  Only their paths pass through the Spark driver.
FILES_PER_TRIGGER = 4096
#: Spark starts up to this many tasks to look up a micro-batch's files, by default one for each.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = "32"


def start_ratings_ingest(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                         files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops."""
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", ANY_AGE)
        .option("pathGlobFilter", "*.csv").load(f"{landing_root.rstrip('/')}/*")  # lists folders, not single files
        .select(plain_path().alias("path"))
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = [literal_path(r["path"]) for r in batch.collect()]
        if not paths:
            return
        headers = checkpoint_frame(first_lines(batch))
        rows = read_csv_feed(batch.sparkSession, paths, columns=BRONZE_RATINGS_COLUMNS, headers=headers)
        rows.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id:08d}")

    writer = files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    usual = spark.conf.get(LISTING)
    spark.conf.set(LISTING, LISTING_TASKS)
    try:
        return writer.start()  # the stream keeps the settings it starts with
    finally:
        spark.conf.set(LISTING, usual)


def ingested_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The bronze ratings rows landed so far."""
    return spark.read.parquet(table_path).select(*BRONZE_RATINGS_COLUMNS)
