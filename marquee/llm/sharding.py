"""Sharding over fixed virtual slots.

A record's key is hashed into one of thousands of slots, and a small map says
which shard holds each slot.  Slots never change; only the map does.  It is
made from the bytes found in every slot, so that shards come out near equal in
bytes, and is edited when they no longer are or when the number of shards
changes: only as many slots move as it takes.  Every edit is stored as a new
version of the map.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.store import table
from marquee.runtime import new_run_root

#: A slot is written by one task: at 100 TB it holds 6 GB, which spills but works.
SLOTS = 1 << 14
SHARDS = 24
#: Bytes besides the text that a stored record takes.
RECORD_BYTES = 8
#: Texts of this many bytes go into one file.
FILE_BYTES = 1 << 28
#: Shards may exceed the mean by this share before slots leave them.
SLACK = 0.001


def record_bytes() -> Column:
    """UTF-8 bytes of the text, none for NULL, and of the record around it."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES


def virtual_slot() -> Column:
    """The slot of a doc_id; records without one go by their text."""
    return F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(SLOTS)).cast("int")


def edited_map(sizes: list[int], shards: int, before: list[int] | None = None) -> list[int]:
    """The shard of every slot, given the bytes in each.

    Slots stay where the map before has them, unless their shard is gone or
    holds more than its share; those that must move go, largest first, to the
    shard with the fewest bytes.  Slots without bytes are spread by number.
    """
    held = [s if s < shards else None for s in before] if before else [None] * len(sizes)
    load, share = [0] * shards, sum(sizes) / shards
    for slot, shard in enumerate(held):
        if shard is not None:
            load[shard] += sizes[slot]
    by_size = sorted(range(len(sizes)), key=lambda slot: (-sizes[slot], slot))
    for slot in by_size:
        shard = held[slot]
        if shard is not None and load[shard] > share * (1 + SLACK) and 0 < sizes[slot] <= load[shard] - share:
            load[shard] -= sizes[slot]
            held[slot] = None
    emptiest = [(bytes_held, shard) for shard, bytes_held in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in by_size:
        if held[slot] is None and sizes[slot]:
            bytes_held, shard = emptiest[0]
            held[slot] = shard
            heapq.heapreplace(emptiest, (bytes_held + sizes[slot], shard))
    fewest = [(held.count(shard), shard) for shard in range(shards)]
    heapq.heapify(fewest)
    for slot in by_size:
        if held[slot] is None:
            slots_held, shard = fewest[0]
            held[slot] = shard
            heapq.heapreplace(fewest, (slots_held + 1, shard))
    return held


def stored_map(spark: SparkSession, folder: str) -> tuple[int, list[int] | None]:
    """The number of the newest whole version of the map, and the shard of each
    slot in it; 0 and None before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/maps/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    versions = [int(f.getPath().getParent().getName()) for f in found or []]
    if not versions:
        return 0, None
    rows = spark.read.parquet(f"{folder}/maps/{max(versions)}").select("slot", "shard").collect()
    return max(versions), [shard for _, shard in sorted(rows)]


def write_shards(documents: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write documents (doc_id, text, others) to shards 0 to shards - 1 and
    return them as written, with shard and place.

    place counts a shard's records from 0 without gaps, slot by slot.  Columns
    of these names in the input are replaced.  A folder used before keeps its
    map, edited for the bytes and shards of now, so most records stay in their
    shard.  Every call writes ``maps/N`` and ``records/N`` and leaves earlier
    versions alone.  Rows with the same doc_id share a slot; texts may be NULL.
    """
    spark = documents.sparkSession
    rows = documents.drop("shard", "place").withColumn("_slot", virtual_slot())
    counted = rows.groupBy("_slot").agg(F.count(F.lit(1)), F.sum(record_bytes())).collect()
    records, sizes = [0] * SLOTS, [0] * SLOTS
    for slot, count, size in counted:
        records[slot], sizes[slot] = count, size
    version, before = stored_map(spark, folder)
    chosen = edited_map(sizes, shards, before)
    files = [1 + sum(s for s, at in zip(sizes, chosen) if at == shard) // FILE_BYTES for shard in range(shards)]
    first, lines = [0] * shards, []
    for slot, shard in enumerate(chosen):
        lines.append((slot, shard, slot % files[shard], first[shard], records[slot], sizes[slot]))
        first[shard] += records[slot]
    shape = "slot int, shard int, file int, first long, records long, bytes long"
    spark.createDataFrame(lines, shape).coalesce(1).write.mode("overwrite").parquet(f"{folder}/maps/{version + 1}")

    slots = spark.createDataFrame(lines, shape).selectExpr("slot _slot", "shard", "file _file", "first _first")
    in_slot = Window.partitionBy("shard", "_file", "_slot").orderBy("doc_id", F.crc32("text"))
    placed = (
        rows.join(F.broadcast(slots), "_slot")
        .repartition("shard", "_file")  # the window and the writer keep this partitioning
        .withColumn("place", F.col("_first") + F.row_number().over(in_slot) - 1)
        .select(*rows.drop("_slot").columns, "place", "shard")
    )
    path = f"{folder}/records/{version + 1}"
    placed.write.mode("overwrite").partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies after writing all of them to 24 shards of near
    equal bytes, with size and checksum of its text as read from there."""
    written = write_shards(table(spark, folder, "documents"), new_run_root(spark, "shards"))
    return written.select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        virtual_slot().alias("virtual_slot"),
    )
