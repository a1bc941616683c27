"""Distinct titles by any mix of year, certificate and type, from small summaries.

Each catalog file is summarised once: a HyperLogLog sketch of its titles for every
combination of values.  Sketches have a fixed greatest size and can be merged in
any order, even the same one twice, so a report over all files reads no titles and
a new file needs only its own summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tables import write_table
from marquee.plans.silver import catalog_before_dedupe

DIMENSIONS = ["releaseYear", "rating", "type"]
#: Sketches of 2^12 registers err by 1.6% (one standard deviation); few titles are counted exactly.
SKETCH_SIZE = 12


def file_summaries(bronze_catalog: DataFrame) -> DataFrame:
    """One sketch of the titles per source file and combination of DIMENSIONS."""
    rows = catalog_before_dedupe(bronze_catalog)
    return rows.groupBy("_sourceFile", *DIMENSIONS).agg(F.hll_sketch_agg("title", SKETCH_SIZE).alias("titles"))


def summarise_new_files(spark: SparkSession, bronze_catalog: DataFrame, name: str, path: str) -> None:
    """Add the summaries of files that the stored table does not have yet."""
    if spark.catalog.tableExists(name):
        known = spark.table(name).select("_sourceFile").distinct()
        bronze_catalog = bronze_catalog.join(known, "_sourceFile", "left_anti")
    write_table(spark, file_summaries(bronze_catalog), name, path, mode="append_strict")


def catalog_cube(summaries: DataFrame) -> DataFrame:
    """Estimated distinct titles for each of the eight groupings by DIMENSIONS."""
    # Merging the files first leaves few rows for the cube to multiply by eight.
    merged = summaries.groupBy(*DIMENSIONS).agg(F.hll_union_agg("titles").alias("titles"))
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]))
    return merged.cube(*DIMENSIONS).agg(
        F.array_join(names, ",").alias("groupedBy"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("distinctTitles"),
    ).select("groupedBy", *DIMENSIONS, "distinctTitles")
