"""The raw feeds as stored Parquet tables.

A data folder holds one Parquet table per feed (``catalog_titles``,
``rating_rows``, ``feed_files``, ``catalog_updates``).  The loaders below
shape them exactly as the CSV ingest would land them in bronze: every
column lowerCamelCase, the file lineage as ``_sourceFile``, ``''`` read as
NULL.  Year-folder selection is written as ``startswith`` predicates so it
reaches the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.names import lower_camel
from marquee.functions.values import blank_to_null_sql, quoted

CATALOG = "catalog_titles"
RATINGS = "rating_rows"
FEED_FILES = "feed_files"
CATALOG_CHANGES = "catalog_updates"
WITHDRAWALS = "catalog_withdrawals"

# Year folders of the usual ratings run.
FIRST_RATINGS_YEAR = 2010
LAST_RATINGS_YEAR = 2025

# Columns of the bronze ratings table, in order: every synonym the feed uses.
BRONZE_RATINGS_COLUMNS = [
    "title", "year", "releaseYear", "startYear",
    "rating", "imdbRating", "averageRating",
    "votes", "numVotes",
    "runtime", "runtimeMin", "runtimeMinutes",
    "certificate", "certification", "ageCertification",
    "directors", "director", "directorPersonId", "directorName",
    "_sourceFile",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def files_digest(table: DataFrame) -> str:
    """A digest of the names, sizes and modification times of a table's files,
    which changes when the table is refreshed in place.  Each file adds one hash."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    return str(tuple(files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()))


def in_year_folders(path: str, feed: str, first_year: int, last_year: int) -> Column:
    """True for paths under ``<feed>/YYYY/`` with YYYY in the inclusive range.

    Written as an OR of prefix patterns, which Spark turns into
    ``StartsWith`` filters pushed to Parquet, so row groups can be skipped
    by their min/max statistics on the path column.
    """
    terms = [f"{quoted(path)} LIKE '{feed}/{y}/%'" for y in range(first_year, last_year + 1)]
    return F.expr(" OR ".join(terms) if terms else "false")


def as_bronze(df: DataFrame, source_col: str = "source_file", drop: tuple[str, ...] = ()) -> DataFrame:
    """Rename to lowerCamelCase, lineage to ``_sourceFile``, ``''`` to NULL
    (one projection)."""
    exprs = []
    for field in df.schema.fields:
        if field.name in drop:
            continue
        name = "_sourceFile" if field.name == source_col else lower_camel(field.name)
        e = quoted(field.name)
        if field.dataType.simpleString() == "string" and field.name != source_col:
            e = blank_to_null_sql(e)
        exprs.append(f"{e} AS {quoted(name)}")
    return df.selectExpr(*exprs)


def bronze_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog feed as the bronze catalog table holds it."""
    return as_bronze(read_table(spark, data_dir, CATALOG))


def bronze_ratings(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_RATINGS_YEAR,
    last_year: int | None = LAST_RATINGS_YEAR,
    keep_row_no: bool = False,
) -> DataFrame:
    """The ratings feed of the given year folders (every folder when
    ``last_year`` is None), as bronze holds it; ``keep_row_no`` keeps the
    record number as ``rowNo`` for audits."""
    raw = read_table(spark, data_dir, RATINGS)
    if last_year is not None:
        raw = raw.where(in_year_folders("source_file", "ratings", first_year, last_year))
    return as_bronze(raw, drop=() if keep_row_no else ("row_no",))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog change feed, raw."""
    return read_table(spark, data_dir, CATALOG_CHANGES)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of delivered files."""
    return read_table(spark, data_dir, FEED_FILES)
