"""Cheap estimates with bounded error, from Spark's built-in sketches.

Each is a single aggregation whose per-task state is a fixed-size sketch,
merged after the shuffle, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import is_blank

# Log2 of the values a theta sketch keeps: counts up to that many are exact,
# larger ones have a relative standard error of 1 / sqrt(2 ** 14), 0.8%.
THETA_LOG_ENTRIES = 14
# Items tracked by the frequent-items sketch behind ``approx_top_k``.
TOP_K_TRACKED = 10000
# Accuracy of ``percentile_approx``: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def distinct_titles_per_year(silver_catalog: DataFrame) -> DataFrame:
    """Estimated distinct titles per release year (theta sketch)."""
    return silver_catalog.groupBy("releaseYear").agg(
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(title, {THETA_LOG_ENTRIES}))").alias("distinctTitles"))


def top_directors(silver_ratings: DataFrame, k: int = 25) -> DataFrame:
    """The heaviest primary directors of the ratings with approximate counts
    (frequent-items sketch)."""
    top = silver_ratings.where(~is_blank("primaryDirector")).agg(
        F.call_function("approx_top_k", F.col("primaryDirector"), F.lit(k), F.lit(TOP_K_TRACKED)).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("director"), F.col("t.count").cast("bigint").alias("approxRows")
    ).orderBy(F.col("approxRows").desc(), F.col("director"))


def vote_quantiles(silver_ratings: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile votes per age certificate."""
    rows = silver_ratings.where(F.col("ageCertification").isNotNull() & F.col("imdbVotes").isNotNull())
    q = F.percentile_approx("imdbVotes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("ageCertification").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "ageCertification", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def median_rating_per_file_year(silver_ratings: DataFrame) -> DataFrame:
    """Median numeric rating per ratings file year."""
    rows = silver_ratings.where(F.col("imdbRating").isNotNull() & ~F.isnan("imdbRating"))
    return rows.groupBy("fileYear").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("imdbRating", 0.5, PERCENTILE_ACCURACY).alias("medianRating"))
