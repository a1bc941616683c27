"""Physical plans: pushdown, pruning, shuffle count and no Python UDF on the
layer path; the results do not change with ANSI mode or partitioning."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee import jobs
from marquee.plans.gold import conform_movies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_folders_reach_the_scan(spark):
    plan = _plan(jobs.silver_ratings(spark, data_dir("sf0.01")))
    assert "PushedFilters: [Or(" in plan and "StringStartsWith(source_file,ratings/2010/)" in plan


def test_reports_read_only_needed_columns(spark):
    plan = _plan(jobs.titles_per_year(spark, data_dir("sf0.01")))
    scan_lines = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert all("listed_in" not in ln for ln in scan_lines)


def test_gold_from_stored_silver_shuffles_twice_and_uses_no_python(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="plan-silver-")
    jobs.silver_catalog(spark, folder).write.parquet(f"{root}/catalog")
    jobs.silver_ratings(spark, folder).write.parquet(f"{root}/ratings")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        gold = conform_movies(spark.read.parquet(f"{root}/catalog"), spark.read.parquet(f"{root}/ratings"))
        plan = _plan(gold)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_layers_do_not_depend_on_ansi_mode_or_partitions(spark):
    folder = data_dir("odd")

    def bag(df):
        return sorted(map(repr, df.collect()))

    before = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        on = bag(jobs.gold_movies(spark, folder))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        off = bag(jobs.gold_movies(spark, folder))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before[0])
        spark.conf.set("spark.sql.shuffle.partitions", before[1])
    assert on == off


def test_gold_keys_are_the_distinct_catalog_movie_keys(spark):
    folder = data_dir("odd")
    gold = jobs.gold_movies(spark, folder)
    movies = jobs.silver_catalog(spark, folder).where(F.col("type") == "Movie").select("title", "releaseYear")
    assert gold.count() == gold.select("title", "releaseYear").distinct().count()
    assert sorted(map(tuple, gold.select("title", "releaseYear").distinct().collect()), key=repr) == \
        sorted(map(tuple, movies.distinct().collect()), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_genre_charts_follow_from_the_gold_rows(spark, scale):
    folder = data_dir(scale)
    movies = [r for r in jobs.gold_movies(spark, folder).collect()
              if r.imdbRating is not None and r.imdbRating == r.imdbRating and (r.imdbVotes or 0) > 0]
    mean = math.fsum(r.imdbRating for r in movies) / len(movies)
    by_genre = {}
    for r in movies:
        weighted = (r.imdbVotes * r.imdbRating + 1000 * mean) / (r.imdbVotes + 1000)
        for genre in {g.strip() for g in (r.listedIn or "").split(",")} - {""}:
            by_genre.setdefault(genre, []).append((-round(weighted, 9), -r.imdbVotes, r.title, r.releaseYear or 0))
    want = {(g, n, *row) for g, rows in by_genre.items() for n, row in enumerate(sorted(rows)[:100], 1)}
    got = {(r.genre, r["rank"], -round(r.weightedRating, 9), -r.imdbVotes, r.title, r.releaseYear or 0)
           for r in jobs.genre_charts(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("report", [jobs.titles_per_year, jobs.titles_per_year_growth, jobs.top_certifications,
                                    jobs.certification_mix_per_year])
def test_catalog_reports_read_no_ratings(spark, report):
    plan = report(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "imdb_rating" not in plan and "num_votes" not in plan
