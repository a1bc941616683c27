"""Gold row versions against gold rebuilt after every batch, on made-up rows,
and gold from running aggregates against the batch result."""

from __future__ import annotations

from conftest import data_dir
from marquee import jobs
from marquee.plans.gold import catalog_movies
from marquee.sources import feeds
from marquee.streaming import gold_movies

NAN = float("nan")
RECORD = "showId string, type string, title string, releaseYear int, imdbScore double"
BEFORE = [
    ("s1", "Movie", "Dune", 2021, 8.0),
    ("s2", "TV Show", "Dune", 2021, 7.0),
    ("s3", "Movie", "Solo", None, NAN),
    ("s4", "Movie", "Quiet", 1999, None),
]
CHANGES = [
    ("s1", "Movie", "Dune", 2021, 8.0, 1, 10),  # equal to the row before
    ("s1", "Movie", "Dune", 2021, 8.5, 2, 20),
    ("s1", "Movie", "Dune", 2021, 8.7, 3, 20),  # the later change of a batch counts
    ("s1", "Movie", "Dune", 2021, 8.7, 3, 20),
    ("s3", "Movie", "Solo", None, NAN, 4, 20),
    ("s3", "TV Show", "Solo", None, NAN, 5, 30),  # leaves gold
    ("s3", "Movie", "Solo", None, NAN, 6, 40),  # comes back as it was
    ("s9", "Movie", "New", 2024, 5.0, 7, 30),
]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_running_aggregates_give_the_same_gold(spark):
    folder = data_dir("odd")
    movies = catalog_movies(jobs.silver_catalog(spark, folder))
    ratings = feeds.read_table(spark, folder, feeds.RATINGS).where(
        feeds.in_year_folders("source_file", "ratings", feeds.FIRST_RATINGS_YEAR, feeds.LAST_RATINGS_YEAR))
    keys = gold_movies.latest_and_best(movies, feeds.catalog_changes(spark, folder), ratings)
    got = gold_movies.as_gold(keys).where("type = 'Movie'")
    assert _rows(got) == _rows(jobs.gold_after_upserts(spark, folder))
