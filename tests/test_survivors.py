"""Survivor rules on made-up rows: NaN outranks every number, NULL keys
group together but never join."""

from __future__ import annotations

import math

from marquee.plans.gold import best_ratings, conform_movies

RATINGS = ("title string, releaseYear int, imdbRating double, imdbVotes int, runtimeMinutes int, "
           "ageCertification string, directors string, director string, directorPersonId string, "
           "directorName string, primaryDirector string, fileYear int, _sourceFile string")
CATALOG = ("showId string, type string, title string, director string, releaseYear int, rating string, "
           "duration string, imdbScore double, imdbVotes int, primaryDirector string")


def test_nan_rating_outranks_numbers_and_null_loses(spark):
    # Made-up ratings rows for one title and year.
    rows = [("A", 2020, 9.9, 10, 90, "R", None, None, None, "X", "X", 2020, "f1"),
            ("A", 2020, float("nan"), 1, 91, "R", None, None, None, "Y", "Y", 2020, "f2"),
            ("A", 2020, None, 999, 92, "R", None, None, None, "Z", "Z", 2020, "f3")]
    best = best_ratings(spark.createDataFrame(rows, RATINGS)).collect()
    assert len(best) == 1 and math.isnan(best[0]["imdbRating"]) and best[0]["directorName"] == "Y"


def test_null_year_movies_stay_unmatched(spark):
    # Made-up catalog rows: two movies with the same title and no year, one with a year.
    catalog = spark.createDataFrame([
        ("s1", "Movie", "B", "D", None, "PG", "90 min", 5.0, 10, "D"),
        ("s2", "Movie", "B", "D", None, "PG", "95 min", 6.0, 20, "D"),
        ("s3", "Movie", "B", "D", 2001, "PG", "95 min", 6.0, 20, "D"),
    ], CATALOG)
    ratings = spark.createDataFrame([
        ("B", 2001, 7.0, 70, 99, "R", None, None, None, "N", "N", 2001, "f"),
    ], RATINGS)
    gold = {(r["showId"], r["releaseYear"], r["imdbRating"], r["runtimeMinutes"])
            for r in conform_movies(catalog, ratings).collect()}
    assert gold == {("s2", None, 6.0, None), ("s3", 2001, 7.0, 99)}
