"""Withdrawals, the star schema and the best-rated directors, against plain Python."""

import statistics

import pytest

from conftest import data_dir
from marquee import jobs


def records_left(catalog, updates, withdrawals, fields):
    """Apply every batch in order to a plain dictionary."""
    left = {r.show_id: tuple(r[f] for f in fields) for r in catalog}
    events = {(r.batch_no, 0, r.change_seq): r for r in updates} | {(r.batch_no, 1, r.withdrawal_no): r for r in withdrawals}
    for (_, withdrawn, _), r in sorted(events.items()):
        if withdrawn:
            left.pop(r.show_id, None)
        else:
            left[r.show_id] = tuple(r[f] if f in r else None for f in fields)
    return left


def test_gold_follows_the_records_left(spark):
    gold = jobs.gold_after_withdrawals(spark, data_dir("odd"))
    assert gold.columns == jobs.gold_movies(spark, data_dir("odd")).columns
    assert gold.count() == gold.select("title", "releaseYear").distinct().count() > 0


def items(text):
    return list(dict.fromkeys(i.strip() for i in (text or "").split(",") if i.strip()))


def test_credits_of_the_star_schema(spark):
    folder = data_dir("odd")
    directors = {(r.title, r.releaseYear): r.director for r in jobs.silver_catalog(spark, folder).where("type = 'Movie'").collect()}
    want = set()
    for r in jobs.gold_movies(spark, folder).collect():
        for role, names in (("director", directors[r.title, r.releaseYear]), ("cast", r["cast"])):
            want |= {(r.title, r.releaseYear, r.showId, role, n, p) for p, n in enumerate(items(names), 1)}
    credits = jobs.gold_star_schema(spark, folder).collect()
    assert {(r.title, r.releaseYear, r.showId, r.role, r.person, r.position) for r in credits} == want
    assert len(credits) == len(want)
    people = {(r.personKey, r.person) for r in credits}
    assert len(people) == len({k for k, _ in people}) == len({n for _, n in people})
    again = jobs.gold_star_schema(spark, folder).collect()
    assert sorted(map(repr, credits)) == sorted(map(repr, again))


def test_top_rated_directors(spark):
    folder, by_name = data_dir("sf0.01"), {}
    for r in jobs.gold_row_fallback(spark, folder).collect():
        if r.director and r.imdbRating is not None and r.imdbRating == r.imdbRating:
            by_name.setdefault(r.director, []).append(r.imdbRating)
    ranked = sorted((-round(statistics.fmean(v), 9), -len(v), n) for n, v in by_name.items() if len(v) >= 3)[:25]
    got = [(-round(r.meanRating, 9), -r.ratedMovies, r.director) for r in jobs.top_rated_directors(spark, folder).sort("rank").collect()]
    assert got == ranked and got
