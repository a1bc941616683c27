"""Record linkage against all pairs and a plain expectation-maximisation."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from marquee import jobs
from marquee.functions.values import variant_key
from marquee.plans.gold import GOLD_COLUMNS, best_ratings, catalog_movies
from marquee.plans.linking import gold_with_linked_ratings

SCALE = "odd"


def one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :] and len(b) - len(a) <= 1


@pytest.fixture(scope="module")
def sides(spark):
    folder = data_dir(SCALE)
    best = best_ratings(jobs.silver_ratings(spark, folder)).withColumn("key", variant_key("title")).collect()
    movies = catalog_movies(jobs.silver_catalog(spark, folder)).withColumn("key", variant_key("title")).collect()
    return best, movies


@pytest.fixture(scope="module")
def chances(sides):
    """The chance of every pair, each pair weighed on its own in every round."""
    best, movies = sides
    pairs = {}
    for r in best:
        for m in movies:
            if m.releaseYear is None or abs(r.releaseYear - m.releaseYear) > 1 or not one_edit(r.key, m.key):
                continue
            digits = re.search("[0-9]+", m.duration or "")
            runs = None if digits is None or r.runtimeMinutes is None else abs(r.runtimeMinutes - int(digits[0])) <= 5
            by = r.primaryDirector and m.primaryDirector and r.primaryDirector.lower() == m.primaryDirector.lower()
            pairs[r.title, r.releaseYear, m.title, m.releaseYear] = (
                r.key == m.key if r.key and m.key else None, r.releaseYear == m.releaseYear, by if by in (True, False) else None, runs)
    p, agree = 0.5, {True: [0.9] * 4, False: [0.1] * 4}

    def posterior(same):
        yes, no = p, 1 - p
        for f, s in enumerate(same):
            if s is not None:
                yes *= agree[True][f] if s else 1 - agree[True][f]
                no *= agree[False][f] if s else 1 - agree[False][f]
        return yes / (yes + no)

    for _ in range(20):
        g = {k: posterior(same) for k, same in pairs.items()}
        p = sum(g.values()) / len(g)
        for kind in (True, False):
            for f in range(4):
                weights = [(x if kind else 1 - x, pairs[k][f]) for k, x in g.items() if pairs[k][f] is not None]
                if total := sum(w for w, _ in weights):
                    agree[kind][f] = min(0.999, max(0.001, sum(w for w, s in weights if s) / total))
    return {k: posterior(same) for k, same in pairs.items()}


def test_chance_of_every_pair(spark, chances):
    got = {tuple(r)[:4]: r.matchProbability for r in jobs.linked_titles(spark, data_dir(SCALE)).collect()}
    assert len(got) > 20 and got == pytest.approx(chances, abs=1e-9)


def test_movies_take_the_ratings_of_their_most_probable_match(spark, sides, chances):
    best, movies = sides
    rows = {(r.title, r.releaseYear): r for r in best}
    catalog = {(m.title, m.releaseYear) for m in movies}
    plain = {(r.title, r.releaseYear): r for r in jobs.gold_movies(spark, data_dir(SCALE)).collect()}
    got = jobs.gold_linked_ratings(spark, data_dir(SCALE)).collect()
    assert len(got) == len(plain)
    linked = 0
    for r in got:
        key, before = (r.title, r.releaseYear), plain[r.title, r.releaseYear]
        own = {c[:2]: x for c, x in chances.items() if c[2:] == key and x >= 0.8 and c[:2] not in catalog}
        if key in rows or not own:
            assert repr([r[c] for c in GOLD_COLUMNS]) == repr([before[c] for c in GOLD_COLUMNS]) and r.linkedTitle is None
            continue
        linked += 1
        source = rows[r.linkedTitle, r.linkedYear]
        assert own[r.linkedTitle, r.linkedYear] == pytest.approx(max(own.values()))
        assert (r.director, r.runtimeMinutes) == (source.directorName, source.runtimeMinutes)
        assert r.imdbVotes == (before.imdbVotes if source.imdbVotes is None else source.imdbVotes)
        assert (r.showId, r.ageCertification) == (before.showId, before.ageCertification)
    assert linked > 0


def test_linked_gold_cleans_the_ratings_once(spark):
    folder = data_dir("sf0.001")
    gold = gold_with_linked_ratings(
        catalog_movies(jobs.silver_catalog(spark, folder)), best_ratings(jobs.silver_ratings(spark, folder)))
    assert not [f for f in gold.inputFiles() if "rating_rows" in f]
