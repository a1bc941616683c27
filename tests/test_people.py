"""The network of people against plain graph computations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from conftest import data_dir
from marquee import jobs
from marquee.plans import people


def movies_of(credits):
    movies = defaultdict(set)
    for r in credits:
        movies[r.movieKey].add(r.person)
    return movies


def exact_influence(movies):
    names = sorted(set().union(*movies.values()))
    at = {n: i for i, n in enumerate(names)}
    shared = np.zeros((len(names), len(names)))
    for cast in movies.values():
        for a in cast:
            for b in cast - {a}:
                shared[at[a], at[b]] += 1
    total = shared.sum(axis=0)
    passed = np.where(total > 0, shared / np.where(total > 0, total, 1), 1 / len(names))
    values = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    count = Counter(n for cast in movies.values() for n in cast)
    return {n: (count[n], int((shared[at[n]] > 0).sum()), values[at[n]]) for n in names}


def exact_distances(movies):
    partners = defaultdict(set)
    for cast in movies.values():
        for a in cast:
            partners[a] |= cast - {a}
    count = Counter(n for cast in movies.values() for n in cast)
    centre = min(count, key=lambda n: (-count[n], n))
    steps, queue = {centre: 0}, deque([centre])
    while queue:
        a = queue.popleft()
        for b in partners[a] - steps.keys():
            steps[b] = steps[a] + 1
            queue.append(b)
    return {n: (steps.get(n), min((b for b in partners[n] if steps.get(n) and steps[b] == steps[n] - 1), default=None)) for n in count}


@pytest.fixture(params=["odd", "made up"])
def credits(spark, request):
    if request.param == "odd":
        return jobs.gold_star_schema(spark, data_dir("odd"))
    pick = random.Random(2)  # two crowds, a long chain, people alone
    rows = [(m, role, f"P{pick.randrange(60)}") for m in range(80) for role in ("cast", "cast", "director", "cast")]
    rows += [(100 + i, "cast", name) for i in range(7) for name in (f"C{i}", f"C{i + 1}")] + [(200, "cast", "C0"), (200, "director", "P1")]
    rows += [(300 + i, "cast", f"X{i % 4}") for i in range(3)] + [(400, "cast", "X0"), (401, "cast", "Y1"), (401, "cast", "Y2"), (401, "director", "Y2")]
    return spark.createDataFrame(rows, "movieKey long, role string, person string")


def test_influence_solves_the_equations(credits):
    want = exact_influence(movies_of(credits.collect()))
    got = {r.person: (r.movies, r.partners, r.influence) for r in people.people_influence(credits).collect()}
    assert got.keys() == want.keys()
    for name, (movies, partners, influence) in want.items():
        assert got[name] == (movies, partners, pytest.approx(influence, rel=1e-8))
    assert sum(v for _, _, v in got.values()) == pytest.approx(1)


def test_influence_stores_no_pairs_of_partners(spark, monkeypatch):
    credits = spark.range(300).selectExpr("id % 10 AS movieKey", "'cast' AS role", "concat('P', id) AS person")
    stored = []
    keep = people.checkpoint_frame
    monkeypatch.setattr(people, "checkpoint_frame", lambda rows: stored.append(keep(rows)) or stored[-1])
    assert people.people_influence(credits).where("partners = 29").count() == 300
    assert max(rows.count() for rows in stored) == 300


def test_distances_are_the_shortest(credits):
    want = exact_distances(movies_of(credits.collect()))
    got = people.collaboration_distance(credits).collect()
    assert {r.person: (r.distance, r.via) for r in got} == want and len(got) == len(want)


def test_nobody(spark, credits):
    none = credits.limit(0)
    assert people.people_influence(none).collect() == people.collaboration_distance(none).collect() == []
