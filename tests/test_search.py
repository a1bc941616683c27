"""Phrase search against a scan of every record, and the cube against exact counts."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest

from conftest import data_dir
from marquee import jobs
from marquee.operators.tables import run_warehouse
from marquee.plans import cube, search
from marquee.sources import feeds


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return [w.lower() for w in kept.split()]


def scan(records, phrases, top=10):
    split = {r.showId: (words(r.title), words(r.description)) for r in records}
    mean = sum(len(a) + len(b) for a, b in split.values()) / len(split)
    out = []
    for phrase in phrases:
        asked = words(phrase)
        times = {}
        for show, fields in split.items():
            f = sum(field[i : i + len(asked)] == asked for field in fields for i in range(len(field))) if asked else 0
            if f:
                times[show] = f
        n = len(times)
        rarity = math.log(1 + (len(split) - n + 0.5) / (n + 0.5))
        scored = [(-rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * sum(map(len, split[s])) / mean)), s) for s, f in times.items()]
        out += [(phrase, rank, s, -score) for rank, (score, s) in enumerate(sorted(scored, key=lambda x: (round(x[0], 12), x[1]))[:top], 1)]
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_same_as_a_scan(spark, scale):
    want = scan(jobs.silver_catalog(spark, data_dir(scale)).collect(), jobs.SEARCHED_PHRASES)
    got = sorted((r.phrase, r["rank"], r.showId, r.score) for r in jobs.title_search(spark, data_dir(scale)).collect())
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)] and got
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(want)])


def test_fields_white_space_and_repeated_words(spark):
    rows = [("s1", "The, the NIGHT", 2000, "the\nthe the"), ("s2", "night", None, "the day"), ("s3", None, 1, None), ("s4", "Été-9 x", 1, "")]
    records = spark.createDataFrame(rows, "showId string, title string, releaseYear int, description string")
    tables = search.store_index(spark, records, run_warehouse(spark, "search-test"))
    phrases = ["the the", "night the", "ÉTÉ 9", "...", "", "the the", "absent"]
    got = {(r.phrase, r["rank"], r.showId) for r in search.search(spark, *tables, phrases).collect()}
    assert got == {w[:3] for w in scan(records.collect(), phrases)} == {("the the", 1, "s1"), ("ÉTÉ 9", 1, "s4")}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_cube_is_near_exact_counts(spark, scale):
    exact = defaultdict(set)
    catalog = cube.catalog_before_dedupe(feeds.bronze_catalog(spark, data_dir(scale)))
    for r in catalog.select("title", *cube.DIMENSIONS).distinct().collect():
        for kept in range(8):
            names = [d for i, d in enumerate(cube.DIMENSIONS) if kept >> i & 1]
            exact[",".join(names), *[r[d] if d in names else None for d in cube.DIMENSIONS]].add(r.title)
    got = {tuple(r)[:4]: r.distinctTitles for r in jobs.catalog_cube(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    errors = []
    for key, titles in exact.items():
        if len(titles) < 100:
            assert abs(got[key] - len(titles)) <= 1
        errors.append(abs(got[key] / len(titles) - 1))
    assert max(errors) <= 0.15 and sum(e > 0.05 for e in errors) <= 0.05 * len(errors)


def test_files_are_summarised_once(spark):
    bronze = spark.createDataFrame(
        [(t, "2000", "PG", "Movie", f) for t, f in (("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), (" ", "2"))],
        "title string, releaseYear string, rating string, type string, _sourceFile string")
    wh = run_warehouse(spark, "cube-test")
    name, path = wh.name("silver", "summaries"), wh.path("silver", "summaries")
    for files in (["1"], ["1", "2"], ["1", "2"]):
        cube.summarise_new_files(spark, bronze.where(bronze._sourceFile.isin(files)), name, path)
    assert spark.table(name).count() == 2
    assert {r.distinctTitles for r in cube.catalog_cube(spark.table(name)).collect()} == {3}
    assert {r.distinctTitles for r in cube.catalog_cube(spark.table(name).union(spark.table(name))).collect()} == {3}
