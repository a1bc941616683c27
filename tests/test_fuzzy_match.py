"""Fuzzy title candidates against an all-pairs comparison on the smallest
tables: the join on signatures must find exactly the pairs within
one edit and one year."""

from __future__ import annotations

import re
import unicodedata

from conftest import data_dir
from marquee import jobs
from marquee.plans.gold import best_ratings


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def key(t: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", t).lower()).strip(" ")


def test_fuzzy_candidates_equal_all_pairs(spark):
    folder = data_dir("sf0.001")
    gold = [r.asDict() for r in jobs.gold_movies(spark, folder).collect()]
    best = [r.asDict() for r in best_ratings(jobs.silver_ratings(spark, folder)).collect()]
    gold_keys = {(g["title"], g["releaseYear"]) for g in gold}
    unmatched = {(b["title"], b["releaseYear"]) for b in best if (b["title"], b["releaseYear"]) not in gold_keys}
    want = set()
    for t, y in unmatched:
        kt = key(t)
        for g in gold:
            if g["releaseYear"] is None or abs(g["releaseYear"] - y) > 1:
                continue
            d = levenshtein(kt, key(g["title"]))
            if d <= 1:
                want.add((t, y, g["showId"], g["title"], g["releaseYear"], d, d == 0))
    got = {tuple(r) for r in jobs.title_fuzzy_match(spark, folder).collect()}
    assert got == want
