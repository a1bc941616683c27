"""Reports and audits against plain-Python computations over the same rows.

The silver and gold rows themselves are checked against SQL elsewhere; here
each report built on them is recomputed row by row in Python, on the small
odd copy of the tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from marquee import jobs
from marquee.functions.names import lower_camel
from marquee.plans.gold import best_ratings
from marquee.sources import feeds

SCALE = "odd"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def silver_cat(spark, folder):
    return [r.asDict() for r in jobs.silver_catalog(spark, folder).collect()]


@pytest.fixture(scope="module")
def silver_rat(spark, folder):
    return [r.asDict() for r in jobs.silver_ratings(spark, folder).collect()]


@pytest.fixture(scope="module")
def gold(spark, folder):
    return [r.asDict() for r in jobs.gold_movies(spark, folder).collect()]


@pytest.fixture(scope="module")
def gold_row(spark, folder):
    return [r.asDict() for r in jobs.gold_row_fallback(spark, folder).collect()]


@pytest.fixture(scope="module")
def best(spark, folder):
    return [r.asDict() for r in best_ratings(jobs.silver_ratings(spark, folder)).collect()]


def items(text):
    if text is None:
        return []
    out = []
    for part in text.split(","):
        part = re.sub(r"^\s+|\s+$", "", part)
        if part and part not in out:
            out.append(part)
    return out


def blank(v):
    return v is None or v == ""


def number(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_country_title_counts(spark, folder, silver_cat):
    want = Counter((c, r["type"]) for r in silver_cat for c in items(r["country"]))
    got = {(r["country"], r["type"]): r["titles"] for r in jobs.country_title_counts(spark, folder).collect()}
    assert got == dict(want)


def test_genre_title_counts(spark, folder, silver_cat):
    acc = defaultdict(lambda: [0, 0, []])
    for r in silver_cat:
        for g in items(r["listedIn"]):
            a = acc[g]
            a[0] += 1
            a[1] += r["type"] == "Movie"
            if number(r["imdbScore"]):
                a[2].append(r["imdbScore"])
    got = {r["genre"]: r for r in jobs.genre_title_counts(spark, folder).collect()}
    assert set(got) == set(acc)
    for g, (titles, movies, scores) in acc.items():
        assert (got[g]["titles"], got[g]["movies"]) == (titles, movies)
        assert close(got[g]["meanScore"], sum(scores) / len(scores) if scores else None)


def test_codirector_pairs(spark, folder, silver_cat):
    want = Counter()
    movies = Counter()
    for r in silver_cat:
        names = sorted(items(r["director"]))
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                want[(a, b)] += 1
                movies[(a, b)] += r["type"] == "Movie"
    got = {(r["directorA"], r["directorB"]): (r["titles"], r["movies"])
           for r in jobs.codirector_pairs(spark, folder).collect()}
    assert got == {k: (v, movies[k]) for k, v in want.items()}


def test_titles_added_per_month(spark, folder, silver_cat):
    want = Counter()
    for r in silver_cat:
        d = r["dateAdded"]
        if d and re.fullmatch(r"[A-Z][a-z]+ [1-9][0-9]?, [0-9]{4}", d):
            try:
                day = dt.datetime.strptime(d, "%B %d, %Y").date()
            except ValueError:
                continue
            want[(day.replace(day=1), r["type"])] += 1
    got = {(r["month"], r["type"]): r["titles"] for r in jobs.titles_added_per_month(spark, folder).collect()}
    assert got == dict(want)


def test_cast_member_counts(spark, folder, gold_row):
    movies = Counter()
    shared = defaultdict(Counter)
    for r in gold_row:
        for m in items(r["cast"]):
            movies[m] += 1
            if not blank(r["director"]):
                shared[m][r["director"]] += 1
    got = {r["member"]: (r["movies"], r["topDirector"], r["withTopDirector"])
           for r in jobs.cast_member_counts(spark, folder).collect()}
    want = {}
    for m, n in movies.items():
        if shared[m]:
            top = min(shared[m].items(), key=lambda kv: (-kv[1], kv[0]))
            want[m] = (n, top[0], top[1])
        else:
            want[m] = (n, None, 0)
    assert got == want


def test_movies_without_ratings(spark, folder, gold, best, silver_rat):
    matched = {(b["title"], b["releaseYear"]) for b in best}
    titles = {r["title"] for r in silver_rat}
    want = {(g["title"], g["releaseYear"], g["showId"], g["primaryDirector"], g["title"] in titles)
            for g in gold if (g["title"], g["releaseYear"]) not in matched or g["releaseYear"] is None}
    assert as_set(jobs.movies_without_ratings(spark, folder)) == want


def test_conflicts(spark, folder, gold, best):
    by_key = {(b["title"], b["releaseYear"]): b for b in best}
    certs, runtimes = set(), set()
    for g in gold:
        b = by_key.get((g["title"], g["releaseYear"])) if g["releaseYear"] is not None else None
        if b is None:
            continue
        c, r = g["rating"], b["ageCertification"]
        if not blank(c) and not blank(r) and c.upper() != r.upper():
            certs.add((g["title"], g["releaseYear"], g["showId"], c, r))
        m = re.search(r"[0-9]+", g["duration"] or "")
        cm = int(m.group(0)) if m and int(m.group(0)) < 2**31 else None
        rm = b["runtimeMinutes"]
        if cm is not None and rm is not None and abs(cm - rm) > 10:
            runtimes.add((g["title"], g["releaseYear"], g["showId"], cm, rm, rm - cm))
    assert as_set(jobs.certificate_conflicts(spark, folder)) == certs
    assert as_set(jobs.runtime_conflicts(spark, folder)) == runtimes


def fold(t):
    return re.sub(r"\s+", " ", t.lower()).strip(" ")


def test_unmatched_ratings(spark, folder, gold, best):
    keys = {(g["title"], g["releaseYear"]) for g in gold}
    folded = {(fold(g["title"]), g["releaseYear"]) for g in gold}
    want = set()
    for b in best:
        k = (b["title"], b["releaseYear"])
        if k in keys:
            continue
        near = (fold(b["title"]), b["releaseYear"]) in folded or \
            (b["title"], b["releaseYear"] - 1) in keys or (b["title"], b["releaseYear"] + 1) in keys
        rating = "NaN" if isinstance(b["imdbRating"], float) and math.isnan(b["imdbRating"]) else b["imdbRating"]
        want.add((b["title"], b["releaseYear"], rating, b["imdbVotes"], b["fileYear"], near))
    got = {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
           for r in jobs.unmatched_ratings(spark, folder).collect()}
    assert got == want


def test_busiest_rating_keys(spark, folder, silver_rat):
    rows = Counter((r["title"], r["releaseYear"]) for r in silver_rat)
    files = defaultdict(set)
    for r in silver_rat:
        files[(r["title"], r["releaseYear"])].add(r["_sourceFile"])
    top = sorted(rows.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    want = [(i + 1, k[0], k[1], n, len(files[k])) for i, (k, n) in enumerate(top)]
    got = jobs.busiest_rating_keys(spark, folder).orderBy("rank").collect()
    assert [tuple(r)[:5] for r in got] == want
    assert all(close(r["shareOfRows"], r["rows"] / len(silver_rat)) for r in got)


def test_title_rating_history(spark, folder, silver_rat):
    groups = defaultdict(list)
    for r in silver_rat:
        if r["fileYear"] is not None:
            groups[(r["title"], r["releaseYear"], r["fileYear"])].append(r)
    others = sorted(c for c in silver_rat[0] if c not in
                    {"title", "releaseYear", "fileYear", "imdbRating", "imdbVotes"} and not c.startswith("_"))

    def rank(r):
        def k(v):
            if v is None:
                return (0, 0)
            if isinstance(v, float) and math.isnan(v):
                return (2, 0)
            return (1, v)
        return tuple(k(r[c]) for c in ["imdbRating", "imdbVotes", *others])

    best_of = {k: max(v, key=rank) for k, v in groups.items()}
    want = set()
    for (t, y, f), b in best_of.items():
        earlier = [fy for (tt, yy, fy) in best_of if tt == t and yy == y and fy < f]
        prev = best_of[(t, y, max(earlier))]["imdbRating"] if earlier else None
        want.add((t, y, f, len(groups[(t, y, f)]), b["imdbRating"], b["imdbVotes"], prev))

    def norm(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    assert {norm(r) for r in jobs.title_rating_history(spark, folder).collect()} == {norm(r) for r in want}


def test_title_variant_groups(spark, folder, silver_cat, silver_rat):
    pairs = {("catalog", r["title"]) for r in silver_cat} | {("ratings", r["title"]) for r in silver_rat}

    def key(t):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", t).lower()).strip(" ")

    spellings = Counter(key(t) for t in {t for _, t in pairs})
    want = {(s, t, key(t), spellings[key(t)]) for s, t in pairs}
    assert as_set(jobs.title_variant_groups(spark, folder)) == want


def test_director_identity_clusters(spark, folder, silver_rat):
    links = set()
    for r in silver_rat:
        pid = (r["directorPersonId"] or "").strip(" ")
        if re.fullmatch(r"[0-9]+", pid) and r["directorName"] is not None:
            links.add((int(pid), re.sub(r"\s+", " ", r["directorName"].lower()).strip()))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in links:
        a, b = find(("id", i)), find(("name", n))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for i, _ in links:
        members[find(("id", i))].add(i)
    names = Counter(i for i, _ in links)
    want = set()
    for i in {i for i, _ in links}:
        cluster = members[find(("id", i))]
        want.add((i, min(cluster), names[i], len(cluster)))
    assert as_set(jobs.director_identity_clusters(spark, folder)) == want


def test_header_reports(spark, folder):
    rows = [r.asDict() for r in feeds.feed_files(spark, folder).collect()]
    per_name = defaultdict(set)
    layouts = defaultdict(Counter)
    for r in rows:
        for n in r["header"].split(","):
            per_name[(r["feed"], n)].add(r["file_path"])
        if r["feed"] == "ratings":
            year = int(re.search(r"ratings/([0-9]{4})/", r["file_path"]).group(1))
            layouts[year][",".join(lower_camel(n) for n in r["header"].split(","))] += 1
    synonyms = {"releaseYear": ["releaseYear", "year", "startYear"],
                "imdbRating": ["imdbRating", "rating", "averageRating"],
                "imdbVotes": ["numVotes", "votes"],
                "runtimeMinutes": ["runtimeMinutes", "runtime", "runtimeMin"],
                "ageCertification": ["ageCertification", "certificate", "certification"]}

    def silver(feed, col):
        if feed == "ratings":
            for canonical, names in synonyms.items():
                if col in names:
                    return canonical
        return col

    want = {(f, n, lower_camel(n), silver(f, lower_camel(n)), len(p)) for (f, n), p in per_name.items()}
    assert as_set(jobs.header_name_mapping(spark, folder)) == want
    drift = {(y, lay, n, len(c) > 1) for y, c in layouts.items() for lay, n in c.items()}
    assert as_set(jobs.header_drift_report(spark, folder)) == drift
    missing = [(y,) for y in range(2005, 2027) if y not in layouts]
    assert [tuple(r) for r in jobs.missing_year_folders(spark, folder).collect()] == missing


def test_approx_bounds(spark, folder, silver_cat, silver_rat):
    exact = defaultdict(set)
    for r in silver_cat:
        exact[r["releaseYear"]].add(r["title"])
    got = {r["releaseYear"]: r["distinctTitles"] for r in jobs.approx_distinct_titles_per_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for y, titles in exact.items():
        n = len(titles)
        assert abs(got[y] - n) <= (1 if n < 100 else 0.05 * n)
    counts = Counter(r["primaryDirector"] for r in silver_rat if not blank(r["primaryDirector"]))
    total = sum(counts.values())
    top = {r["director"]: r["approxRows"] for r in jobs.approx_top_directors(spark, folder).collect()}
    assert len(top) <= 25
    for d, n in counts.items():
        if n > 0.01 * total:
            assert d in top
    for d, n in top.items():
        assert abs(n - counts[d]) <= 0.005 * total
    groups = defaultdict(list)
    for r in silver_rat:
        if r["ageCertification"] is not None and r["imdbVotes"] is not None:
            groups[r["ageCertification"]].append(r["imdbVotes"])
    for r in jobs.approx_vote_quantiles(spark, folder).collect():
        vals = sorted(groups[r["ageCertification"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_preview_limit(spark, folder, gold):
    got = jobs.preview_limit(spark, folder).collect()
    keys = [(r["title"], r["releaseYear"]) for r in got]
    assert len(got) == min(10, len(gold)) and len(set(keys)) == len(keys)
    gold_keys = {(g["title"], g["releaseYear"]) for g in gold}
    assert set(keys) <= gold_keys


def test_best_rows_per_file(spark, folder, silver_rat, best):
    rows = Counter(r["_sourceFile"] for r in silver_rat)
    keys = defaultdict(set)
    for r in silver_rat:
        keys[r["_sourceFile"]].add((r["title"], r["releaseYear"]))
    supplied = Counter(b["_sourceFile"] for b in best)
    got = {r["sourceFile"]: (r["rows"], r["keys"], r["bestRows"]) for r in jobs.best_rows_per_file(spark, folder).collect()}
    assert got == {f: (n, len(keys[f]), supplied[f]) for f, n in rows.items()}


def test_approx_median_rating_rank_error(spark, folder, silver_rat):
    groups = defaultdict(list)
    for r in silver_rat:
        if number(r["imdbRating"]):
            groups[r["fileYear"]].append(r["imdbRating"])
    got = {r["fileYear"]: (r["n"], r["medianRating"]) for r in
           jobs.approx_median_rating_per_file_year(spark, folder).collect()}
    assert set(got) == set(groups)
    for year, vals in groups.items():
        vals.sort()
        n, median = got[year]
        assert n == len(vals) and median in vals
        lo, hi = vals.index(median) + 1, len(vals) - vals[::-1].index(median)
        target = 0.5 * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
