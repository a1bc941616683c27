from collections import defaultdict
from itertools import combinations

import pytest

from marquee.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, class_id string, paths int"


def brute_force(rows):
    def grams(text):
        w = nd.WORD.findall((text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in rows}
    links, root = defaultdict(int), {i: i for i in sets}
    pairs = []
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            pairs.append((a, b))
    for _ in sets:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (root[i], links[i]) for i in sets}


def edited(words, places):
    return [f"new{p}" if p in places else w for p, w in enumerate(words)]


@pytest.fixture(scope="module")
def corpus(words):
    rows = []
    for group in range(12):
        base = words(120 + 40 * group, group)
        rows += [" ".join(base), " ".join(base).upper() + "!", " ".join(edited(base, {group + 3}))]
        rows += [" ".join(edited(base, {5, 60})), " ".join(edited(base, {5, 60, 90, 111})), " ".join(words(200, 100 + group))]
    # One crowded group of different texts, each with its own edit.
    base = words(400, 77)
    rows += [" ".join(edited(base, {k % 400, (7 * k) % 400})) for k in range(90)]
    # Odd rows: no text, no words, few words, one very long text twice.
    rows += [None, None, "", "", "  ...  ", "one two", "One, two", "one", " ".join(words(30_000, 5))] * 2
    return list(enumerate(rows))


def result(spark, rows):
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    return nd.near_duplicates(frame)


@pytest.mark.parametrize("block", [nd.BLOCK, 16])
def test_links_and_classes_equal_all_pairs(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    got = {r.doc_id: (r.class_id, r.n_links) for r in result(spark, corpus).collect()}
    assert got == brute_force(corpus)


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g h"
    got = result(spark, [(4, text), (4, text), (None, text), (None, "x y z"), (9, None)]).collect()
    assert sorted(got, key=str) == sorted([(4, 4, 2), (4, 4, 2), (None, 4, 2), (None, None, 0), (9, 9, 0)], key=str)


def test_repeated_rows_count_once_beside_near_copies(spark, words):
    base = words(200, 1)
    near = " ".join(edited(base, {50}))
    got = result(spark, [(1, " ".join(base)), (1, " ".join(base)), (2, near)]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]
    got = result(spark, [(1, " ".join(base)), (2, near), (2, near), (2, near)]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 3), (2, 1, 3), (2, 1, 3), (2, 1, 3)]


def test_empty_table(spark):
    assert result(spark, []).collect() == []


def test_prefix_is_the_longest_that_reaches_the_recall():
    length = nd.matched_prefix(0.8, 0.999)
    assert 1 - (1 - 0.8**length) ** nd.TREES >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** nd.TREES
