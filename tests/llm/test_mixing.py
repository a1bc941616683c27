from collections import defaultdict

import pytest

from marquee.llm import mixing


def test_targets_share_all_words_and_stop_at_three_times_the_size():
    assert mixing.target_words({"b": 100, "a": 100, None: 100}) == {"a": 50, "b": 100, None: 150}
    got = mixing.target_words({"a": 1000, "b": 10, "c": 100})
    assert got == {"a": 1110 - 30 - 300, "b": 30, "c": 300}
    assert mixing.target_words({"a": 0}) == {"a": 0}
    assert mixing.target_words({}) == {}


@pytest.fixture
def documents(spark, words):
    rows = []
    for number, source in enumerate(["x", "y", "é", None, "big"]):
        for i in range(900 if source == "big" else 60):
            rows.append((1000 * number + i, source, " ".join(words(1 + (i * 37) % 250, i)), 5, "clash"))
    rows += [(9001, "empty", None, 5, ""), (9002, "empty", "", 5, ""), (9003, "x", "\t \n", 5, ""), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int, copies string")


def test_sources_meet_their_targets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "ROUNDED_TOGETHER", 200)
    rows = mixing.mix(documents).collect()
    assert len(rows) == documents.count()
    taken, size = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        taken[r.source] += r.taken
        size[r.source] += r["size"]
    targets = mixing.target_words(size)
    for r in rows:
        assert r.source_size == size[r.source] and r.target == targets[r.source]
        assert abs(taken[r.source] - r.target) <= 0.02 * r.target + 1
    assert sorted(rows, key=str) == sorted(mixing.mix(documents.repartition(3)).collect(), key=str)


def test_empty_table(documents):
    assert mixing.mix(documents.limit(0)).collect() == []
