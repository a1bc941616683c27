"""Vector codes against plain k-means on whole numbers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import vector_codes


def plain_codes(vectors: dict[int, list[float]], parts=16, entries=64, rounds=2):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(members[n]) for c in zip(*members[n])) if n in members else entry for n, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def rows():
    pick = random.Random(3)
    near = [[pick.gauss(0, 0.3) for _ in range(32)] for _ in range(9)]
    rows = [(i * 3, [c + pick.gauss(0, 0.05) for c in near[i % 9]], i % 4 or None) for i in range(700)]
    rows += [(5000 + i, rows[4][1], 1) for i in range(300)]
    return rows


def test_same_as_plain_rounds(spark, rows, tmp_path):
    odd = [(1, None, 1), (2, [math.nan] * 32, 1), (4, [None] * 32, 2), (5, [math.inf] * 32, None), (7, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    frame.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.compressed_vectors(spark, str(tmp_path)).collect()
    want, digest = plain_codes({i: v for i, v, _ in rows})
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
    assert {r.codebooks_sha256 for r in got} == {digest}
    label, total = {i: x for i, _, x in rows}, Counter()
    for i, (_, error) in want.items():
        total[label[i]] += error
    assert all(r.label_error == total[label[r.vec_id]] for r in got)


def test_bounds_spare_scans_and_stay_true():
    pick = np.random.default_rng(1)
    centres = pick.integers(-200, 200, (30, 2, 4))
    vectors = (centres[pick.integers(0, 30, 2000)] + pick.integers(-9, 9, (2000, 2, 4))).astype(float)
    history = [vectors[:30].transpose(1, 0, 2)]
    known, scanned = None, []
    for step in range(8):
        known, errors, scans = vector_codes.assign(vectors, history, known)
        scanned.append(scans)
        squares = ((vectors[:, :, None] - history[-1][None]) ** 2).sum(axis=3)
        assert (known.codes == squares.argmin(axis=2)).all() and (errors == squares.min(axis=2)).all()
        # Entries that wander to and fro: their net way stays short.
        history.append(history[0] + (3 if step % 2 else -3))
    assert scanned[0] == 4000 and max(scanned[1:]) < 1500


def test_equal_labels_take_one_sum(spark, monkeypatch):
    rows = spark.createDataFrame([(i, i % 3 if i < 90 else i) for i in range(120)] + [(5, None)], "error long, label int")
    monkeypatch.setattr(vector_codes, "FREQUENT", 0.05)
    got = {(r.error, r.label): r.total for r in vector_codes.with_total(rows, "label", "error", "total").collect()}
    assert len(got) == 121 and got[5, None] == 5 and got[100, 100] == 100 and got[3, 0] == sum(range(0, 90, 3))


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(2, [1.0] * 16), (1, [0.5] * 16)], "vec_id long, embedding array<double>")
    codes, books = vector_codes.compress(frame, [])
    assert {(r.vec_id, r.code[0], r.error) for r in codes.collect()} == {(1, 0, 0), (2, 1, 0)} and books.shape == (16, 2, 1)
    assert vector_codes.compress(frame.limit(0), [])[0].collect() == []
