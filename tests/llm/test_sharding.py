import zlib
from collections import Counter, defaultdict

import pytest

from marquee.llm import sharding


def loads(sizes, held, shards):
    out = [0] * shards
    for slot, shard in enumerate(held):
        out[shard] += sizes[slot]
    return out


def test_map_edits_move_only_what_they_must():
    sizes = [(slot * 7919) % 1000 for slot in range(4000)]
    first = sharding.edited_map(sizes, 24)
    share = sum(sizes) / 24
    assert max(loads(sizes, first, 24)) - min(loads(sizes, first, 24)) < 1000
    assert sharding.edited_map(sizes, 24, first) == first
    more = sharding.edited_map(sizes, 25, first)
    assert all(a == b or b == 24 for a, b in zip(first, more))
    assert max(loads(sizes, more, 25)) < 1.03 * sum(sizes) / 25
    fewer = sharding.edited_map(sizes, 23, first)
    assert sum(a != b for a, b in zip(first, fewer) if a < 23) < 400 and set(fewer) == set(range(23))
    grown = [size * (3 if shard == 5 else 1) for size, shard in zip(sizes, first)]
    moved = sharding.edited_map(grown, 24, first)
    assert all(a == 5 for a, b in zip(first, moved) if a != b)
    assert max(loads(grown, moved, 24)) < 1.05 * sum(grown) / 24
    assert Counter(sharding.edited_map([0] * 48, 24)) == {shard: 2 for shard in range(24)}
    assert share > 0


@pytest.fixture
def documents(spark, words):
    rows = [(i, " ".join(words(1 + i * 37 % 400, i)), i % 5, "x") for i in range(3000)]
    rows += [(i, rows[0][1], 7, None) for i in range(3000, 4500)]  # a third of all are copies
    rows += [(5000, None, None, None), (5001, "", None, None), (5002, "é" * 9000, 1, ""), rows[7], rows[7], (None, "no id", 1, ""), (None, None, 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, _other string")


def test_every_record_in_one_place(spark, documents, tmp_path):
    rows = sharding.write_shards(documents, str(tmp_path)).collect()
    same = [(r.doc_id, r.text, r._other) for r in documents.collect()]
    assert Counter((r.doc_id, r.text, r._other) for r in rows) == Counter(same)
    places, size = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.place)
        size[r.shard] += len((r.text or "").encode()) + 8
    assert set(places) == set(range(24))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(size.values()) - min(size.values()) <= 18_008
    again = sharding.write_shards(documents.where("doc_id % 10 > 0"), str(tmp_path), 25).collect()
    where = {r.doc_id: r.shard for r in rows}
    assert sharding.stored_map(spark, str(tmp_path))[0] == 2
    assert sum(where[r.doc_id] != r.shard for r in again) < 0.15 * len(again)


def test_digest_of_the_written_shards(spark, documents, tmp_path):
    documents.where("doc_id IS NOT NULL").write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    for r in sharding.document_shards(spark, str(tmp_path)).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))


def test_no_documents(spark, documents, tmp_path):
    assert sharding.write_shards(documents.limit(0), str(tmp_path)).collect() == []
