import base64
import gzip
import hashlib
import io
import random

import pytest

from marquee.llm import warc


def test_pages_survive_a_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    noise = random.Random(1)
    long = "".join(chr(noise.randrange(32, 0x2FF)) for _ in range(300_000))
    html = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "é" * 50, "WARC/1.1\r\n\r\n\r\n" * 20, long, long, "one"]
    rows = [(70 - i, None if i == 3 else f"http://a.example/{i}\r\nX: y", h, 5, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int, digest string")
    folder = f"file://{tmp_path}/archives"
    warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, text, *_ in rows:
        payload, r = (text or "").encode(), got[page_id]
        same = [i for i, _, h, *_ in rows if (h or "").encode() == payload]
        revisit = len(payload) >= 100 and page_id != min(same)
        assert (r.record_type, r.refers_to) == (("revisit", min(same)) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload is None if revisit else r.payload == payload


def test_repeated_rows_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "y" * 200)] * 2, "page_id long, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/twice")
    got = warc.read_archives(spark, f"file://{tmp_path}/twice").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in got) == [(1, "response", 0), (1, "revisit", 1)]
    warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").collect() == []


def test_damage_is_reported():
    good = warc.write_record(1, "u", b"payload", None)
    assert [r.payload for r in warc.read_records(io.BytesIO(good * 2))] == [b"payload"] * 2
    plain = gzip.decompress(good)
    for damaged in (
        good[:-3],
        good[:30] + b"\0\0\0" + good[33:],
        gzip.compress(plain.replace(b"\r\n\r\npayload", b"\r\n\r\nPayload")),
        gzip.compress(plain.replace(b"Content-Length: 7", b"Content-Length: 6")),
    ):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(damaged)))


def test_pages_without_an_id_hold_their_own_payload(spark, tmp_path):
    text = "z" * 200
    pages = spark.createDataFrame([(None, "u", text), (None, "v", text), (4, "w", text), (5, "w", text)], "page_id long, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/no-ids")
    got = warc.read_archives(spark, f"file://{tmp_path}/no-ids").collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "response", 0), (0, "response", 0), (4, "response", 0), (5, "revisit", 4),
    ]
    assert len({r.record_id for r in got}) == 4


def foreign(kind: str, block: bytes, **headers: str) -> bytes:
    """A record as crawlers write it, made up for the test."""
    lines = [f"WARC-Type: {kind}", f"Content-Length:{len(block)}", *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
    return gzip.compress("\r\n".join(["WARC/1.0", *lines]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_crawlers(spark, tmp_path):
    body = "<p>é</p>\r\n\r\nmore".encode()
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "http://a.example/"}
    records = [
        foreign("warcinfo", b"software: made up"),
        foreign("request", b"GET / HTTP/1.1\r\n\r\n" + bytes(200_000)),
        foreign("response", page, WARC_Payload_Digest=sha1, WARC_Record_ID="<urn:a>", **http),
        foreign("response", page, warc_payload_digest="sha1:" + hashlib.sha1(body).hexdigest(), **http),
        foreign("response", page, WARC_Payload_Digest="blake3:unknown", **http),
        foreign("revisit", page[: -len(body)], WARC_Payload_Digest=sha1, WARC_Refers_To="<urn:a>", **http),
        foreign("metadata", b""),
        foreign("resource", b"plain"),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "part one%20.warc.gz").write_bytes(b"".join(records))
    rows = warc.read_archives(spark, f"file://{tmp_path}/crawl").collect()
    code = hashlib.sha256(body).hexdigest()
    assert [(r.record_type, r.payload_bytes, r.payload_digest, r.payload, r.refers_to_record) for r in rows] == [
        *[("response", len(body), code, body, None)] * 3,
        ("revisit", None, None, None, "<urn:a>"),
        ("resource", 5, hashlib.sha256(b"plain").hexdigest(), b"plain", None),
    ]
    assert {(r.page_id, r.refers_to) for r in rows} == {(None, None)}
    wrong = foreign("response", page + b"!", WARC_Payload_Digest=sha1, **http)
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(wrong)))


def test_an_archive_is_read_piece_by_piece():
    noise = random.Random(3).randbytes(100_000)
    source = io.BytesIO(b"".join(warc.write_record(i, "u", noise, None) for i in range(20)))
    records = warc.read_records(source)
    assert next(records).payload == noise
    assert source.tell() < 300_000
    assert len(list(records)) == 19
