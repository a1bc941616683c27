"""Web pages written to and read from WARC archives.

An archive is a file of gzip members, one per record.  It is read from front
to back, never whole: zlib inflates one member at a time, the record's
Content-Length says where its block ends, and the payload is held against its
digest.  Archives of crawlers are read as well as those written here.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Collection, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import table
from marquee.runtime import new_run_root

#: Payloads from this size on are stored once, and revisited by their copies.
REVISIT_BYTES = 100
#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 32 << 20
PIECE = 1 << 16
ROWS_AT_ONCE = 10_000
#: Types of records that hold or stand for a page; the others are skipped.
PAGE_TYPES = ("response", "revisit", "resource")
DIGESTS = ("md5", "sha1", "sha256", "sha512")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcRecord(NamedTuple):
    headers: dict[str, str]  # by lower-case name
    payload: bytes


class DamagedArchive(ValueError):
    pass


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit has no payload, but its digest
    and the length of what it stands for."""
    digest = base64.b32encode(hashlib.sha256(payload).digest()).decode().rstrip("=")
    block = b"" if refers_to is not None else payload
    name = f"page:{page_id}" if page_id is not None else f"page of {url}:{digest}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # Line ends in an address would end the header.
        "WARC-Target-URI": "".join(c for c in url or name if c.isprintable()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Payload-Length": str(len(payload)),
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if refers_to is not None:
        headers |= {
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>",
            "Refers-To-Page-ID": str(refers_to),
        }
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return squeeze.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + squeeze.flush()


def members(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of an open file, each as its inflated pieces.  Every
    member has to be used up before the next one."""
    left = source.read(PIECE)

    def member() -> Iterator[bytes]:
        nonlocal left
        inflate = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not inflate.eof:
            if not left:
                raise DamagedArchive("the last record is cut off")
            try:
                data = inflate.decompress(left)
            except zlib.error as wrong:
                raise DamagedArchive(str(wrong)) from wrong
            left = inflate.unused_data or source.read(PIECE)
            yield data

    while left:
        yield member()


def read_records(source: BinaryIO, types: Collection[str] = PAGE_TYPES) -> Iterator[WarcRecord]:
    """The records of these types in an open archive, one after the other.

    The payload of an HTTP response is its body.  Blocks of other types are
    passed over without being kept.  Raises DamagedArchive where a member, a
    length or a digest is wrong.
    """
    for pieces in members(source):
        data = bytearray()
        for piece in pieces:
            data += piece
            if b"\r\n\r\n" in data:
                break
        head, gap, block = data.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        wanted, size, end = headers.get("warc-type") in types, len(block), block[-4:]
        for piece in pieces:
            size += len(piece)
            end = (end + piece)[-4:]
            if wanted:
                block += piece
        if not (gap and version.startswith("WARC/") and headers.get("content-length") == str(size - 4) and end == b"\r\n\r\n"):
            raise DamagedArchive(f"record {headers.get('warc-record-id')} does not end where its length says")
        if wanted:
            del block[-4:]
            yield WarcRecord(headers, checked_payload(headers, block))


def checked_payload(headers: dict[str, str], block: bytearray) -> bytes:
    """The payload in a record's block, if it has the digest that the headers give."""
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    name, code = digest_of(headers)
    if code and headers["warc-type"] != "revisit" and hashlib.new(name, block).hexdigest() != code:
        raise DamagedArchive(f"record {headers.get('warc-record-id')} has another digest")
    return bytes(block)


def digest_of(headers: dict[str, str]) -> tuple[str, str | None]:
    """Name and hex digits of the payload's digest, which is written in base 32
    or in hex.  No digits if there is none or its kind is unknown."""
    name, _, code = headers.get("warc-payload-digest", "").partition(":")
    name = name.lower().replace("-", "")
    if name not in DIGESTS:
        return name, None
    if len(code) == 2 * hashlib.new(name).digest_size:
        return name, code.lower()
    try:
        return name, base64.b32decode(code.upper() + "=" * (-len(code) % 8)).hex()
    except ValueError as wrong:
        raise DamagedArchive(f"record {headers.get('warc-record-id')} has an unreadable digest") from wrong


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of pages (page_id, url, html) to folder.

    The payload is html in UTF-8, empty for NULL.  Among equal payloads of at
    least REVISIT_BYTES, the row with the smallest page_id holds it and the
    others revisit that one.  Rows without a page_id hold their own payload, since
    nothing tells them apart; a repeated page_id gives a record per row, and only
    the first of them holds the payload.  folder is any place that pyarrow.fs can write to from the
    executors.  A file appears under its name only when whole, and a task that
    runs again writes the same files.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    held = (
        rows.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    # Only ids and digests meet by payload; the payloads move once, by page.
    firsts = (
        rows.select("page_id", "digest")
        .distinct()
        .join(held, "digest")
        .groupBy("page_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("digest", "first_id"))).alias("firsts"))
    )
    marked = rows.repartition("page_id").join(firsts, "page_id", "left")
    marked = marked.withColumn("first_id", F.expr("firsts[digest]")).drop("firsts", "digest")
    root, path = fs.FileSystem.from_uri(folder)
    root.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        root, path = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        archive, number, previous = bytearray(), 0, None

        def close() -> None:
            name = f"{path}/pages-{task.partitionId():06d}-{number:04d}.warc.gz"
            with root.open_output_stream(f"{name}.{task.taskAttemptId()}.part", compression=None) as out:
                out.write(archive)
            root.move(f"{name}.{task.taskAttemptId()}.part", name)

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "first_id"))):
                page_id, url, payload, first_id = (v.as_py() for v in row)
                revisits = first_id is not None and (page_id != first_id or previous == page_id)
                archive += write_record(page_id, url, payload, first_id if revisits else None)
                previous = page_id
                if len(archive) >= ARCHIVE_BYTES:
                    close()
                    archive, number = bytearray(), number + 1
        if archive:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([number + bool(archive)])], ["archives"])

    marked.sortWithinPartitions("page_id", "payload", "url").mapInArrow(
        write, "archives long"
    ).agg(F.sum("archives")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per page record of the *.warc.gz files in folder.

    page_id, url, payload_bytes, payload_digest (hex SHA-256), record_type,
    refers_to (a page_id) and payload; record_id and refers_to_record are the
    records' own names.  A revisit has no payload.  Archives from elsewhere
    give no page_id and refers_to, and revisits in them no payload_bytes, nor a
    payload_digest unless it is a SHA-256 one.  Files are read where pyarrow.fs
    finds them from the executors.
    """
    # Without their content, Spark only lists the files.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    types = [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ("record_id", pa.string()), ("refers_to_record", pa.string()),
    ]
    schema = pa.schema(types)

    def row(record: WarcRecord) -> tuple:
        headers, payload = record.headers, record.payload
        revisit = headers["warc-type"] == "revisit"
        name, code = digest_of(headers)
        if name != "sha256" or not code:
            code = None if revisit else hashlib.sha256(payload).hexdigest()
        page_id, refers_to, size = (headers.get(h) for h in ("page-id", "refers-to-page-id", "payload-length"))
        return (
            page_id and int(page_id), headers.get("warc-target-uri"), (size and int(size)) if revisit else len(payload),
            code, headers["warc-type"], refers_to and int(refers_to), None if revisit else payload,
            headers.get("warc-record-id"), headers.get("warc-refers-to"),
        )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with root.open_input_stream(base + path.partition(base)[2], compression=None) as archive:
                    for record in read_records(archive):
                        rows.append(row(record))
                        size += len(record.payload)
                        if size >= ARCHIVE_BYTES or len(rows) >= ROWS_AT_ONCE:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
        "payload binary, record_id string, refers_to_record string",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives under the shared checkpoint folder, and read
    back what each record says of its page."""
    archives = new_run_root(spark, "warc")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).drop("payload", "url", "record_id", "refers_to_record")
