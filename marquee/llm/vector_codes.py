"""Product-quantised vector codes, with exact assignments and few distance scans.

Vectors are cut into parts, and every part is replaced by the number of its
nearest entry in a small codebook that k-means rounds improve.  For each part a
lower bound on the distance to all other entries is kept, stamped with the round
it was measured in.  As old codebooks are kept too, the bound is lowered later by
how far entries have really moved since that round, not by the sum of their
steps, which may lead to and fro.  Only parts that the bound leaves in doubt are
compared with all entries again, so the codes are those of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored, table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Rows whose distances to a codebook are held at once.
ROWS_AT_ONCE = 4096
#: Labels with over this share of all rows are joined apart: there are at most 1,000.
FREQUENT = 0.001


@dataclass
class Assigned:
    """Per vector and part: the nearest entry, the bound on the distance to all
    others, and the round in which that was measured."""

    codes: np.ndarray
    bounds: np.ndarray
    stamps: np.ndarray


def furthest_others(history: list[np.ndarray]) -> np.ndarray:
    """[round, part, entry]: how far any other entry of the part lies now from
    where it was in that round."""
    moved = np.sqrt(((np.array(history) - history[-1]) ** 2).sum(axis=3))
    if moved.shape[2] == 1:
        return np.zeros_like(moved)
    order = np.argsort(moved, axis=2)
    first, second = order[:, :, -1:], order[:, :, -2:-1]
    own_is_first = np.arange(moved.shape[2]) == first
    return np.where(own_is_first, np.take_along_axis(moved, second, 2), np.take_along_axis(moved, first, 2))


def assign(vectors: np.ndarray, history: list[np.ndarray], known: Assigned | None) -> tuple[Assigned, np.ndarray, int]:
    """The nearest entries of the newest codebooks, ties to the smaller number.

    vectors is [row, part, component], codebooks are [part, entry, component],
    all whole numbers.  Returns the squared distances too, and how many parts were
    compared with all entries.
    """
    books, now, (rows, parts, _) = history[-1], len(history) - 1, vectors.shape
    if known is None:
        known = Assigned(np.zeros((rows, parts), np.uint8), np.full((rows, parts), -1, np.float32), np.zeros((rows, parts), np.uint8))
    codes, bounds, stamps = known.codes.copy(), known.bounds.copy(), known.stamps.copy()
    place = np.arange(parts)
    errors = ((vectors - books[place, codes]) ** 2).sum(axis=2)
    certain = np.sqrt(errors) < bounds - furthest_others(history)[stamps, place, codes]
    for part, book in enumerate(books):
        open_rows = np.flatnonzero(~certain[:, part])
        points = vectors[open_rows, part]
        squares = (points**2).sum(axis=1)[:, None] - 2 * points @ book.T + (book**2).sum(axis=1)
        best, at = squares.argmin(axis=1), np.arange(len(open_rows))
        errors[open_rows, part], codes[open_rows, part] = squares[at, best], best
        squares[at, best] = np.inf
        # Rounded down, so that single precision never claims too much.
        bounds[open_rows, part] = np.sqrt(squares.min(axis=1)) * (1 - 1e-6) if len(open_rows) else 0
        stamps[open_rows, part] = now
    return Assigned(codes, bounds, stamps), errors, int((~certain).sum())


def _numbers(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    """A binary column as an array with one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(rows, -1)


def _bytes(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _assignment(vectors: DataFrame, history: list[np.ndarray], keep: list[str], last: bool) -> DataFrame:
    """The frame with the codes of the newest codebooks; the last one has errors in
    place of vectors and bounds."""
    shared = vectors.sparkSession.sparkContext.broadcast(history)
    state = ["_code", "_bound", "_stamp"]
    schema = vectors.select(*keep).schema.add("_code", "binary")
    if last:
        schema = schema.add("_error", "long")
    else:
        schema = schema.add("_bound", "binary").add("_stamp", "binary").add(vectors.schema["_vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = shared.value
        parts = len(history[0])
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                rows, column = batch.num_rows, batch.column("_vector")
                values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, parts, -1)
                known = None
                if "_code" in batch.schema.names:
                    kinds = zip(state, (np.uint8, np.float32, np.uint8))
                    known = Assigned(*[_numbers(batch.column(name), kind, rows) for name, kind in kinds])
                found, errors, _ = assign(values, history, known)
                columns = [*[batch.column(name) for name in keep], _bytes(found.codes)]
                if last:
                    columns.append(pa.array(errors.sum(axis=1).astype(np.int64)))
                else:
                    columns += [_bytes(found.bounds), _bytes(found.stamps), column]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.mapInArrow(run, schema)


def improved(books: np.ndarray, state: DataFrame) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; unused ones stay.

    Tasks add up their own rows, so that only sums per entry are shuffled.
    """
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width)), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            slots = (_numbers(batch.column("_code"), np.uint8, batch.num_rows) + np.arange(parts) * entries).reshape(-1)
            count += np.bincount(slots, minlength=len(count))
            for i in range(width):
                total[:, i] += np.bincount(slots, weights=values[:, i], minlength=len(count))
        used = np.flatnonzero(count)
        columns = [pa.array(used), pa.array(count[used]), *[pa.array(total[used, i].astype(np.int64)) for i in range(width)]]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "count", *[f"c{i}" for i in range(width)]])

    names = ["count", *[f"c{i}" for i in range(width)]]
    partial = state.select("_vector", "_code").mapInArrow(sums, "slot long, " + ", ".join(f"{n} long" for n in names))
    moved = books.reshape(-1, width).copy()
    for slot, count, *total in partial.groupBy("slot").agg(*[F.sum(n) for n in names]).collect():
        moved[slot] = [t // count for t in total]
    return moved.reshape(books.shape)


def compress(
    vectors: DataFrame, keep: list[str], parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray | None]:
    """vec_id, the columns of keep, code (one byte per part) and error (squared
    distance to what the code stands for); and the codebooks, [part, entry, component].

    vectors has vec_id and embedding.  Components x count as floor(256 * x), which
    must fit 32 bits.  Vectors that are NULL, empty or hold NULL or non-finite
    components are left out, as are those of another length than the first one's,
    which must be a multiple of parts.  Codebooks start as the vectors with the
    smallest vec_ids.  Without vectors there are no codebooks.  The driver holds the
    codebooks alone.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    keep = ["vec_id", *[c for c in keep if c != "vec_id"]]
    whole = F.expr("transform(embedding, x -> CAST(floor(256 * CAST(x AS double)) AS int))")
    state = vectors.where(f"vec_id IS NOT NULL AND size(embedding) > 0 AND {finite}").select(*keep, whole.alias("_vector"))
    first = [r[0] for r in state.select("_vector", "vec_id").orderBy("vec_id", "_vector").limit(entries).collect()]
    if not first:
        return state.select(*keep, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")), None
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([v for v in first if len(v) == width], dtype=float)
    history = [start.reshape(len(start), parts, -1).transpose(1, 0, 2)]
    state = state.where(F.size("_vector") == width)
    for _ in range(rounds):
        state = stored(_assignment(state, history, keep, last=False), "vector-codes")
        history.append(improved(history[-1], state))
    coded = _assignment(state, history, keep, last=True)
    return coded.withColumnsRenamed({"_code": "code", "_error": "error"}), history[-1].astype(np.int64)


def with_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """The rows with the sum of value over all rows of equal group, NULLs together.

    Rows of frequent groups, a bounded number, take their sum from a broadcast
    table and are not shuffled; the others meet theirs in a join.
    """
    sums = stored(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias("_rows")), "sums")
    least = FREQUENT * (sums.agg(F.sum("_rows")).first()[0] or 0)

    def same(other: DataFrame) -> Column:
        return rows[group].eqNullSafe(other["_group"])

    often, seldom = sums.where(F.col("_rows") > least), sums.where(F.col("_rows") <= least)
    frequent = rows.join(F.broadcast(often), same(often)).select(*rows.columns, total)
    others = rows.join(F.broadcast(often), same(often), "left_anti")
    return frequent.unionByName(others.join(seldom, same(seldom)).select(*rows.columns, total))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error summed by label, and a digest of
    the codebooks."""
    codes, books = compress(table(spark, folder, "embeddings"), ["label"])
    text = "" if books is None else ",".join(map(str, books.reshape(-1).tolist()))
    return with_total(stored(codes, "codes"), "label", "error", "label_error").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )
