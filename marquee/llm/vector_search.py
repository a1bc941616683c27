"""Exact search for the most similar vectors with a vector-approximation file.

Every vector is also kept as one byte per component, its cell, next to its own
lowest value and cell width.  A scan of the cells alone bounds each score from
both sides.  Exact vectors are read only where the bounds over the whole table
leave open whether the vector is among the best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.store import table

#: Cells per vector: one byte tells them apart.
CELLS = 256
#: Most queries and candidates per block.
QUERY_BLOCK, CANDIDATE_BLOCK = 1 << 16, 1 << 18
#: Queries and candidates whose scores are held at once.
QUERY_TILE, VECTOR_TILE = 1024, 4096


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector: floor(256 * x) of every component x of embedding.
    Vectors that are NULL, empty or hold NULL or non-finite components, and
    rows without a vec_id, take no part."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    return vectors.where(f"vec_id IS NOT NULL AND size(embedding) > 0 AND {finite}").selectExpr(
        "CAST(vec_id AS long) AS vec_id", "transform(embedding, x -> CAST(floor(256 * CAST(x AS double)) AS double)) AS vector"
    )


def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's cells.  A component lies from low + cell * step up to, but
    not including, low + (cell + 1) * step; a step of 1 makes it exact."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("vector").flatten().to_numpy()
        ends = np.cumsum(batch.column("vector").value_lengths().to_numpy())
        starts = np.append(0, ends[:-1])
        low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        step = (high - low) // CELLS + 1
        width = ends - starts
        cells = ((values - np.repeat(low, width)) // np.repeat(step, width)).astype(np.uint8)
        places = pa.py_buffer(np.append(0, ends).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, places, pa.py_buffer(cells)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(width.astype(np.int32)), pa.array(low), pa.array(step), packed],
            ["vec_id", "width", "low", "step", "cells"],
        )


def open_candidates(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, low: np.ndarray, step: np.ndarray, cells: np.ndarray, k: int):
    """(query row, vector row, lower bound, upper bound) of the vectors that may
    be among a query's k best of these, whose ids ascend.

    The vectors are scored a few thousand at a time.  Once k are known, a later one
    counts only if its upper bound is above the kth lower bound so far.
    """
    # Scores are whole numbers; single precision holds them exactly up to 2**24.
    largest = np.abs(low).max(initial=0) + CELLS * step.max(initial=0)
    kind = np.float32 if np.abs(queries).sum(axis=1).max(initial=0) * largest < 2**24 else np.float64
    found = []
    for first in range(0, len(queries), QUERY_TILE):
        asked, asker = queries[first : first + QUERY_TILE], own[first : first + QUERY_TILE]
        # The last column adds what a vector may lie above its cells.
        above = np.maximum(asked, 0).sum(axis=1)
        slack = above - np.minimum(asked, 0).sum(axis=1)
        wide = np.column_stack([asked, above]).astype(kind)
        best = (np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))
        bar = np.full(len(asked), -np.inf, kind)
        for start in range(0, len(ids), VECTOR_TILE):
            part = slice(start, start + VECTOR_TILE)
            corner = cells[part].astype(kind) * step[part, None].astype(kind) + low[part, None].astype(kind)
            upper = wide @ np.column_stack([corner, (step[part] - 1).astype(kind)]).T
            itself = np.searchsorted(ids[part], asker), np.searchsorted(ids[part], asker, "right")
            for row in np.flatnonzero(itself[0] < itself[1]):
                upper[row, itself[0][row] : itself[1][row]] = -np.inf
            if start == 0 and upper.shape[1] > k:
                # The kth best lower bound of the first vectors leaves out most of them.
                lower = upper - slack[:, None] * (step[part] - 1)
                bar = np.nextafter(np.partition(lower, -k, axis=1)[:, -k].astype(kind), kind(-np.inf))
            place = np.flatnonzero(upper > bar[:, None])
            if not len(place):
                continue
            query, vector = np.divmod(place, upper.shape[1])
            high = upper.ravel()[place].astype(float)
            new = (query, vector + start, high - slack[query] * (step[vector + start] - 1), high)
            best, bar = still_best(*(np.concatenate(both) for both in zip(best, new)), k, len(asked))
            bar = bar.astype(kind)
        found.append((best[0] + first, *best[1:]))
    return tuple(np.concatenate(column) for column in zip(*found))


def still_best(query: np.ndarray, vector: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int, queries: int):
    """Those that may be among their query's k best, and each query's kth lower
    bound (-inf if it has fewer).  Of equal ones, the first vectors count."""
    order = np.lexsort((vector, -lower, query))
    order = order[np.isfinite(upper[order])]
    query, vector, lower, upper = (column[order] for column in (query, vector, lower, upper))
    starts = np.searchsorted(query, np.arange(queries))
    kth = starts + k - 1
    full = np.append(starts[1:], len(query)) > kth
    bar, last = np.full(queries, -np.inf), np.full(queries, -1)
    bar[full], last[full] = lower[kth[full]], vector[kth[full]]
    stays = (upper > bar[query]) | ((upper == bar[query]) & (vector <= last[query]))
    return tuple(column[stays] for column in (query, vector, lower, upper)), bar


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the
    highest inner product with each query, the query's own id left out.

    Both frames have vec_id and vector (not empty, whole numbers, products below
    2**53).  Ties go to the smaller vec_id.  Fewer than k vectors give fewer rows.
    Only vectors of equal length are compared.  A query given several times is
    answered once; repeated vectors are each a candidate.
    """
    queries = queries.dropDuplicates(["vec_id"])
    asked_rows, rows = queries.count(), vectors.count()
    query_blocks, blocks = (max(1, -(-n // most)) for n, most in ((asked_rows, QUERY_BLOCK), (rows, CANDIDATE_BLOCK)))
    # Small tables are cut finer, so that all cores have work.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(blocks, min(4 * cores // query_blocks, rows // VECTOR_TILE))

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Every block of vectors meets every block of queries, each pair in a group of its own.
    # Blocks are large, since each row is sent once per block of the other side.
    key = ["width", "query_block", "block"]
    asked = queries.select(
        F.size("vector").alias("width"), block(query_blocks).alias("query_block"), every(blocks).alias("block"), "vec_id", "vector"
    )
    held = (
        vectors.select("vec_id", "vector")
        .mapInArrow(approximate, "vec_id long, width int, low double, step double, cells binary")
        .select("width", every(query_blocks).alias("query_block"), block(blocks).alias("block"), "vec_id", "low", "step", "cells")
    )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "lower", "upper"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())], names)
        own, ids, low, step = (
            side.column(name).to_numpy() for side, name in ((asked, "vec_id"), (held, "vec_id"), (held, "low"), (held, "step"))
        )
        exact = np.concatenate([c.flatten().to_numpy() for c in asked.column("vector").chunks]).reshape(len(own), -1)
        cells = np.frombuffer(b"".join(held.column("cells").to_pylist()), np.uint8).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        query, vector, lower, upper = open_candidates(exact, own, ids, low[order], step[order], cells[order], k)
        return pa.table([own[query], ids[vector], lower, upper], names)

    found = asked.groupBy(key).cogroup(held.groupBy(key)).applyInArrow(
        search, "query_id long, vec_id long, lower double, upper double"
    )
    of_query = Window.partitionBy("query_id")
    place = F.row_number().over(of_query.orderBy(F.col("lower").desc(), "vec_id"))
    kth = F.max(F.when(F.col("place") == k, F.struct("lower", "vec_id"))).over(of_query)
    still_open = (
        found.withColumn("place", place)
        .withColumn("kth", kth)
        .where("kth IS NULL OR upper > kth.lower OR (upper = kth.lower AND vec_id <= kth.vec_id)")
        .select("query_id", "vec_id")
        .distinct()
    )
    exact = (
        still_open.join(vectors.select("vec_id", "vector"), "vec_id")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        .where("size(vector) = size(query)")
    )
    product = F.expr("CAST(aggregate(zip_with(vector, query, (x, y) -> x * y), 0D, (sum, x) -> sum + x) AS long)")
    rank = F.row_number().over(of_query.orderBy(F.col("score").desc(), "vec_id"))
    scored = exact.select("query_id", "vec_id", product.alias("score"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one."""
    vectors = integer_vectors(table(spark, folder, "embeddings"))
    return most_similar(vectors, vectors.where("vec_id % 50 = 0"))
