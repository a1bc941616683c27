"""How text filters interact when they run one after another.

What a filter removes depends on the filters before it.  Instead of running
every order, documents are counted once by which filters they fail: with five
filters that is a 2 x 2 x 2 x 2 x 2 tensor for each part of the corpus.  Any
order's losses at any step are then a sum over the tensor that takes pass, fail
or all along each axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored, table

FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Parts whose tensors are contracted together.
PARTS_AT_ONCE = 64
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: under 200 words; under half of the
    words distinct; over 2% capitals; any of ``#$%&*|``."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bit n for filter
    n), documents, good and toxic.

    documents has doc_id, text and source, labels has doc_id, quality and toxic.
    Filter E fails texts that a smaller doc_id has too; without a doc_id a row
    neither fails it nor makes others fail.  NULL texts are empty, the part of a
    NULL source is ''.  A label given several times counts once, 1 before 0.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(text_failures(text))]
    facts = stored(
        documents.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            sum(bits[1:], bits[0]).alias("failed"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "filter-facts",
    )
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    return (
        facts.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
        .join(marks, "doc_id", "left")
        .withColumn("failed", F.col("failed") + F.when(F.expr("first IS NULL AND doc_id IS NOT NULL"), 16).otherwise(0))
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def contract(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Every measure for each part, order and step.

    counts has one row per part, one per kind of document (all, good, toxic), and
    an axis of pass and fail per filter.  The steps of all orders lie in one axis.
    """
    n = counts.ndim - 2
    orders = list(permutations(range(n)))
    steps = [(order[:k], order[k], order[k + 1 :]) for order in orders for k in range(n)]

    def taken(before, now, after) -> np.ndarray:
        """Documents with these outcomes of earlier filters, the step's own, and later ones."""
        chosen = np.zeros((n, len(steps), 2), dtype=np.int64)
        for s, (earlier, own, later) in enumerate(steps):
            for filters, outcome in ((earlier, before), ([own], now), (later, after)):
                for f in filters:
                    chosen[f, s] = outcome
        axes = "abcdefgh"[:n]
        formula = f"pk{axes}," + ",".join(f"s{a}" for a in axes) + "->pks"
        return np.einsum(formula, counts, *chosen, optimize=True)

    removed = taken(PASS, FAIL, ALL)
    own = np.array([[f == g for _, g, _ in steps] for f in range(n)], dtype=np.int64)
    return {
        "kept": taken(PASS, PASS, ALL)[:, 0],
        "removed": removed[:, 0],
        "redundant": (taken(ALL, FAIL, ALL) - removed)[:, 0],
        "unique_fails": taken(PASS, FAIL, PASS)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": removed[:, 0] @ own.T @ own,
    }


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from failure_counts."""
    kinds = ["documents", "good", "toxic"]
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *kinds)).alias("cells"))
    orders = ["".join(o) for o in permutations(FILTERS)]
    names = np.repeat(orders, len(FILTERS))
    numbers = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))

    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PARTS_AT_ONCE):
                batch = whole.slice(start, PARTS_AT_ONCE)
                flat = np.zeros((batch.num_rows, len(kinds), 2 ** len(FILTERS)), dtype=np.int64)
                for row, cells in enumerate(batch.column("cells").to_pylist()):
                    for cell in cells:
                        flat[row, :, cell["failed"]] = [cell[kind] for kind in kinds]
                # Filter A is the lowest bit, thus the last axis of the reshaped counts.
                shape = (batch.num_rows, len(kinds), *[2] * len(FILTERS))
                measures = contract(flat.reshape(shape).transpose(0, 1, *range(1 + len(FILTERS), 1, -1)))
                parts = np.repeat(np.array(batch.column("part").to_pylist(), dtype=object), len(names))
                columns = [pa.array(parts, pa.string()), pa.array(np.tile(names, batch.num_rows)),
                           pa.array(np.tile(numbers, batch.num_rows))]
                columns += [pa.array(measures[m].reshape(-1)) for m in MEASURES]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *MEASURES])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)
    return tensors.mapInArrow(contracted, schema)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source's documents in any order."""
    return audit(failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))
