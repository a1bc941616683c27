"""Mixing sources to target shares of all words.

Every document gets a rate, the copies the mix should hold of it on average.
Of all rates that meet the sources' word targets, entropy balancing takes those
closest to one copy each: exp(tilt * size), one tilt per source, at most
MOST_COPIES.  Newton steps find the tilts; each step is one aggregation over
the counts of documents per source and size.  The rates are then rounded so
that what one document takes too much or too little, the next ones make up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored, table

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
#: Documents whose rates are rounded together.
ROUNDED_TOGETHER = 4096


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.expr(rf"CAST(coalesce(regexp_count({text}, '[^\\x20\\x09-\\x0D]+'), 0) AS long)")


def target_words(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words each source should supply, together as many as there are.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, ...  No source
    supplies more than MOST_COPIES times its size; what it cannot supply is
    shared among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        left = sum(sizes.values()) - sum(targets.values())
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        share = {s: left * w / open_weight for s, w in weights.items() if s not in targets}
        full = {s: float(MOST_COPIES * sizes[s]) for s, t in share.items() if t > MOST_COPIES * sizes[s]}
        targets |= full or share
    return targets


def tilts(counts: DataFrame, totals: dict, targets: dict, accuracy: float = 1e-6) -> dict:
    """The tilt per source at which the expected words meet its target.

    counts has source, size and count; totals has (words, documents, smallest
    size above 0) per source.  Steps that leave the interval known to hold the
    answer are replaced by its middle.  The driver holds one number a source.
    """
    spark = counts.sparkSession
    low = {s: -math.inf for s in totals}
    high = {s: math.log(MOST_COPIES) / smallest for s, (_, _, smallest) in totals.items()}
    # A source that must supply all it can is at the upper end already.
    tilt = {s: high[s] if targets[s] >= MOST_COPIES * totals[s][0] * (1 - accuracy) else 0.0 for s in totals}
    moving = {s for s in totals if tilt[s] == 0.0}
    while moving:
        now = spark.createDataFrame([(s, tilt[s]) for s in moving], "source string, tilt double")
        rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(MOST_COPIES)))
        free = F.col("tilt") * F.col("size") < math.log(MOST_COPIES)
        words = F.col("count") * F.col("size") * rate
        sums = (
            counts.join(F.broadcast(now), counts["source"].eqNullSafe(now["source"]))
            .groupBy(now["source"])
            .agg(F.sum(words).alias("words"), F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).alias("slope"))
        )
        for source, words, slope in sums.collect():
            gap = targets[source] - words
            if abs(gap) <= accuracy * targets[source] or high[source] - low[source] < 1e-15:
                moving.discard(source)
                continue
            if gap > 0:
                low[source] = tilt[source]
            else:
                high[source] = tilt[source]
            step = tilt[source] + gap / slope if slope else math.inf
            if not low[source] < step < high[source]:
                below = low[source] if math.isfinite(low[source]) else 4 * min(tilt[source], -1 / totals[source][0])
                step = (below + high[source]) / 2
            tilt[source] = step
    return tilt


def mix(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """All rows and columns of documents, with what the mix takes of each.

    documents has source and text.  Added columns: size (words), source_size,
    target (both of the row's source), copies (0 to MOST_COPIES) and taken
    (copies * size).  A source of NULL is a source; texts without words are
    not taken.  As rates follow size, a source that must shrink gives up its
    longest texts first, and one that must grow repeats them first.  The result depends on the rows only, so reruns agree.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    documents = documents.drop(*added).withColumn("size", word_count() if size is None else size)
    counts = stored(documents.groupBy(F.col("source").cast("string").alias("source"), "size").count(), "sizes")
    totals = {
        source: (words, rows, smallest)
        for source, words, rows, smallest in counts.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("count")), F.sum("count"), F.min(F.when(F.col("size") > 0, F.col("size"))))
        .collect()
    }
    targets = target_words({s: words for s, (words, _, _) in totals.items()})
    filled = {s: t for s, t in totals.items() if t[0]}
    tilt = tilts(counts, filled, targets)
    plan = documents.sparkSession.createDataFrame(
        [
            (s, words, targets[s], tilt.get(s, 0.0), math.ceil(rows / ROUNDED_TOGETHER))
            for s, (words, rows, _) in totals.items()
        ],
        "_source string, source_size long, target double, _tilt double, _groups int",
    )
    order = ["_source", "_group", F.col("size").desc(), "_order"]
    rows = (
        documents.join(F.broadcast(plan), documents["source"].cast("string").eqNullSafe(plan["_source"]))
        .withColumn("_order", F.xxhash64(*[c for c in ("doc_id", "text") if c in documents.columns]))
        .withColumn("_group", F.pmod("_order", "_groups").cast("int"))
        .repartition("_source", "_group")
        .sortWithinPartitions(*order)
    )
    kept = [*documents.columns, "source_size", "target"]
    schema = rows.select(*kept).schema.add("copies", "integer").add("taken", "long")
    return rows.mapInArrow(_rounding(kept), schema)


def _rounding(kept: list[str]):
    """Copies per row: its rate plus what earlier rows of its group left over,
    in words, rounded.  Groups run from long to short texts, so that little is
    left at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, left = None, 0.0
        for batch in batches:
            copies = np.zeros(batch.num_rows, dtype=np.int32)
            columns = [batch.column(c).to_pylist() for c in ("_source", "_group", "size", "_tilt")]
            for i, (source, part, size, tilt) in enumerate(zip(*columns)):
                if group != (source, part):
                    group, left = (source, part), 0.0
                if size:
                    wanted = size * math.exp(min(tilt * size, math.log(MOST_COPIES))) + left
                    copies[i] = min(MOST_COPIES, max(0, round(wanted / size)))
                    left = wanted - size * int(copies[i])
            taken = copies * batch.column("size").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(copies), pa.array(taken, pa.int64())], [*kept, "copies", "taken"]
            )

    return run


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "source", word_count().alias("words"))
    return mix(documents, F.col("words")).select("doc_id", "size", "source_size", "target", "taken", "copies")
