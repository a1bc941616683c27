"""Text quality scores from compressed sizes.

Text resembles what a compressor already knows when it compresses well.  Two
zstandard dictionaries, one trained on good and one on bad labelled text,
compress every document; the normalised difference of the two sizes, with the
plain compression ratio beside it, is calibrated into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import table
from marquee.llm.training import fit_logistic, labelled_sample, sigmoid

#: Bytes compressed at a time.  A dictionary only helps near the start of its
#: input, so long texts are compressed in windows of this size, all counted.
WINDOW = 1024
GOOD_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


class Sizes:
    """Compressed sizes of texts under both dictionaries and without one."""

    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        def compressor(data: bytes | None) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(data) if data else None
            if known:
                known.precompute_compress(level=level)
            return zstandard.ZstdCompressor(
                level=level, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False
            )

        self.compressors = [compressor(good), compressor(bad), compressor(None)]

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: (bad - good) / (bad + good), and log(plain size / length)."""
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            windows = [data[i : i + WINDOW] for i in range(0, len(data), WINDOW)]
            good, bad, plain = (sum(len(c.compress(w)) for w in windows) for c in self.compressors)
            rows.append(((bad - good) / (bad + good), np.log(plain / len(data))) if data else (0.0, 0.0))
        return np.array(rows, dtype=float).reshape(-1, 2)


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 3000, max_chars: int = 20_000,
    dictionary_bytes: int = 64 * 1024,
) -> QualityModel:
    """Learn from documents (doc_id, text) that labels (doc_id, label) marks 1
    for good or 0 for bad.

    At most per_label rows of each label are used, none over max_chars
    characters.  Two thirds of them train the dictionaries and the rest the
    calibration, so the calibration sees texts the dictionaries have not.
    """
    sample = labelled_sample(documents, labels, label, per_label, max_chars)
    train = {y: [t for i, (t, v) in enumerate(sample) if v == y and i % 3] for y in (0, 1)}
    good, bad = (_dictionary(train[y], dictionary_bytes) for y in (1, 0))
    rest = [(t, v) for i, (t, v) in enumerate(sample) if i % 3 == 0]
    features = Sizes(good, bad).features(t for t, _ in rest)
    weights = fit_logistic(features, np.array([v for _, v in rest]))
    return QualityModel(good, bad, tuple(map(float, weights)))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the raw text where too little exists to train one."""
    data = [w for t in texts for w in _windows(t.encode("utf-8", "replace"))]
    try:
        return zstandard.train_dictionary(size, data).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[-size:]


def _windows(data: bytes) -> Iterator[bytes]:
    return (data[i : i + WINDOW] for i in range(0, len(data), WINDOW))


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns of keep, and score: the probability that the text is good.

    The whole text counts.  NULL and empty texts score 0: they have nothing
    to keep.  Rows are scored one by one, so repeats score alike.
    """
    columns = [c for c in documents.columns if c in keep]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(*columns).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sizes, weights = Sizes(model.good, model.bad), np.array(model.weights)
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            z = sizes.features(texts) @ weights[:-1] + weights[-1]
            filled = np.array([bool(t) for t in texts], dtype=bool)
            result = batch.select(columns)
            yield pa.RecordBatch.from_arrays(
                [*result.columns, pa.array(np.where(filled, sigmoid(z), 0.0))], [*columns, "score"]
            )

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    documents = table(spark, folder, "documents").withColumn("held_out", held_out())
    labels = table(spark, folder, "labels").where(~held_out())
    model = fit_quality(documents, labels)
    return score_quality(documents, model, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def held_out():
    """Rows kept out of training to measure the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
