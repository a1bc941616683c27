"""Language identification with a string kernel.

Two texts are alike when they contain the same character n-grams (orders 1 to
4 blended, presence only).  A few landmark texts stand for the training set
(Nystroem approximation); kernel ridge regression, one language against the
rest, gives a weight per landmark feature.  Whole batches of documents are
scored with matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import table
from marquee.llm.training import labelled_sample

ORDERS = 4
#: N-grams are hashed into this many presence flags.
FLAGS = 1 << 15
UNDETERMINED = "und"
#: A text is in a known language if it is at least this part as familiar as the
#: least familiar hundredth of that language's landmarks.
FAMILIAR = 0.6
#: Texts scored in one matrix product, and characters hashed at a time.
ROWS, CHARS = 128, 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # presence flags, one row per landmark, unit length
    weights: np.ndarray  # landmark similarity to language score
    sharpness: float
    seen: np.ndarray | None = None  # n-grams of each language's landmarks
    floors: np.ndarray | None = None  # least familiarity of a text in each language


def presence(texts: list[str]) -> np.ndarray:
    """One row of n-gram presence flags per text, scaled to unit length, so a
    dot product of two rows is the kernel value.  The whole text counts."""
    flags = np.zeros((len(texts), FLAGS), dtype=np.float32)
    for row, text in enumerate(texts):
        for start in range(0, len(text), CHARS):
            part = text[start : start + CHARS + ORDERS - 1].lower()
            codes = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)
            mixed = np.zeros(len(codes), dtype=np.uint32)
            for order in range(min(ORDERS, len(codes))):
                mixed = (mixed[: len(codes) - order] + codes[order:]) * np.uint32(2654435761)
                flags[row, (mixed ^ (mixed >> np.uint32(15))) & np.uint32(FLAGS - 1)] = 1
    size = np.sqrt(flags.sum(axis=1, keepdims=True))
    return flags / np.maximum(size, 1)


def familiarity(flags: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How far the n-grams of each text are among those seen of each language:
    1 if all that can be are, 0 if no more than by chance."""
    held = (flags > 0).astype(np.float32)
    size, known = held.sum(axis=1)[:, None], seen.sum(axis=1)[None, :]
    chance = size * known / FLAGS
    return (held @ seen.T - chance) / np.maximum(np.minimum(size, known) - chance, 1e-6)


def familiar_floors(marks: list[np.ndarray]) -> np.ndarray:
    """The floor of each language, from each of its landmarks against its others.
    A language with a single landmark takes the lowest floor of the rest."""
    floors = np.full(len(marks), np.nan)
    for k, flags in enumerate(marks):
        held = (flags > 0).astype(np.float32)
        if len(held) > 1:
            others = [(held.sum(axis=0) > row)[None].astype(np.float32) for row in held]
            each = [familiarity(row[None], seen)[0, 0] for row, seen in zip(held, others)]
            floors[k] = FAMILIAR * np.quantile(each, 0.01)
    return np.nan_to_num(floors, nan=0.0 if np.isnan(floors).all() else np.nanmin(floors))


def fit_language(
    documents: DataFrame, label: str = "lang", per_language: int = 400, landmarks: int = 48, max_chars: int = 20_000,
    ridge: float = 0.1, reject_unknown: bool = False,
) -> LanguageModel:
    """Learn the languages of documents (doc_id, text, and a language label).

    At most per_language rows of each language are used, none over max_chars
    characters; the first landmarks of them are that language's landmarks.
    With reject_unknown, texts unlike the landmarks of every language are "und".
    """
    sample = [(t, v) for t, v in labelled_sample(documents, documents, label, per_language, max_chars) if has_letter(t)]
    languages = sorted({v for _, v in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, FLAGS), np.float32), np.zeros((0, 0), np.float32), 1.0)
    texts = {v: [t for t, w in sample if w == v] for v in languages}
    marks = presence([t for v in languages for t in texts[v][:landmarks]])
    similarity = np.vstack([presence(texts[v]) @ marks.T for v in languages]).astype(float)
    # Nystroem features: similarities whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = similarity @ whiten
    truth = np.repeat(np.eye(len(languages)), [len(texts[v]) for v in languages], axis=0) * 2 - 1
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ truth)
    margins = np.sort(features @ solved, axis=1)
    # The usual lead of the right language over the next maps to a score near 1.
    lead = np.median(margins[:, -1] - margins[:, -2]) if len(languages) > 1 else 1.0
    model = LanguageModel(languages, marks, (whiten @ solved).astype(np.float32), 5.0 / max(float(lead), 1e-6))
    if not reject_unknown:
        return model
    own = np.split(marks, np.cumsum([len(texts[v][:landmarks]) for v in languages])[:-1])
    seen = np.vstack([(flags > 0).any(axis=0) for flags in own]).astype(np.float32)
    return replace(model, seen=seen, floors=familiar_floors(own))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def classify(texts: Iterable[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and its score from 0 to 1."""
    texts = list(texts)
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if model.languages and has_letter(t)]
    for start in range(0, len(known), ROWS):
        rows = known[start : start + ROWS]
        flags = presence([texts[i] for i in rows])
        margins = flags @ model.landmarks.T @ model.weights
        odds = np.exp(model.sharpness * (margins - margins.max(axis=1, keepdims=True)).astype(float))
        best = margins.argmax(axis=1)
        scores[rows] = 1 / odds.sum(axis=1)
        for i, k in zip(rows, best):
            names[i] = model.languages[k]
        if model.floors is not None:
            for k in np.flatnonzero((familiarity(flags, model.seen) < model.floors).all(axis=1)):
                names[rows[k]], scores[rows[k]] = UNDETERMINED, 0.0
    return names, scores


def identify_language(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns of keep, lang_pred and score, from the text alone.

    The text may be NULL, empty or without any letter: it is then "und" with
    score 0.  Text over CHARS characters is read in overlapping pieces.
    """
    columns = [c for c in documents.columns if c in keep]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(batch.column("_text").to_pylist(), shared.value)
            result = batch.select(columns)
            yield pa.RecordBatch.from_arrays(
                [*result.columns, pa.array(names, pa.string()), pa.array(scores)], [*columns, "lang_pred", "score"]
            )

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    documents = table(spark, folder, "documents").withColumn("held_out", held_out())
    model = fit_language(documents.where("NOT held_out"))
    return identify_language(documents, model, ["doc_id", "held_out"])


def held_out():
    """Rows kept out of training to measure the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
