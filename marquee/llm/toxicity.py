"""Toxicity scores from a factorization machine.

Terms are words and word beginnings, since insults are inflected.  Besides a
weight per term the machine learns a short vector per term, whose products
give every pair of terms its own weight: two mild terms can be toxic together
and a harsh one harmless beside another.  Every term that some labelled texts
share is in the model; texts are kept as lists of the terms they have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import table
from marquee.llm.training import labelled_sample, sigmoid

WORD = re.compile(r"\w+")
BEGINNINGS = range(4, 9)
#: Terms are hashed into this many slots.
SLOTS, FACTORS = 1 << 22, 8
#: Terms of fewer labelled texts say more about those texts than about toxicity.
LEAST_TEXTS = 5
#: Deviations between the labels at which a term counts in full, and the share that all do.
FULL_TRUST, LEAST_TRUST = 10, 0.1
#: Texts per training step, and texts scored at a time.
TOGETHER = 128
TOXIC_SCORE = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray  # the hashed terms in use, sorted
    bias: float
    weights: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Terms and their rates, text after text; starts has where each one begins."""

    terms: np.ndarray
    rates: np.ndarray
    starts: np.ndarray

    def pick(self, rows: np.ndarray) -> Texts:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Texts(self.terms[at], self.rates[at], starts)

    def among(self, slots: np.ndarray) -> Texts:
        """The same texts with these terms only, given by their place in slots."""
        place = np.minimum(np.searchsorted(slots, self.terms), max(0, len(slots) - 1))
        known = slots[place] == self.terms if len(slots) else np.zeros(len(place), bool)
        return Texts(place[known], self.rates[known], np.concatenate([[0], np.cumsum(known)])[self.starts])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's terms of the values given per term."""
        total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


class Terms(dict):
    """Slots of the terms of a word, remembered for a bounded number of words.
    With known slots, their places among those, and no others."""

    def __init__(self, slots: np.ndarray | None = None):
        super().__init__()
        self.places = None if slots is None else {int(s): i for i, s in enumerate(slots)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 1 << 20:
            self.clear()
        terms = [word + "$", *(word[:k] for k in BEGINNINGS if len(word) > k)]
        slots = [xxhash.xxh3_64_intdigest(t.encode("utf-8", "replace")) % SLOTS for t in terms]
        if self.places is not None:
            slots = [self.places[s] for s in slots if s in self.places]
        value = self[word] = tuple(slots)
        return value


def term_rates(texts: Iterable[str | None], terms: Terms) -> Texts:
    """How often each text has each of its terms, for the text's length."""
    found, rates, sizes = [], [], [0]
    for text in texts:
        words = WORD.findall((text or "").lower())
        count = Counter(slot for word in words for slot in terms[word])
        found += count
        rates += [n * (300 / (len(words) + 20)) for n in count.values()]
        sizes.append(len(count))
    return Texts(np.array(found, np.int64), np.log1p(np.array(rates, np.float64)), np.cumsum(sizes))


def margins(texts: Texts, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The bias, the weight of every term, and the product of every pair's vectors."""
    spread = texts.rates[:, None] * factors[texts.terms]
    pairs = texts.sums(spread) ** 2 - texts.sums(spread**2)
    return bias + texts.sums(texts.rates * weights[texts.terms]) + 0.5 * pairs.sum(axis=1)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 3000, max_chars: int = 20_000,
    rounds: int = 15, decay: float = 1e-4,
) -> ToxicityModel:
    """Learn from documents (doc_id, text) that labels (doc_id, label) marks 1
    for toxic or 0 for clean.  At most per_label rows of each label are used,
    none over max_chars characters.
    """
    sample = labelled_sample(documents, labels, label, per_label, max_chars)
    return learn([t for t, _ in sample], np.array([v for _, v in sample], dtype=float), rounds, decay)


def telling(texts: Texts, y: np.ndarray, size: int) -> np.ndarray:
    """How far the labels bear each term out on its own, from LEAST_TRUST to 1.

    Terms are learnt at this scale, so those that say nothing alone change the
    outcome only where pairs call for it.
    """
    label, count = np.repeat(y, np.diff(texts.starts)), np.array([max(1, (y == k).sum()) for k in (0, 1)])
    clean, toxic = (np.bincount(texts.terms[label == k], minlength=size) for k in (0, 1))
    share = (clean + toxic + 1) / (len(y) + 2)
    lead = np.abs(toxic / count[1] - clean / count[0]) / np.sqrt(share * (1 - share) * (1 / count).sum())
    return np.clip(lead / FULL_TRUST, LEAST_TRUST, 1)


def learn(labelled: list[str], y: np.ndarray, rounds: int = 15, decay: float = 1e-4) -> ToxicityModel:
    """The machine for texts with label 1 or 0, after so many rounds over all of them."""
    if not labelled:
        return ToxicityModel(np.zeros(0, int), -10.0, np.zeros(0), np.zeros((0, FACTORS)))
    hashed = term_rates(labelled, Terms())
    seen, times = np.unique(hashed.terms, return_counts=True)
    slots, noise = seen[times >= LEAST_TEXTS], np.random.default_rng(0)
    texts = hashed.among(slots)
    trust = telling(texts, y, len(slots))
    texts = Texts(texts.terms, texts.rates * trust[texts.terms], texts.starts)
    values = [np.zeros(1), np.zeros(len(slots)), noise.normal(0, 0.05, (len(slots), FACTORS))]
    means, scales = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(rounds):
        order = noise.permutation(len(y))
        for rows in np.array_split(order, -(-len(y) // TOGETHER)):
            some, step = texts.pick(rows), step + 1
            bias, weights, factors = values
            error = (sigmoid(margins(some, bias[0], weights, factors)) - y[rows]) / len(rows)
            own, sizes = factors[some.terms], np.diff(some.starts)
            pull = some.rates * np.repeat(error, sizes)
            others = np.repeat(some.sums(some.rates[:, None] * own), sizes, axis=0) - some.rates[:, None] * own
            slopes = [
                error.sum(keepdims=True),
                np.bincount(some.terms, pull, len(slots)) + decay * weights,
                np.stack([np.bincount(some.terms, pull * others[:, f], len(slots)) for f in range(FACTORS)], axis=1) + decay * factors,
            ]
            for k, slope in enumerate(slopes):  # Adam on the logistic loss
                means[k] = 0.9 * means[k] + 0.1 * slope
                scales[k] = 0.99 * scales[k] + 0.01 * slope**2
                values[k] = values[k] - 0.01 * (means[k] / (1 - 0.9**step)) / (np.sqrt(scales[k] / (1 - 0.99**step)) + 1e-8)
    weights, factors = values[1] * trust, values[2] * trust[:, None]
    return ToxicityModel(slots, float(values[0][0]), weights.astype(np.float32), factors.astype(np.float32))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns of keep, and score: the probability that the text is toxic.

    The whole text counts.  NULL, empty and wordless texts score 0.
    """
    columns = [c for c in documents.columns if c in keep]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(*columns).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        terms = Terms(model.slots)
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            few = [texts[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER)]  # bounds the memory for terms
            parts = [margins(term_rates(some, terms), model.bias, model.weights, model.factors) for some in few]
            scores = sigmoid(np.concatenate([*parts, np.zeros(0)]))
            scores[[not (t and WORD.search(t)) for t in texts]] = 0
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(scores)], [*columns, "score"])

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels."""
    documents = table(spark, folder, "documents").withColumn("held_out", held_out())
    labels = table(spark, folder, "labels").where(~held_out())
    model = fit_toxicity(documents, labels)
    return score_toxicity(documents, model, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def held_out():
    """Rows kept out of training to measure the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
