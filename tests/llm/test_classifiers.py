"""Held-out accuracy of the learnt models, and their answers for odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language, quality, toxicity

# Made-up rows: no text, no words, no letters, repeats, and one long text.
ODD = [(1, None), (2, ""), (3, " \n"), (4, "12 %% 34"), (5, "word"), (5, "word"), (None, "The end of it"), (6, "the of and " * 60_000)]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", 0.5, None) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double, lang string")


def held_out_rates(spark, scored, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    found = [p for p, y in rows if y == 1]
    return sum(found) / len(found), sum(p for p, y in rows if y == 0) / (len(rows) - len(found))


def test_quality(spark, folder, odd):
    good_kept, bad_kept = held_out_rates(spark, quality.document_quality(spark, folder), folder, "quality")
    assert good_kept >= 0.98 and bad_kept <= 0.15
    model = quality.fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    got = quality.score_quality(odd.drop("score"), model, ["doc_id", "lang_pred"]).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in got if r.doc_id in (1, 2)} == {0}
    assert next(r.score for r in got if r.doc_id == 6) < quality.GOOD_SCORE
    assert quality.score_quality(odd.drop("score").limit(0), model, ["doc_id"]).collect() == []


def test_toxicity(spark, folder, odd):
    caught, wrong = held_out_rates(spark, toxicity.document_toxicity(spark, folder), folder, "toxic")
    assert caught >= 0.85 and wrong <= 0.01
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels, rounds=2)
    got = toxicity.score_toxicity(odd.drop("score"), model, ["doc_id"]).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in got if r.doc_id in (1, 2, 3)} == {0}
    none = toxicity.fit_toxicity(documents, labels.limit(0))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(odd.drop("score"), none, ["doc_id"]).collect())


def test_factorization_machine_equals_the_sum_over_all_pairs():
    noise = np.random.default_rng(3)
    w, v = noise.random(9), noise.random((9, 3))
    held = [[0, 3, 8], [], [5], [1, 2, 4, 7]]
    rates = [noise.random(len(terms)) for terms in held]
    texts = toxicity.Texts(np.array(sum(held, []), int), np.concatenate(rates), np.array([0, 3, 3, 4, 8]))
    want = [
        0.5 + sum(x * w[i] for i, x in zip(terms, r))
        + sum(v[i] @ v[j] * r[a] * r[b] for a, i in enumerate(terms) for b, j in enumerate(terms) if b < a)
        for terms, r in zip(held, rates)
    ]
    assert np.allclose(toxicity.margins(texts, 0.5, w, v), want)
    assert np.allclose(toxicity.margins(texts.pick(np.array([3, 1])), 0.5, w, v), [want[3], want[1]])


def test_toxic_pairs_of_harmless_words_are_learnt():
    def texts(count, seed):
        pick, rows, labels = random.Random(seed), [], []
        for _ in range(count):  # made up: only which two words stand together matters
            pair = pick.choice(["alpha", "beta"]), pick.choice(["gamma", "delta"])
            rows.append(" ".join(pick.sample([*pair, *(f"w{pick.randrange(300)}" for _ in range(20))], 22)))
            labels.append(float(pair in (("alpha", "gamma"), ("beta", "delta"))))
        return rows, np.array(labels)

    model = toxicity.learn(*texts(3000, 1))
    rows, labels = texts(1000, 2)
    found = toxicity.margins(toxicity.term_rates(rows, toxicity.Terms(model.slots)), model.bias, model.weights, model.factors) > 0
    assert (found == labels).mean() >= 0.95


def test_language(spark, folder, odd):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(documents.where("lang IS NOT NULL"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.99
    model = language.fit_language(spark.read.parquet(f"{folder}/documents.parquet"))
    got = language.identify_language(odd.drop("lang_pred", "score"), model, ["doc_id"]).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if r.doc_id in (1, 2, 3, 4)} == {language.UNDETERMINED}
    assert {r.lang_pred for r in got if r.doc_id in (None, 6)} == {"en"}
    none = language.fit_language(odd)
    assert {r.lang_pred for r in language.identify_language(odd.select("text"), none, []).collect()} == {language.UNDETERMINED}


def test_long_texts_are_read_in_overlapping_pieces(monkeypatch):
    text = "Über den Wolken muss die Freiheit " * 40
    whole = language.presence([text])
    monkeypatch.setattr(language, "CHARS", 100)
    assert (language.presence([text]) == whole).all()
