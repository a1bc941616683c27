"""From raw documents to a training mix, in five stages.

Bad texts and texts in no known language go, one document of each group of
near-duplicates stays, documents with benchmark passages go, and the rest is
mixed to the sources' target weights.  Each stage is stored as Parquet and read
back before the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language, mixing, near_duplicates, quality
from marquee.llm.store import stored, table


def whole(docs: DataFrame, *beside: str | Column) -> DataFrame:
    """The documents as one column each, so that columns the operators add never
    meet columns of the same names, beside what the operators need."""
    return docs.select(F.struct(*docs.columns).alias("_document"), *beside)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learnt from the labels, rates good.
    NULL and empty texts go."""
    model = quality.fit_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    scored = quality.score_quality(whole(docs, "text"), model, ["_document"])
    return scored.where(F.col("score") >= quality.GOOD_SCORE).select("_document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages of the labelled ones.
    Texts without letters go.  Without any labelled text no language is unknown,
    and all other documents stay."""
    model = language.fit_language(docs, reject_unknown=True)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(whole(docs, "text"), model, ["_document"])
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("_document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate class: that with the smallest doc_id.
    Rows are told apart by a key of their own, since a doc_id may be missing or
    repeated."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    classes = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = classes.where("n_links > 0").select(F.col("doc_id").alias("_row"), "class_id")
    members = stored(members.join(rows.select("_row", "doc_id"), "_row"), "class-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = members.groupBy("class_id").agg(first).select("first._row")
    dropped = members.join(kept, "_row", "left_anti").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark.  Texts decide, not ids, which may
    be missing.  Items of few common words, found in many texts by chance, drop none."""
    items = decontamination.telling_items(docs, table(spark, folder, "benchmark"))
    found = decontamination.contaminated(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items)
    leaked = found.select(F.col("doc_id").alias("_text")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_text"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it, numbered by copy.  The number is
    called copy, with underscores added where a column of that name exists."""
    order, number = F.xxhash64("doc_id", "text").alias("doc_id"), "copy"
    while number in docs.columns:
        number += "_"
    mixed = mixing.mix(whole(docs, order, "source", mixing.word_count().alias("_words")), F.col("_words"))
    copies = F.explode(F.expr("sequence(1, copies)")).alias(number)
    return mixed.where("copies > 0").select("_document.*", copies)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents table in folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
