"""Benchmark passages inside training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words: the words under it are hashed
and the others ignored, so a changed word between them does not hide a match.
Hashes of the benchmark and of the documents are joined, and around every hit
the words are compared one by one.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import stored, table

#: Word offsets of the seeds.  Any WINDOW words with up to WINDOW - MATCHING
#: of them changed still agree under one of the masks somewhere.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 2, 5, 8, 9))
WINDOW, MATCHING = 13, 11
#: The masks of an item, by the number of words from which they apply.  They find
#: it with as many words changed as allowed() lets differ.
MASKS_FROM = {1: ((0,),), 2: ((0, 1),), 3: ((0, 1, 2),), 4: ((0, 1, 2, 3),), 5: ((0, 1, 3, 4),), 10: MASKS}
#: Items up to this number of words lie under one mask as a whole.
WHOLE = 4
#: Benchmark seeds up to this number (about 50 MB) are broadcast.
BROADCAST_SEEDS = 2_000_000
#: Hits up to this number (about 200 MB) are broadcast, so that no text is shuffled.
BROADCAST_HITS = 2_000_000
#: Chance matches of an item per document from which it says nothing about a leak.
BY_CHANCE = 1e-4


def words(text: str = "text") -> Column:
    """Lower-case runs of letters, digits and underscores."""
    return F.expr(rf"regexp_extract_all(lower({text}), '(?U)\\w+', 0)")


def allowed(span: str) -> Column:
    """How many of span words may differ: the share that WINDOW words may."""
    return F.expr(f"{span} * {WINDOW - MATCHING} div {WINDOW}")


def masks_from(size: str) -> Column:
    """The key in MASKS_FROM for an item of this many words."""
    return F.expr(f"array_max(filter(array({', '.join(map(str, MASKS_FROM))}), n -> n <= {size}))")


def seeds(texts: DataFrame, position: str, lengths: list[int], of_items: bool = False) -> DataFrame:
    """A row per seed of each text: the other columns, hash and position.

    lengths are the keys of MASKS_FROM to use; items, which have their key in
    the column masks, get only the seeds of that one.
    """
    every = []
    for length in lengths:
        for number, mask in enumerate(MASKS_FROM[length]):
            found = f"""transform(sequence(0, size(words) - {mask[-1] + 1}), i -> struct(
                  xxhash64({length + number}, {", ".join(f"words[i + {offset}]" for offset in mask)}) AS hash,
                  CAST(i AS int) AS {position}))"""
            used = f"size(words) > {mask[-1]}" + (f" AND masks = {length}" if of_items else "")
            every.append(f"IF({used}, {found}, array())")
    rest = [c for c in texts.columns if c not in ("words", "masks")]
    return texts.selectExpr(*rest, f"inline(concat({', '.join(every)}))")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    documents has doc_id and text, benchmark item_id and text.  A passage is
    WINDOW consecutive words of the item, or all words of a shorter one, that
    stand in the document at the same distances, except for as many as
    allowed() lets differ: two of thirteen, one of seven to twelve, none of
    fewer.  NULL and empty texts and rows without an id match nothing; repeated rows
    count once.

    Columns: doc_id, item_id, first_word (where the item begins in the
    document; negative if its beginning is missing), item_words, shared_words.
    """
    documents = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", words().alias("words"))
    items = stored(
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
        .select("item_id", words().alias("words"))
        .where("size(words) > 0")
        .distinct(),
        "benchmark",
    )
    # Documents get only the seeds that items of these lengths need.
    sized = items.withColumns({"masks": masks_from("size(words)"), "whole": F.expr(f"size(words) <= {WHOLE}")})
    lengths = sorted(r.masks for r in sized.select("masks").distinct().collect()) or [max(MASKS_FROM)]
    known = seeds(sized, "item_at", lengths, of_items=True).distinct()
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    hits = seeds(documents, "doc_at", lengths).join(known, "hash").withColumn("first_word", F.expr("doc_at - item_at"))
    # Where the seed is the whole item all hits are alike, and the first one will do.
    place = F.expr("IF(whole, hash, first_word)").alias("place")
    hits = stored(hits.groupBy("doc_id", "item_id", place).agg(F.min("first_word").alias("first_word")).drop("place"), "seed-hits")
    if hits.count() <= BROADCAST_HITS:
        hits = F.broadcast(hits)
    near = documents.join(hits, "doc_id").join(items.withColumnRenamed("words", "item"), "item_id")
    return (
        near.withColumn(
            "same", F.expr("transform(item, (w, i) -> CAST(coalesce(get(words, first_word + i) = w, false) AS int))")
        )
        .withColumn("span", F.expr(f"least(size(item), {WINDOW})"))
        .withColumn("needed", F.col("span") - allowed("span"))
        .where(
            """exists(sequence(0, size(same) - span), i ->
                  aggregate(slice(same, i + 1, span), 0, (n, s) -> n + s) >= needed)"""
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "CAST(first_word AS long) AS first_word",
            "CAST(size(item) AS long) AS item_words",
            "CAST(aggregate(same, 0, (n, s) -> n + s) AS long) AS shared_words",
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("first_word", "item_words", "shared_words"), F.struct("shared_words", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def telling_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark rows whose text hardly stands in a document by chance.

    If words followed each other at random, as often as documents use them, an item
    of few common words would turn up in many texts that never saw the benchmark.
    Items of WINDOW words or more are always telling; the words of the documents are
    counted only if there are shorter ones.
    """
    short = benchmark.select("item_id", words().alias("words")).where(f"size(words) BETWEEN 1 AND {WINDOW - 1}")
    short = short.select("item_id", F.explode("words").alias("word"))
    if short.isEmpty():
        return benchmark
    asked = short.select("word").distinct()
    every = documents.select(F.explode(words()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    every = stored(every, "word-counts")
    total, texts = every.agg(F.sum("times")).first()[0] or 1, documents.count() or 1
    rare = F.log(F.coalesce("times", F.lit(1)) / total)
    common = (
        short.join(asked.join(every, "word", "left"), "word").groupBy("item_id").agg(F.sum(rare).alias("chance"))
        .where(F.exp("chance") * total / texts > BY_CHANCE)
    )
    return benchmark.join(common, "item_id", "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
