"""Phrase search over the titles and descriptions of the catalog.

The index is two stored tables: every place of every word, sorted by word so that
a search reads only the files of its own words, and every record with its length.
Records are ranked by BM25, with the phrase as the term: its frequency in the
record, against how many records have it and how long they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.tables import Warehouse, write_table
from marquee.runtime import checkpoint_frame

#: A word is a longest run of letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"
#: BM25: how soon repeats stop counting, and how much a record's length does.
REPEATS, LENGTH = 1.2, 0.75


def words(text: str) -> Column:
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(found, lambda word: F.lower(word))


def store_index(spark: SparkSession, records: DataFrame, wh: Warehouse) -> tuple[str, str]:
    """Index records (showId, title, releaseYear, description), unique on showId;
    returns the names of the tables of words and of records."""
    split = records.select("showId", "title", "releaseYear", words("title").alias("_title"), words("description").alias("_text"))
    lengths = split.select("showId", "title", "releaseYear", (F.size("_title") + F.size("_text")).alias("length"))
    # A gap between the two fields keeps phrases from running over it.
    both = F.concat("_title", F.array(F.lit("")), "_text")
    places = split.select("showId", F.posexplode(both).alias("place", "word")).where("word <> ''")
    # By showId too, so that frequent words spread over several files.
    places = places.repartitionByRange("word", "showId").sortWithinPartitions("word", "showId")
    names = []
    for table, rows in (("title_words", places), ("searched_titles", lengths)):
        write_table(spark, rows, wh.name("silver", table), wh.path("silver", table))
        names.append(wh.name("silver", table))
    return names[0], names[1]


def search(spark: SparkSession, word_table: str, record_table: str, phrases: list[str], top: int = 10) -> DataFrame:
    """The best records of each phrase, from the stored index alone.

    Case and whatever stands between words do not matter.  Phrases without a word
    find nothing.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.size(words("phrase")).alias("size"), F.posexplode(words("phrase")).alias("offset", "word"))
    wanted = sorted({r.word for r in asked.select("word").collect()})
    # A phrase stands where all its words, moved back by their place in it, begin together.
    found = (
        spark.table(word_table).where(F.col("word").isin(wanted))
        .join(F.broadcast(asked), "word")
        .groupBy("phrase", "size", "showId", (F.col("place") - F.col("offset")).alias("start")).count()
        .where("count = size")
        .groupBy("phrase", "showId").agg(F.count(F.lit(1)).alias("times"))
    )
    found = checkpoint_frame(found)
    records = spark.table(record_table)
    number, mean_length = records.agg(F.count(F.lit(1)), F.avg("length")).first()
    rarity = [(phrase, math.log(1 + (number - n + 0.5) / (n + 0.5))) for phrase, n in found.groupBy("phrase").count().collect()]
    weights = spark.createDataFrame(rarity, "phrase string, rarity double")
    times, length = F.col("times"), F.col("length") / F.lit(mean_length)
    score = F.col("rarity") * (REPEATS + 1) * times / (times + REPEATS * (1 - LENGTH + LENGTH * length))
    best_first = Window.partitionBy("phrase").orderBy(F.col("score").desc(), "showId")
    return (
        found.join(F.broadcast(weights), "phrase").join(records, "showId").withColumn("score", score)
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        .select("phrase", "rank", "showId", "title", "releaseYear", "score")
    )
