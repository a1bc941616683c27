"""Reports over the gold and silver tables.

Every report is one aggregation (partial aggregation before the shuffle, so
a hot key costs the same as a cold one), sometimes followed by a window
over the already-aggregated rows.  Top-k reports use ``orderBy().limit()``,
which Spark plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.values import added_date, is_blank, leading_minutes, list_items

# Number of rows kept by the top-k reports.
TOP_K = 25


def numeric(c: Column | str) -> Column:
    """The value when it is a number (not NULL, not NaN), else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def titles_per_year(gold: DataFrame) -> DataFrame:
    """Gold movies per release year, the NULL year as its own first row."""
    return (
        gold.groupBy("releaseYear").agg(F.count(F.lit(1)).alias("totalTitles"))
        .orderBy(F.col("releaseYear").asc_nulls_first())
    )


def top_directors(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k directors with the most gold movies; ties by name."""
    return (
        gold.where(~is_blank("director"))
        .groupBy("director").agg(F.count(F.lit(1)).alias("totalMovies"))
        .orderBy(F.col("totalMovies").desc(), F.col("director").asc())
        .limit(k)
    )


def top_certifications(gold: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most common age certificates among gold movies; ties by value."""
    return (
        gold.where(~is_blank("ageCertification"))
        .groupBy("ageCertification").agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("ageCertification").asc())
        .limit(k)
    )


def titles_per_year_growth(gold: DataFrame) -> DataFrame:
    """Titles per known release year with the change against the previous
    year present and a running total.  The window runs over one row per
    year, a set bounded by the calendar."""
    per_year = gold.where(F.col("releaseYear").isNotNull()).groupBy("releaseYear").agg(
        F.count(F.lit(1)).alias("totalTitles"))
    w = Window.orderBy("releaseYear")
    return per_year.select(
        "releaseYear", "totalTitles",
        F.lag("releaseYear").over(w).alias("prevYear"),
        (F.col("totalTitles") - F.lag("totalTitles").over(w)).alias("delta"),
        F.sum("totalTitles").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("runningTotal"),
    )


def director_filmography(gold: DataFrame) -> DataFrame:
    """Per director: movies, rated movies, mean rating, total votes, active years."""
    rating = numeric("imdbRating")
    return gold.where(~is_blank("director")).groupBy("director").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(rating).alias("ratedMovies"),
        F.avg(rating).alias("meanRating"),
        F.sum(F.col("imdbVotes").cast("bigint")).alias("totalVotes"),
        F.min("releaseYear").alias("firstYear"),
        F.max("releaseYear").alias("lastYear"),
    )


def certification_mix_per_year(gold: DataFrame) -> DataFrame:
    """Movies per (release year, certificate) and their share of the year."""
    counts = gold.where(~is_blank("ageCertification")).groupBy("releaseYear", "ageCertification").agg(
        F.count(F.lit(1)).alias("movies"))
    year_total = F.sum("movies").over(Window.partitionBy("releaseYear"))
    return counts.withColumn("shareOfYear", F.col("movies") / year_total)


def runtime_distribution(gold: DataFrame) -> DataFrame:
    """Gold movies per ten-minute runtime bucket; NULL runtimes as one row."""
    bucket = (F.floor(F.col("runtimeMinutes") / 10) * 10).cast("int")
    return gold.groupBy(bucket.alias("bucketStart")).agg(F.count(F.lit(1)).alias("movies"))


def decade_rating_summary(gold: DataFrame) -> DataFrame:
    """Ratings and runtimes per release decade; NULL years as one row."""
    rating = numeric("imdbRating")
    decade = (F.floor(F.col("releaseYear") / 10) * 10).cast("int")
    return gold.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("meanRating"),
        F.max(rating).alias("maxRating"),
        F.avg("runtimeMinutes").alias("meanRuntime"),
    )


def best_rated_per_year(gold: DataFrame, k: int = 3) -> DataFrame:
    """The k best-rated movies of each release year.

    ``row_number() <= k`` becomes a ``WindowGroupLimit`` before the shuffle,
    so a year with a third of all movies still sends only k rows per task.
    """
    rated = gold.where(F.col("releaseYear").isNotNull() & numeric("imdbRating").isNotNull())
    w = Window.partitionBy("releaseYear").orderBy(
        F.col("imdbRating").desc(), F.col("imdbVotes").desc_nulls_last(), F.col("title").asc())
    ranked = rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("releaseYear", "rank", "title", "showId", "imdbRating", "imdbVotes")


def top_rated_directors(gold: DataFrame, min_movies: int = 3, k: int = TOP_K) -> DataFrame:
    """Directors with at least ``min_movies`` rated movies, by mean rating."""
    rating = numeric("imdbRating")
    per = gold.where(~is_blank("director") & rating.isNotNull()).groupBy("director").agg(
        F.count(F.lit(1)).alias("ratedMovies"), F.avg(rating).alias("meanRating"))
    order = [F.col("meanRating").desc(), F.col("ratedMovies").desc(), F.col("director").asc()]
    top = per.where(F.col("ratedMovies") >= min_movies).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "director", "ratedMovies", "meanRating")


def cast_member_counts(gold: DataFrame) -> DataFrame:
    """Gold movies per cast member, with the director they share most movies with.

    Two aggregations on the exploded (member, director) pairs; the most
    frequent director is a ``min`` over (-count, name), so no window and no
    pairing of rows inside a group.
    """
    pairs = gold.select(F.explode(list_items("cast")).alias("member"), "director")
    movies = pairs.groupBy("member").agg(F.count(F.lit(1)).alias("movies"))
    shared = (
        pairs.where(~is_blank("director"))
        .groupBy("member", "director").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("member").agg(F.min(F.struct((-F.col("n")).alias("negN"), F.col("director"))).alias("top"))
    )
    return movies.join(shared, "member", "left").select(
        "member", "movies",
        F.col("top.director").alias("topDirector"),
        F.coalesce(-F.col("top.negN"), F.lit(0)).cast("bigint").alias("withTopDirector"),
    )


def titles_added_per_month(silver_catalog: DataFrame) -> DataFrame:
    """Catalog titles added per calendar month and type."""
    added = added_date("dateAdded")
    return (
        silver_catalog.where(added.isNotNull())
        .groupBy(F.trunc(added, "month").alias("month"), "type")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def country_title_counts(silver_catalog: DataFrame) -> DataFrame:
    """Catalog titles per (country, type); a country named twice counts once."""
    exploded = silver_catalog.select(F.explode(list_items("country")).alias("country"), "type")
    return exploded.groupBy("country", "type").agg(F.count(F.lit(1)).alias("titles"))


def genre_title_counts(silver_catalog: DataFrame) -> DataFrame:
    """Catalog titles per genre, how many are movies, and their mean score."""
    exploded = silver_catalog.select(F.explode(list_items("listedIn")).alias("genre"), "type", "imdbScore")
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("type") == "Movie", 1)).alias("movies"),
        F.avg(numeric("imdbScore")).alias("meanScore"),
    )


def codirector_pairs(silver_catalog: DataFrame) -> DataFrame:
    """How often two directors are credited together.

    Pairs come from each row's own (short) director list, never from
    pairing rows with each other.
    """
    names = silver_catalog.select(F.array_sort(list_items("director")).alias("names"), "type")
    pairs = names.where(F.size("names") >= 2).select(
        F.explode(F.expr(
            "flatten(transform(names, (a, i) -> transform(slice(names, i + 2, size(names)), "
            "b -> named_struct('a', a, 'b', b))))")).alias("p"),
        "type",
    )
    return pairs.groupBy(F.col("p.a").alias("directorA"), F.col("p.b").alias("directorB")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("type") == "Movie", 1)).alias("movies"),
    )


def type_value_profile(silver_catalog: DataFrame) -> DataFrame:
    """Distinct catalog type values and whether the movie filter keeps them."""
    t = F.col("type")
    return silver_catalog.groupBy("type").agg(F.count(F.lit(1)).alias("records")).select(
        "type", "records",
        F.coalesce(t == "Movie", F.lit(False)).alias("reachesGold"),
        F.coalesce((F.lower(t) == "movie") & (t != "Movie"), F.lit(False)).alias("looksLikeMovie"),
    )


def rating_trend_by_file_year(silver_ratings: DataFrame) -> DataFrame:
    """Ratings volume and mean score per yearly file set."""
    rating = numeric("imdbRating")
    return silver_ratings.groupBy("fileYear").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("title", "releaseYear").alias("titles"),
        F.count(rating).alias("ratedRows"),
        F.avg(rating).alias("meanRating"),
        F.sum(F.col("imdbVotes").cast("bigint")).alias("totalVotes"),
    )


def late_listing_rows(silver_ratings: DataFrame) -> DataFrame:
    """Rows and titles per (file year, years between release and listing)."""
    return (
        silver_ratings.where(F.col("fileYear").isNotNull())
        .groupBy("fileYear", (F.col("fileYear") - F.col("releaseYear")).alias("lagYears"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("title", "releaseYear").alias("titles"))
    )


def busiest_rating_keys(silver_ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k (title, releaseYear) keys with the most ratings rows.

    The share uses the total row count as a scalar subquery, so no join of
    every key against the total is planned.
    """
    total = silver_ratings.select(F.count(F.lit(1))).scalar()
    per_key = silver_ratings.groupBy("title", "releaseYear").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_sourceFile").alias("files"))
    order = [F.col("rows").desc(), F.col("title").asc(), F.col("releaseYear").asc()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "title", "releaseYear", "rows", "files",
        (F.col("rows") / total).alias("shareOfRows"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, each at most once."""
    return df.limit(n)


def ratings_match_rate(enriched_gold: DataFrame) -> DataFrame:
    """Per release year: gold movies and how many joined a ratings row."""
    return enriched_gold.groupBy("releaseYear").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(F.when(F.col("_matched"), 1)).alias("matched"),
    ).withColumn("share", F.col("matched") / F.col("movies"))


def movies_without_ratings(enriched_gold: DataFrame, silver_ratings: DataFrame) -> DataFrame:
    """Gold movies that joined no ratings row, flagging titles the ratings
    know under another year."""
    titles = silver_ratings.select("title").distinct().withColumn("ratingsTitleExists", F.lit(True))
    unmatched = enriched_gold.where(~F.col("_matched")).select("title", "releaseYear", "showId", "primaryDirector")
    return unmatched.join(titles, "title", "left").select(
        "title", "releaseYear", "showId", "primaryDirector",
        F.coalesce(F.col("ratingsTitleExists"), F.lit(False)).alias("ratingsTitleExists"),
    )


def certificate_conflicts(enriched_gold: DataFrame) -> DataFrame:
    """Matched movies whose catalog and ratings certificates disagree
    (ignoring case)."""
    cat, rat = F.col("rating"), F.col("_best_ageCertification")
    return enriched_gold.where(
        F.col("_matched") & ~is_blank(cat) & ~is_blank(rat) & (F.upper(cat) != F.upper(rat))
    ).select("title", "releaseYear", "showId",
             cat.alias("catalogCertificate"), rat.alias("ratingsCertificate"))


def runtime_conflicts(enriched_gold: DataFrame, tolerance: int = 10) -> DataFrame:
    """Matched movies whose catalog duration and ratings runtime differ by
    more than ``tolerance`` minutes."""
    cat = leading_minutes("duration")
    rat = F.col("_best_runtimeMinutes")
    return enriched_gold.where(
        F.col("_matched") & cat.isNotNull() & rat.isNotNull() & (F.abs(rat - cat) > tolerance)
    ).select("title", "releaseYear", "showId",
             cat.alias("catalogMinutes"), rat.alias("ratingsMinutes"), (rat - cat).alias("difference"))


#: Votes that pull a movie's rating towards the mean of all movies.
MEAN_VOTES = 1000
MOVIES_PER_GENRE = 100
GENRE_CHARTS = rf"""
WITH charted AS (
  SELECT title, releaseYear, showId, listedIn, imdbRating, imdbVotes
  FROM {{movies}}
  WHERE imdbRating IS NOT NULL AND NOT isnan(imdbRating) AND imdbVotes > 0
), weighted AS (
  SELECT *, (imdbVotes * imdbRating + {MEAN_VOTES} * (SELECT avg(imdbRating) FROM charted))
            / (imdbVotes + {MEAN_VOTES}) AS weightedRating
  FROM charted
), listed AS (
  SELECT *, explode(array_distinct(transform(split(listedIn, ','), g -> regexp_replace(g, r'^\s+|\s+$', '')))) AS genre
  FROM weighted
)
SELECT * FROM (SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY weightedRating DESC, imdbVotes DESC, title, releaseYear) AS rank,
       title, releaseYear, showId, imdbRating, imdbVotes, weightedRating
FROM listed
WHERE genre <> '') WHERE rank <= {MOVIES_PER_GENRE}
"""


def genre_charts(spark: SparkSession, gold_table: str, view: str = "movies") -> DataFrame:
    """Each genre's best movies by vote-weighted rating, in SQL over the stored
    gold table, which the session's SQL users then see as ``view``."""
    spark.table(gold_table).createOrReplaceTempView(view)
    return spark.sql(GENRE_CHARTS.format(movies=view))


def best_rows_per_file(silver_ratings: DataFrame, best: DataFrame) -> DataFrame:
    """Per ratings file: rows delivered, (title, releaseYear) keys it covers,
    and keys for which it supplies the best ratings row, to see which
    deliveries drive the enrichment and which only carry stale or duplicate
    scores."""
    delivered = silver_ratings.groupBy("_sourceFile").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("title", "releaseYear").alias("keys"))
    supplied = best.groupBy("_sourceFile").agg(F.count(F.lit(1)).alias("bestRows"))
    return delivered.join(supplied, "_sourceFile", "left").select(
        F.col("_sourceFile").alias("sourceFile"), "rows", "keys",
        F.coalesce("bestRows", F.lit(0)).alias("bestRows"),
        (F.coalesce("bestRows", F.lit(0)) / F.col("keys")).alias("bestShare"))
