"""Gold layer: every catalog movie once per (title, releaseYear), enriched
with its best ratings row.

Shuffle budget: the best-ratings window and the movie window are both
partitioned on (title, releaseYear), so the left join reuses both hash
partitionings; no third exchange is planned.  The ratings side grows with
the data, so no broadcast is forced; AQE may still pick one at run time
when a side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import leading_minutes_sql, quoted
from marquee.operators.schema import ensure_columns
from marquee.operators.survivorship import greatest_first, keep_first, remaining_columns_order
from marquee.plans.silver import ENTITY_KEY

GOLD_COLUMNS = [
    "showId", "type", "title", "cast", "country", "dateAdded", "releaseYear", "rating",
    "duration", "listedIn", "description", "primaryDirector", "director",
    "ageCertification", "runtimeMinutes", "imdbRating", "imdbVotes",
]
# Columns the conformed table derives; catalog columns of these names are replaced.
RESOLVED = ["director", "ageCertification", "runtimeMinutes", "imdbRating", "imdbVotes"]
# Prefix of best-ratings columns carried next to a movie after the join.
BEST = "_best_"


def best_rating_order(ratings: DataFrame) -> list:
    """Highest rating (NaN above every number), most votes, then every other
    column in name order, greatest first; NULLs last throughout.  Rows still
    tied are identical in every column gold uses; the file name settles them
    so reruns pick the same file."""
    lead = [greatest_first("imdbRating"), greatest_first("imdbVotes")]
    rest = remaining_columns_order(ratings, exclude={*ENTITY_KEY, "imdbRating", "imdbVotes"})
    lineage = [greatest_first("_sourceFile")] if "_sourceFile" in ratings.columns else []
    return lead + rest + lineage


def best_ratings(silver_ratings: DataFrame) -> DataFrame:
    """The best silver ratings row of each (title, releaseYear)."""
    df = ensure_columns(silver_ratings, required=ENTITY_KEY)
    return keep_first(df, ENTITY_KEY, best_rating_order(df))


def catalog_movies(silver_catalog: DataFrame) -> DataFrame:
    """Catalog rows of type exactly ``Movie``, one per (title, releaseYear):
    highest imdbScore (NaN highest), then longest duration, then greatest
    showId; NULLs last."""
    df = silver_catalog
    if "type" in df.columns:
        df = df.where(F.col("type") == "Movie")
    if "imdbScore" not in df.columns and "imdbRating" in df.columns:
        df = df.withColumnRenamed("imdbRating", "imdbScore")
    order = []
    if "imdbScore" in df.columns:
        order.append(greatest_first("imdbScore"))
    if "duration" in df.columns:
        order.append(f"{leading_minutes_sql('duration')} DESC NULLS LAST")
    if "showId" in df.columns:
        order.append(greatest_first("showId"))
    return keep_first(df, ENTITY_KEY, order)


def enrich(movies: DataFrame, best: DataFrame) -> DataFrame:
    """Left join of movies to their best ratings row on exact title and equal,
    non-NULL releaseYear.  Best-row columns arrive prefixed with ``_best_``,
    plus ``_matched``.  Ratings-only titles drop out; movies never multiply
    because both sides are unique on the key."""
    right = best.selectExpr(
        *[quoted(k) for k in ENTITY_KEY],
        *[f"{quoted(c)} AS {quoted(BEST + c)}" for c in best.columns if c not in ENTITY_KEY],
        "true AS _matched",
    )
    joined = movies.join(right, on=ENTITY_KEY, how="left")
    return joined.selectExpr(*[quoted(c) for c in joined.columns if c != "_matched"],
                             "coalesce(_matched, false) AS _matched")


def _resolved(enriched: DataFrame, ratings_cols: set[str], fallback: str) -> dict[str, str]:
    """SQL for the five derived gold columns."""
    def b(c):
        return quoted(BEST + c)

    def cat(c):
        return quoted(c) if c in enriched.columns else "NULL"

    minutes = leading_minutes_sql(quoted("duration")) if "duration" in enriched.columns else "NULL"
    out = {}
    if fallback == "row":
        out["director"] = f"coalesce({b('directorName')}, {b('primaryDirector')}, {cat('primaryDirector')})"
        out["ageCertification"] = f"coalesce({cat('rating')}, {b('ageCertification')})"
        out["runtimeMinutes"] = f"coalesce({b('runtimeMinutes')}, {minutes})"
    else:
        if {"directorPersonId", "directorName"} <= ratings_cols:
            out["director"] = b("directorName")
        else:
            out["director"] = f"coalesce({b('primaryDirector')}, {cat('primaryDirector')})"
        out["ageCertification"] = cat("rating") if "rating" in enriched.columns else b("ageCertification")
        if "runtimeMinutes" in ratings_cols:
            out["runtimeMinutes"] = b("runtimeMinutes")
        else:
            out["runtimeMinutes"] = minutes
    out["imdbRating"] = f"coalesce({b('imdbRating')}, {cat('imdbScore')})"
    out["imdbVotes"] = f"coalesce({b('imdbVotes')}, {cat('imdbVotes')})"
    types = {"director": "STRING", "ageCertification": "STRING", "runtimeMinutes": "INT",
             "imdbRating": "DOUBLE", "imdbVotes": "INT"}
    return {k: f"CAST({v} AS {types[k]})" for k, v in out.items()}


def conform_movies(silver_catalog: DataFrame, silver_ratings: DataFrame,
                   fallback: str = "column", keep_best: bool = False) -> DataFrame:
    """The conformed movies table.

    ``fallback="column"``: director, certificate and runtime come from the
    source whose *column* exists (ratings director name, catalog rating,
    ratings runtime), so an unmatched movie keeps NULLs there.
    ``fallback="row"``: each of them falls back per row (ratings director
    name, then ratings primary director, then catalog primary director;
    catalog rating, then ratings certificate; ratings runtime, then the
    catalog duration's minutes).
    Rating and votes always fall back per row to the catalog's own values.
    ``keep_best`` keeps the ``_best_*`` and ``_matched`` helper columns.
    """
    ensure_columns(silver_catalog, required=["title", "releaseYear", "primaryDirector"])
    return enriched_movies(catalog_movies(silver_catalog), silver_ratings, fallback, keep_best)


def enriched_movies(movies: DataFrame, silver_ratings: DataFrame,
                    fallback: str = "column", keep_best: bool = False) -> DataFrame:
    """The gold row of every given catalog row, as :func:`conform_movies` builds
    it; other columns of ``movies`` follow, but for those with a leading ``_``."""
    ratings = ensure_columns(silver_ratings, optional={
        "directorName": "string", "primaryDirector": "string", "ageCertification": "string",
        "runtimeMinutes": "int", "imdbRating": "double", "imdbVotes": "int",
    }, required=ENTITY_KEY)
    ratings_cols = set(silver_ratings.columns)
    return gold_rows(enrich(movies, best_ratings(ratings)), ratings_cols, fallback, keep_best)


def gold_rows(enriched: DataFrame, ratings_cols: set[str], fallback: str = "column",
              keep_best: bool = False) -> DataFrame:
    """Gold columns from catalog rows that carry their best ratings row, as
    :func:`enrich` joins them; ``ratings_cols`` are the columns the ratings have."""
    resolved = _resolved(enriched, ratings_cols, fallback)
    base = {c: quoted(c) for c in enriched.columns
            if not c.startswith("_") and c not in RESOLVED and c != "imdbScore"}
    helpers = [c for c in enriched.columns if c.startswith(BEST) or c == "_matched"] if keep_best else []
    exprs = {**base, **resolved}
    lead = [c for c in GOLD_COLUMNS if c in exprs]
    ordered = lead + [c for c in exprs if c not in lead]
    return enriched.selectExpr(*[f"{exprs[c]} AS {quoted(c)}" for c in ordered], *[quoted(c) for c in helpers])
