"""Jobs over a folder of feed tables.

Each function takes a Spark session and the folder holding the Parquet feed
tables (``catalog_titles``, ``rating_rows``, ``feed_files``,
``catalog_updates``) and returns a DataFrame; nothing is collected.  The
silver and gold layers are rebuilt inside each plan from the raw feeds, so
a job can run on its own.  The change and sink jobs store their tables in a
fresh folder under the session's ``spark.checkpoint.dir``; the building
blocks they use, and the CSV-to-tables runs, live in
:mod:`marquee.plans.changes` and :mod:`marquee.plans.runs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.tables import run_warehouse, write_table
from marquee.plans import (
    approx, audits, changes, cube, forecast, linking, matching, people, recall, reports, runs, search, similar, star_schema, timelines,
)
from marquee.plans.runs import ensure_databases
from marquee.plans.gold import best_ratings, catalog_movies, conform_movies
from marquee.plans.silver import clean_catalog, clean_ratings
from marquee.runtime import lasting_root
from marquee.sources import feeds


# ----------------------------------------------------------------- layers ---

def silver_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog: trimmed, typed, one record per (title, releaseYear, type)."""
    return clean_catalog(feeds.bronze_catalog(spark, data_dir))


def silver_catalog_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog keeping, per key, the record with a director and the
    latest added date."""
    return clean_catalog(feeds.bronze_catalog(spark, data_dir), prefer="recent")


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings of the 2010-2025 folders: typed, synonyms conformed,
    rows without title or year dropped."""
    return clean_ratings(feeds.bronze_ratings(spark, data_dir))


def gold_movies(spark: SparkSession, data_dir: str, fallback: str = "column", keep_best: bool = False) -> DataFrame:
    """Conformed movies: every catalog movie once, enriched with its best ratings row."""
    return conform_movies(silver_catalog(spark, data_dir), silver_ratings(spark, data_dir),
                          fallback=fallback, keep_best=keep_best)


def gold_row_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed movies with per-row fallbacks for director, certificate and runtime."""
    return gold_movies(spark, data_dir, fallback="row")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_movies(spark, data_dir, keep_best=True)


def _stored(spark: SparkSession, rows: DataFrame, layer: str, table: str) -> DataFrame:
    """The rows stored and registered as a table of this run, read back."""
    wh = run_warehouse(spark, table.replace("_", "-"))
    write_table(spark, rows, wh.name(layer, table), wh.path(layer, table))
    return spark.table(wh.name(layer, table))


def silver_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog as a stored and registered table."""
    return _stored(spark, silver_catalog(spark, data_dir), "silver", "catalog")


def silver_ratings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ratings as a stored and registered table."""
    return _stored(spark, silver_ratings(spark, data_dir), "silver", "ratings")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed movies as a stored and registered table."""
    return _stored(spark, gold_movies(spark, data_dir), "gold", "movies")


def _catalog_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold movies as far as the catalog alone decides them: keys, show and
    certificate.  Reports on these need no ratings."""
    return catalog_movies(silver_catalog(spark, data_dir)).withColumnRenamed("rating", "ageCertification")


# ---------------------------------------------------------------- reports ---

def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold movies per release year, the NULL year as its own first row."""
    return reports.titles_per_year(_catalog_side(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 directors with the most gold movies."""
    return reports.top_directors(gold_movies(spark, data_dir))


def top_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most common age certificates among gold movies."""
    return reports.top_certifications(_catalog_side(spark, data_dir))


def titles_per_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per known release year, the change against the previous year, and a running total."""
    return reports.titles_per_year_growth(_catalog_side(spark, data_dir))


def director_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director (row fallbacks): movies, rated movies, mean rating, total votes, first and last year."""
    return reports.director_filmography(gold_row_fallback(spark, data_dir))


def certification_mix_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per (release year, certificate) and their share of the year."""
    return reports.certification_mix_per_year(_catalog_side(spark, data_dir))


def runtime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per ten-minute runtime bucket (row fallbacks)."""
    return reports.runtime_distribution(gold_row_fallback(spark, data_dir))


def decade_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and runtimes per release decade (row fallbacks)."""
    return reports.decade_rating_summary(gold_row_fallback(spark, data_dir))


def best_rated_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated movies of each release year."""
    return reports.best_rated_per_year(gold_movies(spark, data_dir))


def top_rated_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors with at least three rated movies, by mean rating."""
    return reports.top_rated_directors(gold_row_fallback(spark, data_dir))


def cast_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per cast member and the director they share most movies with."""
    return reports.cast_member_counts(gold_row_fallback(spark, data_dir))


def titles_added_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles added per calendar month and type."""
    return reports.titles_added_per_month(silver_catalog(spark, data_dir))


def country_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles per production country and type."""
    return reports.country_title_counts(silver_catalog(spark, data_dir))


def genre_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles per genre, how many are movies, and their mean score."""
    return reports.genre_title_counts(silver_catalog(spark, data_dir))


def codirector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two directors are credited together on catalog titles."""
    return reports.codirector_pairs(silver_catalog(spark, data_dir))


def type_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog type values and whether the movie filter keeps them."""
    return reports.type_value_profile(silver_catalog(spark, data_dir))


def rating_trend_by_file_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings volume and mean score per yearly file set."""
    return reports.rating_trend_by_file_year(silver_ratings(spark, data_dir))


def late_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and titles per (file year, years since release)."""
    return reports.late_listing_rows(silver_ratings(spark, data_dir))


def busiest_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 (title, releaseYear) keys with the most ratings rows."""
    return reports.busiest_rating_keys(silver_ratings(spark, data_dir))


def best_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratings file: rows, keys, and keys for which it supplies the best row."""
    ratings = silver_ratings(spark, data_dir)
    return reports.best_rows_per_file(ratings, best_ratings(ratings))


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best movies of each genre, in SQL over the stored gold table."""
    wh = run_warehouse(spark, "charts")
    write_table(spark, gold_movies(spark, data_dir), wh.name("gold", "movies"), wh.path("gold", "movies"))
    return reports.genre_charts(spark, wh.name("gold", "movies"))


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the gold table."""
    return reports.preview(gold_movies(spark, data_dir), 10)


def ratings_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: gold movies and how many found a ratings row."""
    return reports.ratings_match_rate(_enriched(spark, data_dir))


def movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold movies without a ratings row, flagging titles the ratings know."""
    return reports.movies_without_ratings(_enriched(spark, data_dir), silver_ratings(spark, data_dir))


def certificate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched movies whose catalog and ratings certificates disagree."""
    return reports.certificate_conflicts(_enriched(spark, data_dir))


def runtime_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched movies whose catalog and ratings runtimes differ by over ten minutes."""
    return reports.runtime_conflicts(_enriched(spark, data_dir))


# ----------------------------------------------------------------- audits ---

def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows the cleaning drops or damages, with their reason, stored in
    a quarantine table beside the silver tables."""
    return _stored(spark, audits.catalog_rejects(feeds.bronze_catalog(spark, data_dir)), "silver", "catalog_rejects")


def ratings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows the cleaning drops or cannot parse, one row per reason,
    stored in a quarantine table beside the silver tables."""
    rejects = audits.ratings_rejects(feeds.bronze_ratings(spark, data_dir, keep_row_no=True))
    return _stored(spark, rejects, "silver", "ratings_rejects")


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and typed field: values present and values that fail to parse."""
    return audits.parse_failure_profile(
        feeds.bronze_catalog(spark, data_dir), feeds.bronze_ratings(spark, data_dir, last_year=None))


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keys held by several records and the survivor the dedupe keeps."""
    return audits.key_collision_audit(feeds.bronze_catalog(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once in the raw feeds, and whether copies agree."""
    return audits.duplicate_row_report(
        feeds.read_table(spark, data_dir, feeds.CATALOG),
        feeds.read_table(spark, data_dir, feeds.RATINGS),
        feeds.read_table(spark, data_dir, feeds.CATALOG_CHANGES),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratings year folder: each header layout and its file count."""
    return audits.header_drift_report(feeds.feed_files(spark, data_dir))


def header_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header name with its bronze and silver column."""
    return audits.header_name_mapping(feeds.feed_files(spark, data_dir))


def missing_year_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of 2005-2026 without a ratings folder."""
    return audits.missing_year_folders(spark, feeds.feed_files(spark, data_dir), 2005, 2026)


def ratings_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered ratings file: records, usable rows, titles, layout and lateness."""
    return audits.ratings_file_profile(
        feeds.feed_files(spark, data_dir), feeds.bronze_ratings(spark, data_dir, last_year=None))


def earliest_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (title, releaseYear): the credited director with the lowest person id."""
    return audits.earliest_director(silver_ratings(spark, data_dir))


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change batch: changes, repeats, new and changed shows, late changes."""
    return audits.change_batch_summary(
        feeds.catalog_changes(spark, data_dir), feeds.read_table(spark, data_dir, feeds.CATALOG))


# --------------------------------------------------------------- matching ---

def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title spellings that differ only in case, Unicode form or white space."""
    return matching.title_variant_groups(silver_catalog(spark, data_dir), silver_ratings(spark, data_dir))


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ratings rows that match no gold movie, flagging near matches."""
    return matching.unmatched_ratings(best_ratings(silver_ratings(spark, data_dir)), _catalog_side(spark, data_dir))


def title_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies within one edit and one year of ratings rows the join drops."""
    return matching.title_fuzzy_match(best_ratings(silver_ratings(spark, data_dir)), _catalog_side(spark, data_dir))


def linked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of similar ratings and catalog titles with their chance of being one film."""
    return linking.linked_titles(
        best_ratings(silver_ratings(spark, data_dir)), catalog_movies(silver_catalog(spark, data_dir)))


def gold_linked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold in which movies without ratings take those of their most probable
    match; stored as a table."""
    gold = linking.gold_with_linked_ratings(
        catalog_movies(silver_catalog(spark, data_dir)), best_ratings(silver_ratings(spark, data_dir)))
    return _stored(spark, gold, "gold", "movies_linked")


def director_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director person ids grouped by shared name spellings."""
    return matching.director_identity_clusters(silver_ratings(spark, data_dir))


def title_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A title's best score per ratings file year and at the previous file year."""
    return matching.title_rating_history(silver_ratings(spark, data_dir))


# The newest ratings year, which the vote forecast looks ahead to.
FORECAST_YEAR = 2025


def next_year_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's votes forecast for the newest ratings year, beside the true ones."""
    return forecast.forecast_votes(silver_ratings(spark, data_dir), FORECAST_YEAR)


# ---------------------------------------------------------------- changes ---

# Point in time of the catalog view: the state after the batch of 30 June 2025.
AS_OF_BATCH = 20250630


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.clean_changes(feeds.catalog_changes(spark, data_dir))


def catalog_upsert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the silver catalog, apply every change batch as upserts on
    (title, releaseYear) in one rewrite to a new version, re-register."""
    wh = run_warehouse(spark, "upsert")
    ensure_databases(spark, wh)
    name, root = wh.name("silver", "catalog"), wh.path("silver", "catalog")
    changes.rewrite_table(spark, silver_catalog(spark, data_dir).drop("_sourceFile"), name, root, 0)
    changes.upsert_new_batches(spark, name, root, _changes(spark, data_dir))
    return spark.table(name)


def catalog_as_of_batch(spark: SparkSession, data_dir: str, as_of: int = AS_OF_BATCH) -> DataFrame:
    """The silver catalog as it stood after batch ``as_of``."""
    base = silver_catalog(spark, data_dir).drop("_sourceFile")
    return changes.apply_changes(base, _changes(spark, data_dir), up_to_batch=as_of)


def _gold_before_after(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    wh = run_warehouse(spark, "gold-upsert")
    ensure_databases(spark, wh)
    name, root = wh.name("gold", "movies"), wh.path("gold", "movies")
    ratings = silver_ratings(spark, data_dir)
    base = silver_catalog(spark, data_dir).drop("_sourceFile")
    cleaned = _changes(spark, data_dir)
    old_path = changes.rewrite_table(spark, conform_movies(base, ratings), name, root, 0)
    old = spark.read.parquet(old_path)
    new = changes.refresh_gold_for_keys(old, changes.apply_changes(base, cleaned), ratings,
                                        changes.touched_keys(cleaned))
    changes.rewrite_table(spark, new, name, root, 1)
    return old, spark.table(name)


def gold_after_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after the catalog upserts: untouched keys keep their rows, only
    touched keys are conformed again; stored as a new gold version."""
    return _gold_before_after(spark, data_dir)[1]


def gold_after_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after all catalog changes and withdrawals, with the silver catalog
    it follows from; both are stored, without the withdrawn records."""
    wh = run_warehouse(spark, "withdrawals")
    raw = [feeds.read_table(spark, data_dir, t) for t in (feeds.CATALOG, feeds.CATALOG_CHANGES, feeds.WITHDRAWALS)]
    silver = clean_catalog(feeds.as_bronze(changes.listed_records(*raw)))
    write_table(spark, silver, wh.name("silver", "catalog"), wh.path("silver", "catalog"))
    gold = conform_movies(spark.table(wh.name("silver", "catalog")), silver_ratings(spark, data_dir))
    write_table(spark, gold, wh.name("gold", "movies"), wh.path("gold", "movies"))
    return spark.table(wh.name("gold", "movies"))


def recall_ratings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after taking back the ratings files delivered a year or more late; the
    stored bronze and silver ratings lose their rows too."""
    wh = run_warehouse(spark, "recall")
    bronze, catalog = feeds.bronze_ratings(spark, data_dir), silver_catalog(spark, data_dir)
    recall.store_layers(spark, wh, {("bronze", "ratings"): bronze})
    recall.store_layers(spark, wh, {("silver", "ratings"): clean_ratings(spark.table(wh.name("bronze", "ratings")))})
    gold = conform_movies(catalog, spark.table(wh.name("silver", "ratings")))
    recall.store_layers(spark, wh, {("gold", "movies"): gold})
    recall.recall_files(spark, wh, catalog, recall.files_delivered_late(feeds.feed_files(spark, data_dir)))
    return spark.table(wh.name("gold", "movies"))


def gold_movies_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each gold movie row with the change batches that began
    and ended it, stored as a table."""
    history = changes.gold_history(
        silver_catalog(spark, data_dir), _changes(spark, data_dir), silver_ratings(spark, data_dir))
    return _stored(spark, history, "gold", "movies_history")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten gold movies most similar to each one by cast, director and genres."""
    return similar.similar_movies(gold_refresh(spark, data_dir))


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold stored as a star schema for reporting tools; returns the credits."""
    wh = run_warehouse(spark, "star")
    tables = star_schema.star_schema(gold_movies(spark, data_dir), silver_catalog(spark, data_dir))
    for name, rows in tables.items():
        write_table(spark, rows, wh.name("gold", name), wh.path("gold", name))
    return spark.table(wh.name("gold", "movie_people"))


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema.star_schema(gold_movies(spark, data_dir), silver_catalog(spark, data_dir))["movie_people"]


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors and cast with the influence they have through shared movies."""
    return people.people_influence(_credits(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared movies between each person and the most credited one, and through whom."""
    return people.collaboration_distance(_credits(spark, data_dir))


def gold_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows added, removed or changed by the catalog upserts."""
    old, new = _gold_before_after(spark, data_dir)
    return changes.snapshot_diff(old, new)


def upsert_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the change batches one at a time into the batch log of this data
    folder and return the committed state.  A run after a stopped one, or after new
    batches have come, resumes behind the last commit.  A refreshed catalog, or other
    rows in a committed batch, begin a new log."""
    catalog = feeds.files_digest(feeds.read_table(spark, data_dir, feeds.CATALOG))
    cleaned = _changes(spark, data_dir)
    root = changes.open_log(spark, lasting_root(spark, "upsert-log", data_dir, catalog), cleaned)
    return changes.resumable_upsert(spark, root, silver_catalog(spark, data_dir).drop("_sourceFile"), cleaned)


# ----------------------------------------------------------------- search ---

#: What readers of the catalog look for most.
SEARCHED_PHRASES = ["night harbor", "last kingdom", "silver lantern", "harbor", "so does the night"]


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best catalog records of each searched phrase, from a stored index."""
    tables = search.store_index(spark, silver_catalog(spark, data_dir), run_warehouse(spark, "search"))
    return search.search(spark, *tables, SEARCHED_PHRASES)


# -------------------------------------------------------------- timelines ---

def _show_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [feeds.read_table(spark, data_dir, t) for t in (feeds.CATALOG_CHANGES, feeds.WITHDRAWALS)]


def rating_known_at_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog change with the newest rating of its title delivered by then."""
    return timelines.ratings_known_at_changes(
        feeds.catalog_changes(spark, data_dir), silver_ratings(spark, data_dir), feeds.feed_files(spark, data_dir))


def listed_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: the most movies listed at the same time, and from when to when."""
    return timelines.most_listed_at_once(
        feeds.read_table(spark, data_dir, feeds.CATALOG), *_show_events(spark, data_dir))


def change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of changes and withdrawals per show, at most 30 days between two."""
    return timelines.change_bursts(*_show_events(spark, data_dir))


# ------------------------------------------------------------ stored sinks ---

def sink_append_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver ratings of file years 2010-2017, append 2018-2025 in
    strict mode, reject two drifted appends; the stored table after."""
    wh = run_warehouse(spark, "strict")
    return runs.append_strict_demo(spark, wh, silver_ratings(spark, data_dir))


# ----------------------------------------------------------------- approx ---

def approx_distinct_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per release year."""
    return approx.distinct_titles_per_year(silver_catalog(spark, data_dir))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles by any mix of year, certificate and type, from
    stored summaries of each catalog file."""
    wh = run_warehouse(spark, "cube")
    name = wh.name("silver", "catalog_summaries")
    cube.summarise_new_files(spark, feeds.bronze_catalog(spark, data_dir), name, wh.path("silver", "catalog_summaries"))
    return cube.catalog_cube(spark.table(name))


def approx_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest ratings directors with approximate counts."""
    return approx.top_directors(silver_ratings(spark, data_dir))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile votes per certificate."""
    return approx.vote_quantiles(silver_ratings(spark, data_dir))


def approx_median_rating_per_file_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median score per ratings file year."""
    return approx.median_rating_per_file_year(silver_ratings(spark, data_dir))


__all__ = [n for n, v in list(globals().items())
           if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == __name__]
