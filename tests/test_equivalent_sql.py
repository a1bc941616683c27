"""The Spark jobs return what the equivalent SQL states, on the sf0.01 feeds
and on the small odd copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, duck
from marquee import jobs
from marquee.plans import equivalent_sql as sql

CASES = [
    ("silver_catalog", sql.SILVER_CATALOG_SQL, False),
    ("silver_ratings", sql.SILVER_RATINGS_SQL, False),
    ("gold_movies", sql.GOLD_MOVIES_SQL, False),
    ("gold_row_fallback", sql.GOLD_ROW_FALLBACK_SQL, False),
    ("titles_per_year", sql.TITLES_PER_YEAR_SQL, True),
    ("top_directors", sql.TOP_DIRECTORS_SQL, True),
    ("top_certifications", sql.TOP_CERTIFICATIONS_SQL, True),
    ("director_filmography", sql.DIRECTOR_FILMOGRAPHY_SQL, False),
    ("runtime_distribution", sql.RUNTIME_DISTRIBUTION_SQL, False),
    ("decade_rating_summary", sql.DECADE_RATING_SUMMARY_SQL, False),
    ("certification_mix_per_year", sql.CERTIFICATION_MIX_PER_YEAR_SQL, False),
    ("best_rated_per_year", sql.BEST_RATED_PER_YEAR_SQL, False),
    ("titles_per_year_growth", sql.TITLES_PER_YEAR_GROWTH_SQL, False),
    ("type_value_profile", sql.TYPE_VALUE_PROFILE_SQL, False),
    ("rating_trend_by_file_year", sql.RATING_TREND_BY_FILE_YEAR_SQL, False),
    ("late_listing_rows", sql.LATE_LISTING_ROWS_SQL, False),
    ("ratings_match_rate", sql.RATINGS_MATCH_RATE_SQL, False),
    ("earliest_director", sql.EARLIEST_DIRECTOR_SQL, False),
    ("catalog_rejects", sql.CATALOG_REJECTS_SQL, False),
    ("ratings_rejects", sql.RATINGS_REJECTS_SQL, False),
    ("parse_failure_profile", sql.PARSE_FAILURE_PROFILE_SQL, False),
    ("key_collision_audit", sql.KEY_COLLISION_AUDIT_SQL, False),
    ("duplicate_row_report", sql.DUPLICATE_ROW_REPORT_SQL, False),
    ("change_batch_summary", sql.CHANGE_BATCH_SUMMARY_SQL, False),
    ("ratings_file_profile", sql.RATINGS_FILE_PROFILE_SQL, False),
    ("silver_catalog_recent", sql.SILVER_CATALOG_RECENT_SQL, False),
    ("titles_added_per_month", sql.TITLES_ADDED_PER_MONTH_SQL, False),
    ("movies_without_ratings", sql.MOVIES_WITHOUT_RATINGS_SQL, False),
    ("certificate_conflicts", sql.CERTIFICATE_CONFLICTS_SQL, False),
    ("runtime_conflicts", sql.RUNTIME_CONFLICTS_SQL, False),
    ("busiest_rating_keys", sql.BUSIEST_RATING_KEYS_SQL, True),
    ("missing_year_folders", sql.MISSING_YEAR_FOLDERS_SQL, True),
    ("best_rows_per_file", sql.BEST_ROWS_PER_FILE_SQL, False),
    ("title_rating_history", sql.TITLE_RATING_HISTORY_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,text,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, text, ordered):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    want = duck(folder).execute(text)
    assert_same(got, want, ordered=ordered)
