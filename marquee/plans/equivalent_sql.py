"""The layer and report results stated in plain SQL (DuckDB dialect).

These texts read the feed tables as views named ``catalog_titles`` and
``rating_rows`` and state, independently of the DataFrame plans, what the
silver, gold and report jobs return.  The tests run both and compare.
"""

from __future__ import annotations


def _blank_trim(c: str) -> str:
    """'' read as NULL, then leading and trailing spaces removed."""
    return f"trim(nullif({c}, ''), ' ')"


def _int(c: str) -> str:
    """Integer part of optional sign, digits, optional fraction; else NULL."""
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _dbl(c: str) -> str:
    """Decimal number with optional exponent, 'NaN' as NaN; else NULL."""
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _first_item(c: str) -> str:
    """Text before the first comma without the white space before it."""
    return (f"CASE WHEN strpos({c}, ',') > 0 "
            f"THEN regexp_replace(split_part({c}, ',', 1), '\\s+$', '') ELSE {c} END")


def _minutes(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({c}, '([0-9]+)', 1), '') AS INTEGER)"


SILVER_CATALOG_SQL = f"""
WITH t AS (
  SELECT {_blank_trim('show_id')} AS showId, {_blank_trim('type')} AS type,
         {_blank_trim('title')} AS title, {_blank_trim('director')} AS director,
         {_blank_trim('"cast"')} AS "cast", {_blank_trim('country')} AS country,
         {_blank_trim('date_added')} AS dateAdded, {_blank_trim('release_year')} AS ry,
         {_blank_trim('rating')} AS rating, {_blank_trim('duration')} AS duration,
         {_blank_trim('listed_in')} AS listedIn, {_blank_trim('description')} AS description,
         {_blank_trim('imdb_score')} AS sc, {_blank_trim('imdb_votes')} AS vo,
         source_file AS _sourceFile
  FROM catalog_titles
)
SELECT showId, type, title, director, "cast", country, dateAdded, {_int('ry')} AS releaseYear,
       rating, duration, listedIn, description, {_dbl('sc')} AS imdbScore, {_int('vo')} AS imdbVotes,
       CASE WHEN director IS NULL OR director = '' THEN NULL ELSE {_first_item('director')} END
         AS primaryDirector,
       _sourceFile
FROM t
WHERE title IS NOT NULL AND title <> ''
QUALIFY row_number() OVER (
  PARTITION BY title, {_int('ry')}, type
  ORDER BY director DESC NULLS LAST, dateAdded DESC NULLS LAST, showId DESC NULLS LAST) = 1
"""

_RATINGS_RANGE = "regexp_matches(source_file, '^ratings/(201[0-9]|202[0-5])/')"

SILVER_RATINGS_SQL = f"""
WITH t AS (
  SELECT {_blank_trim('title')} AS title,
         coalesce({_blank_trim('release_year')}, {_blank_trim('year')}, {_blank_trim('start_year')}) AS ry,
         coalesce({_blank_trim('imdb_rating')}, {_blank_trim('rating')}, {_blank_trim('average_rating')}) AS rt,
         coalesce({_blank_trim('num_votes')}, {_blank_trim('votes')}) AS vo,
         coalesce({_blank_trim('runtime_minutes')}, {_blank_trim('runtime')}, {_blank_trim('runtime_min')}) AS rm,
         coalesce({_blank_trim('age_certification')}, {_blank_trim('certificate')},
                  {_blank_trim('certification')}) AS ageCertification,
         {_blank_trim('directors')} AS directors, {_blank_trim('director')} AS director,
         {_blank_trim('director_person_id')} AS directorPersonId,
         {_blank_trim('director_name')} AS directorName,
         source_file AS _sourceFile
  FROM rating_rows
  WHERE {_RATINGS_RANGE}
)
SELECT title, {_int('ry')} AS releaseYear, {_dbl('rt')} AS imdbRating, {_int('vo')} AS imdbVotes,
       {_int('rm')} AS runtimeMinutes, ageCertification, directors, director, directorPersonId,
       directorName, {_first_item('coalesce(directors, director)')} AS primaryDirector,
       coalesce(TRY_CAST(nullif(regexp_extract(_sourceFile, '^(?:.*/)?((?:19|20)[0-9]{{2}})/', 1), '') AS INTEGER),
                TRY_CAST(nullif(regexp_extract(regexp_extract(_sourceFile, '([^/]*)$', 1),
                                '(?:^|[^0-9])((?:19|20)[0-9]{{2}})(?:[^0-9]|$)', 1), '') AS INTEGER)) AS fileYear,
       _sourceFile
FROM t
WHERE title IS NOT NULL AND title <> '' AND {_int('ry')} IS NOT NULL
"""


def _gold(director: str, certificate: str, runtime: str, extra: str = "") -> str:
    return f"""
WITH sc AS ({SILVER_CATALOG_SQL}),
sr AS ({SILVER_RATINGS_SQL}),
best AS (
  SELECT * FROM sr
  QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST,
             ageCertification DESC NULLS LAST, director DESC NULLS LAST, directorName DESC NULLS LAST,
             directorPersonId DESC NULLS LAST, directors DESC NULLS LAST, fileYear DESC NULLS LAST,
             primaryDirector DESC NULLS LAST, runtimeMinutes DESC NULLS LAST) = 1
),
movies AS (
  SELECT * FROM sc WHERE type = 'Movie'
  QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbScore DESC NULLS LAST, {_minutes('duration')} DESC NULLS LAST, showId DESC NULLS LAST) = 1
)
SELECT m.showId, m.type, m.title, m."cast", m.country, m.dateAdded, m.releaseYear, m.rating,
       m.duration, m.listedIn, m.description, m.primaryDirector,
       {director} AS director, {certificate} AS ageCertification, {runtime} AS runtimeMinutes,
       coalesce(b.imdbRating, m.imdbScore) AS imdbRating, coalesce(b.imdbVotes, m.imdbVotes) AS imdbVotes
       {extra}
FROM movies m LEFT JOIN best b ON m.title = b.title AND m.releaseYear = b.releaseYear
"""


GOLD_MOVIES_SQL = _gold("b.directorName", "m.rating", "b.runtimeMinutes")

GOLD_ROW_FALLBACK_SQL = _gold(
    "coalesce(b.directorName, b.primaryDirector, m.primaryDirector)",
    "coalesce(m.rating, b.ageCertification)",
    f"coalesce(b.runtimeMinutes, {_minutes('m.duration')})",
)

TITLES_PER_YEAR_SQL = f"""
SELECT releaseYear, count(*) AS totalTitles FROM ({GOLD_MOVIES_SQL})
GROUP BY releaseYear ORDER BY releaseYear ASC NULLS FIRST
"""

TOP_DIRECTORS_SQL = f"""
SELECT director, count(*) AS totalMovies FROM ({GOLD_MOVIES_SQL})
WHERE director IS NOT NULL AND director <> ''
GROUP BY director ORDER BY totalMovies DESC, director ASC LIMIT 25
"""

TOP_CERTIFICATIONS_SQL = f"""
SELECT ageCertification, count(*) AS total FROM ({GOLD_MOVIES_SQL})
WHERE ageCertification IS NOT NULL AND ageCertification <> ''
GROUP BY ageCertification ORDER BY total DESC, ageCertification ASC LIMIT 25
"""

DIRECTOR_FILMOGRAPHY_SQL = f"""
SELECT director, count(*) AS movies,
       count(CASE WHEN NOT isnan(imdbRating) THEN 1 END) AS ratedMovies,
       avg(CASE WHEN NOT isnan(imdbRating) THEN imdbRating END) AS meanRating,
       sum(imdbVotes)::BIGINT AS totalVotes, min(releaseYear) AS firstYear, max(releaseYear) AS lastYear
FROM ({GOLD_ROW_FALLBACK_SQL})
WHERE director IS NOT NULL AND director <> ''
GROUP BY director
"""

RUNTIME_DISTRIBUTION_SQL = f"""
SELECT (floor(runtimeMinutes / 10) * 10)::INTEGER AS bucketStart, count(*) AS movies
FROM ({GOLD_ROW_FALLBACK_SQL}) GROUP BY 1
"""

DECADE_RATING_SUMMARY_SQL = f"""
SELECT (floor(releaseYear / 10) * 10)::INTEGER AS decade, count(*) AS movies,
       count(CASE WHEN NOT isnan(imdbRating) THEN 1 END) AS rated,
       avg(CASE WHEN NOT isnan(imdbRating) THEN imdbRating END) AS meanRating,
       max(CASE WHEN NOT isnan(imdbRating) THEN imdbRating END) AS maxRating,
       avg(runtimeMinutes) AS meanRuntime
FROM ({GOLD_ROW_FALLBACK_SQL}) GROUP BY 1
"""

CERTIFICATION_MIX_PER_YEAR_SQL = f"""
SELECT releaseYear, ageCertification, count(*) AS movies,
       count(*) / sum(count(*)) OVER (PARTITION BY releaseYear) AS shareOfYear
FROM ({GOLD_MOVIES_SQL})
WHERE ageCertification IS NOT NULL AND ageCertification <> ''
GROUP BY releaseYear, ageCertification
"""

BEST_RATED_PER_YEAR_SQL = f"""
SELECT releaseYear, rank::INTEGER AS rank, title, showId, imdbRating, imdbVotes FROM (
  SELECT *, row_number() OVER (PARTITION BY releaseYear
           ORDER BY imdbRating DESC, imdbVotes DESC NULLS LAST, title ASC) AS rank
  FROM ({GOLD_MOVIES_SQL}) WHERE releaseYear IS NOT NULL AND imdbRating IS NOT NULL AND NOT isnan(imdbRating)
) WHERE rank <= 3
"""

TITLES_PER_YEAR_GROWTH_SQL = f"""
WITH y AS (SELECT releaseYear, count(*) AS totalTitles FROM ({GOLD_MOVIES_SQL})
           WHERE releaseYear IS NOT NULL GROUP BY releaseYear)
SELECT releaseYear, totalTitles, lag(releaseYear) OVER (ORDER BY releaseYear) AS prevYear,
       totalTitles - lag(totalTitles) OVER (ORDER BY releaseYear) AS delta,
       sum(totalTitles) OVER (ORDER BY releaseYear ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS runningTotal
FROM y
"""

TYPE_VALUE_PROFILE_SQL = f"""
SELECT type, count(*) AS records, coalesce(type = 'Movie', false) AS reachesGold,
       coalesce(lower(type) = 'movie' AND type <> 'Movie', false) AS looksLikeMovie
FROM ({SILVER_CATALOG_SQL}) GROUP BY type
"""

RATING_TREND_BY_FILE_YEAR_SQL = f"""
SELECT fileYear, count(*) AS "rows", count(DISTINCT (title, releaseYear)) AS titles,
       count(CASE WHEN NOT isnan(imdbRating) THEN 1 END) AS ratedRows,
       avg(CASE WHEN NOT isnan(imdbRating) THEN imdbRating END) AS meanRating,
       sum(imdbVotes)::BIGINT AS totalVotes
FROM ({SILVER_RATINGS_SQL}) GROUP BY fileYear
"""

LATE_LISTING_ROWS_SQL = f"""
SELECT fileYear, fileYear - releaseYear AS lagYears, count(*) AS "rows",
       count(DISTINCT (title, releaseYear)) AS titles
FROM ({SILVER_RATINGS_SQL}) WHERE fileYear IS NOT NULL GROUP BY 1, 2
"""

RATINGS_MATCH_RATE_SQL = f"""
WITH g AS ({_gold("b.directorName", "m.rating", "b.runtimeMinutes", ", b.title IS NOT NULL AS matched")})
SELECT releaseYear, count(*) AS movies, count(CASE WHEN matched THEN 1 END) AS matched,
       count(CASE WHEN matched THEN 1 END) / count(*) AS share
FROM g GROUP BY releaseYear
"""

EARLIEST_DIRECTOR_SQL = f"""
WITH r AS (
  SELECT title, releaseYear, directorName,
         CASE WHEN regexp_full_match(trim(directorPersonId, ' '), '[0-9]+')
              THEN TRY_CAST(trim(directorPersonId, ' ') AS HUGEINT) END AS id
  FROM ({SILVER_RATINGS_SQL})
), m AS (SELECT title, releaseYear, min(id) AS id FROM r WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT m.title, m.releaseYear, m.id::BIGINT AS personId, min(r.directorName) AS directorName
FROM m JOIN r ON r.title = m.title AND r.releaseYear = m.releaseYear AND r.id = m.id
GROUP BY 1, 2, 3
"""

CATALOG_REJECTS_SQL = f"""
WITH t AS (
  SELECT show_id, source_file, {_blank_trim('title')} AS title, {_blank_trim('type')} AS type,
         {_blank_trim('director')} AS director, {_blank_trim('date_added')} AS dateAdded,
         {_blank_trim('show_id')} AS showId, {_blank_trim('release_year')} AS ry
  FROM catalog_titles
), k AS (
  SELECT *, row_number() OVER (PARTITION BY title, {_int('ry')}, type
      ORDER BY director DESC NULLS LAST, dateAdded DESC NULLS LAST, showId DESC NULLS LAST) AS rk
  FROM t WHERE title IS NOT NULL AND title <> ''
)
SELECT show_id AS showId, source_file AS sourceFile, 'blank_title' AS reason FROM t
WHERE title IS NULL OR title = ''
UNION ALL
SELECT show_id, source_file, CASE WHEN rk > 1 THEN 'duplicate' ELSE 'bad_year' END FROM k
WHERE rk > 1 OR (ry IS NOT NULL AND ry <> '' AND {_int('ry')} IS NULL)
"""

_RAW_RATINGS = f"""
  SELECT source_file, row_no, {_blank_trim('title')} AS title,
         coalesce({_blank_trim('release_year')}, {_blank_trim('year')}, {_blank_trim('start_year')}) AS ry,
         coalesce({_blank_trim('imdb_rating')}, {_blank_trim('rating')}, {_blank_trim('average_rating')}) AS rt,
         coalesce({_blank_trim('num_votes')}, {_blank_trim('votes')}) AS vo,
         coalesce({_blank_trim('runtime_minutes')}, {_blank_trim('runtime')}, {_blank_trim('runtime_min')}) AS rm
  FROM rating_rows
"""

RATINGS_REJECTS_SQL = f"""
WITH t AS ({_RAW_RATINGS} WHERE {_RATINGS_RANGE})
SELECT source_file AS sourceFile, row_no AS rowNo, 'blank_title' AS reason FROM t WHERE title IS NULL OR title = ''
UNION ALL SELECT source_file, row_no, 'missing_year' FROM t WHERE {_int('ry')} IS NULL
UNION ALL SELECT source_file, row_no, 'bad_rating' FROM t WHERE rt IS NOT NULL AND rt <> '' AND {_dbl('rt')} IS NULL
UNION ALL SELECT source_file, row_no, 'bad_votes' FROM t WHERE vo IS NOT NULL AND vo <> '' AND {_int('vo')} IS NULL
UNION ALL SELECT source_file, row_no, 'bad_runtime' FROM t WHERE rm IS NOT NULL AND rm <> '' AND {_int('rm')} IS NULL
"""


def _present_failed(field: str, raw: str, parse) -> str:
    present = f"{raw} IS NOT NULL AND trim({raw}, ' ') <> ''"
    return (f"SELECT '{field}' AS field, count(CASE WHEN {present} THEN 1 END) AS present, "
            f"count(CASE WHEN {present} AND {parse(raw)} IS NULL THEN 1 END) AS failed")


PARSE_FAILURE_PROFILE_SQL = f"""
SELECT 'catalog' AS feed, * FROM (
  {_present_failed('releaseYear', "nullif(release_year, '')", _int)} FROM catalog_titles
  UNION ALL {_present_failed('imdbScore', "nullif(imdb_score, '')", _dbl)} FROM catalog_titles
  UNION ALL {_present_failed('imdbVotes', "nullif(imdb_votes, '')", _int)} FROM catalog_titles)
UNION ALL
SELECT 'ratings', * FROM (
  {_present_failed('releaseYear', 'ry', _int)} FROM ({_RAW_RATINGS})
  UNION ALL {_present_failed('imdbRating', 'rt', _dbl)} FROM ({_RAW_RATINGS})
  UNION ALL {_present_failed('imdbVotes', 'vo', _int)} FROM ({_RAW_RATINGS})
  UNION ALL {_present_failed('runtimeMinutes', 'rm', _int)} FROM ({_RAW_RATINGS}))
"""

_CATALOG_ROWS = f"""
  SELECT {_blank_trim('show_id')} AS showId, {_blank_trim('type')} AS type, {_blank_trim('title')} AS title,
         {_blank_trim('director')} AS director, {_blank_trim('date_added')} AS dateAdded,
         {_int(_blank_trim('release_year'))} AS releaseYear
  FROM catalog_titles WHERE {_blank_trim('title')} IS NOT NULL AND {_blank_trim('title')} <> ''
"""

KEY_COLLISION_AUDIT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY title, releaseYear, type
      ORDER BY director DESC NULLS LAST, dateAdded DESC NULLS LAST, showId DESC NULLS LAST) AS rk
  FROM ({_CATALOG_ROWS}))
SELECT title, releaseYear, type, count(DISTINCT showId) AS records,
       max(CASE WHEN rk = 1 THEN showId END) AS survivor, count(DISTINCT director) AS directors
FROM r GROUP BY title, releaseYear, type HAVING count(DISTINCT showId) > 1
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'catalog_titles' AS tableName, show_id AS recordId, count(*) AS copies,
       count(DISTINCT catalog_titles) = 1 AS identical
FROM catalog_titles GROUP BY show_id HAVING count(*) > 1
UNION ALL
SELECT 'rating_rows', source_file || '#' || CAST(row_no AS VARCHAR), count(*), count(DISTINCT rating_rows) = 1
FROM rating_rows GROUP BY source_file, row_no HAVING count(*) > 1
UNION ALL
SELECT 'catalog_updates', CAST(change_seq AS VARCHAR), count(*), count(DISTINCT catalog_updates) = 1
FROM catalog_updates GROUP BY change_seq HAVING count(*) > 1
"""

CHANGE_BATCH_SUMMARY_SQL = """
WITH firsts AS (SELECT show_id, min(batch_no) AS fb FROM catalog_updates GROUP BY show_id),
shows AS (
  SELECT s.batch_no, s.show_id,
         f.fb = s.batch_no AND s.show_id NOT IN (SELECT show_id FROM catalog_titles) AS is_new
  FROM (SELECT DISTINCT batch_no, show_id FROM catalog_updates) s JOIN firsts f USING (show_id)),
per_show AS (SELECT batch_no, count(CASE WHEN is_new THEN 1 END) AS newShows,
                    count(CASE WHEN NOT is_new THEN 1 END) AS changedShows FROM shows GROUP BY batch_no)
SELECT u.batch_no AS batchNo, count(DISTINCT change_seq) AS changes,
       count(*) - count(DISTINCT change_seq) AS repeats, max(p.newShows) AS newShows,
       max(p.changedShows) AS changedShows,
       count(DISTINCT CASE WHEN CAST(changed_at AS DATE) < strptime(CAST(u.batch_no AS VARCHAR), '%Y%m%d')::DATE
                           THEN change_seq END) AS late,
       min(changed_at) AS firstChangedAt, max(changed_at) AS lastChangedAt
FROM catalog_updates u JOIN per_show p USING (batch_no)
GROUP BY u.batch_no
"""

RATINGS_FILE_PROFILE_SQL = f"""
WITH r AS (SELECT source_file, title, {_int('ry')} AS y FROM ({_RAW_RATINGS})),
p AS (SELECT source_file, count(*) AS records,
             count(CASE WHEN title IS NOT NULL AND title <> '' AND y IS NOT NULL THEN 1 END) AS usable,
             count(DISTINCT CASE WHEN title <> '' THEN title END) AS distinctTitles
      FROM r GROUP BY source_file)
SELECT f.file_path AS filePath, f.delivered_at AS deliveredAt, len(string_split(f.header, ','))::INTEGER AS columns,
       coalesce(p.records, 0) AS records, coalesce(p.usable, 0) AS usable,
       coalesce(p.distinctTitles, 0) AS distinctTitles,
       year(f.delivered_at) > CAST(regexp_extract(f.file_path, 'ratings/([0-9]{{4}})/', 1) AS INTEGER) AS lateDelivery
FROM feed_files f LEFT JOIN p ON p.source_file = f.file_path
WHERE f.feed = 'ratings'
"""

SILVER_CATALOG_RECENT_SQL = SILVER_CATALOG_SQL.replace(
    "ORDER BY director DESC NULLS LAST, dateAdded DESC NULLS LAST, showId DESC NULLS LAST",
    "ORDER BY director IS NULL, CASE WHEN regexp_full_match(dateAdded, '[A-Z][a-z]+ [1-9][0-9]?, [0-9]{4}') "
    "THEN try_strptime(dateAdded, '%B %d, %Y') END DESC NULLS LAST, showId DESC NULLS LAST")

_BEST_ORDER = ("imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST, ageCertification DESC NULLS LAST, "
               "director DESC NULLS LAST, directorName DESC NULLS LAST, directorPersonId DESC NULLS LAST, "
               "directors DESC NULLS LAST, fileYear DESC NULLS LAST, primaryDirector DESC NULLS LAST, "
               "runtimeMinutes DESC NULLS LAST")

_GOLD_WITH_BEST = _gold("b.directorName", "m.rating", "b.runtimeMinutes",
                        ", b.title IS NOT NULL AS matched, b.ageCertification AS bestCert, "
                        "b.runtimeMinutes AS bestRuntime")

TITLES_ADDED_PER_MONTH_SQL = f"""
SELECT date_trunc('month', d)::DATE AS month, type, count(*) AS titles
FROM (SELECT CASE WHEN regexp_full_match(dateAdded, '[A-Z][a-z]+ [1-9][0-9]?, [0-9]{{4}}')
                  THEN try_strptime(dateAdded, '%B %d, %Y')::DATE END AS d, type
      FROM ({SILVER_CATALOG_SQL}))
WHERE d IS NOT NULL
GROUP BY 1, 2
"""

MOVIES_WITHOUT_RATINGS_SQL = f"""
WITH g AS ({_GOLD_WITH_BEST})
SELECT title, releaseYear, showId, primaryDirector,
       title IN (SELECT title FROM ({SILVER_RATINGS_SQL})) AS ratingsTitleExists
FROM g WHERE NOT matched
"""

CERTIFICATE_CONFLICTS_SQL = f"""
SELECT title, releaseYear, showId, rating AS catalogCertificate, bestCert AS ratingsCertificate
FROM ({_GOLD_WITH_BEST})
WHERE matched AND rating IS NOT NULL AND rating <> '' AND bestCert IS NOT NULL AND bestCert <> ''
  AND upper(rating) <> upper(bestCert)
"""

RUNTIME_CONFLICTS_SQL = f"""
SELECT title, releaseYear, showId, cm AS catalogMinutes, bestRuntime AS ratingsMinutes,
       bestRuntime - cm AS difference
FROM (SELECT *, {_minutes('duration')} AS cm FROM ({_GOLD_WITH_BEST}))
WHERE matched AND cm IS NOT NULL AND bestRuntime IS NOT NULL AND abs(cm - bestRuntime) > 10
"""

BUSIEST_RATING_KEYS_SQL = f"""
WITH sr AS ({SILVER_RATINGS_SQL}),
k AS (SELECT title, releaseYear, count(*) AS "rows", count(DISTINCT _sourceFile) AS files
      FROM sr GROUP BY title, releaseYear)
SELECT (row_number() OVER (ORDER BY "rows" DESC, title ASC, releaseYear ASC))::INTEGER AS rank,
       title, releaseYear, "rows", files, "rows" / (SELECT count(*) FROM sr) AS shareOfRows
FROM k ORDER BY rank LIMIT 20
"""

MISSING_YEAR_FOLDERS_SQL = """
SELECT y::INTEGER AS year FROM generate_series(2005, 2026) AS t(y)
WHERE y NOT IN (SELECT CAST(regexp_extract(file_path, '(?:^|/)ratings/([0-9]{4})/', 1) AS INTEGER)
                FROM feed_files
                WHERE feed = 'ratings' AND regexp_matches(file_path, '(?:^|/)ratings/[0-9]{4}/'))
ORDER BY year
"""

BEST_ROWS_PER_FILE_SQL = f"""
WITH sr AS ({SILVER_RATINGS_SQL}),
best AS (SELECT * FROM sr QUALIFY row_number() OVER (
           PARTITION BY title, releaseYear ORDER BY {_BEST_ORDER}, _sourceFile DESC NULLS LAST) = 1),
d AS (SELECT _sourceFile, count(*) AS "rows", count(DISTINCT (title, releaseYear)) AS keys
      FROM sr GROUP BY _sourceFile),
s AS (SELECT _sourceFile, count(*) AS bestRows FROM best GROUP BY _sourceFile)
SELECT d._sourceFile AS sourceFile, "rows", keys, coalesce(bestRows, 0) AS bestRows,
       coalesce(bestRows, 0) / keys AS bestShare
FROM d LEFT JOIN s ON s._sourceFile = d._sourceFile
"""

TITLE_RATING_HISTORY_SQL = f"""
WITH sr AS ({SILVER_RATINGS_SQL}),
g AS (SELECT title, releaseYear, fileYear, imdbRating, imdbVotes,
             count(*) OVER (PARTITION BY title, releaseYear, fileYear) AS "rows",
             row_number() OVER (PARTITION BY title, releaseYear, fileYear ORDER BY {_BEST_ORDER}) AS rn
      FROM sr WHERE fileYear IS NOT NULL)
SELECT title, releaseYear, fileYear, "rows", imdbRating, imdbVotes,
       lag(imdbRating) OVER (PARTITION BY title, releaseYear ORDER BY fileYear) AS prevRating
FROM g WHERE rn = 1
"""
