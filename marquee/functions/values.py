"""Value-level rules shared by every job, as built-in Spark column expressions.

All but :func:`variant_key` stay inside whole-stage code generation.
They give the same answer whether ANSI mode is on or off, because every
cast is a ``try_cast`` of text that a regular expression has already
validated.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A release or folder year: 19xx or 20xx.
YEAR_TEXT = r"(?:19|20)[0-9]{2}"
# The date layout of catalog ``dateAdded`` values: ``April 15, 2021``.
ADDED_DATE_FORMAT = "MMMM d, yyyy"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# Rules as SQL text over a SQL expression, for table-wide projections built with
# one ``selectExpr`` call instead of one JVM round trip per function.

def trim_spaces_sql(e: str) -> str:
    return f"trim(BOTH ' ' FROM {e})"


def blank_to_null_sql(e: str) -> str:
    return f"nullif({e}, '')"


def parse_int_sql(e: str) -> str:
    """Integer part of a number written as text, NULL for anything else.

    ``' 2014 '``, ``2014.0`` and ``2014.`` give 2014; ``1,234``, ``n/a``,
    ``1h 36m`` and values beyond int range give NULL.
    """
    t = trim_spaces_sql(e)
    return f"try_cast(regexp_extract({t}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INT)"


def int_parse_failed_sql(e: str) -> str:
    """True when a value is present (not NULL, not blank after trimming spaces)
    but is no integer."""
    t = trim_spaces_sql(e)
    return f"({t} IS NOT NULL AND {t} <> '' AND {parse_int_sql(e)} IS NULL)"


def double_parse_failed_sql(e: str) -> str:
    t = trim_spaces_sql(e)
    return f"({t} IS NOT NULL AND {t} <> '' AND {parse_double_sql(e)} IS NULL)"


def leading_minutes_sql(e: str) -> str:
    return f"try_cast(nullif(regexp_extract({e}, '([0-9]+)', 1), '') AS INT)"


def added_date_sql(e: str) -> str:
    return (f"CASE WHEN {e} RLIKE '^[A-Z][a-z]+ [1-9][0-9]?, [0-9]{{4}}$' "
            f"THEN try_to_date({e}, '{ADDED_DATE_FORMAT}') END")


def parse_double_sql(e: str) -> str:
    """A decimal number with optional exponent, ``NaN`` as NaN, else NULL.

    ``7,3``, ``n/a``, ``-`` and Spark's lenient forms such as ``8.1d`` or
    ``Infinity`` are NULL.
    """
    t = trim_spaces_sql(e)
    number = "^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)$"
    return (f"CASE WHEN {t} = 'NaN' THEN double('NaN') "
            f"ELSE try_cast(regexp_extract({t}, '{number}', 1) AS DOUBLE) END")


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs, newlines and no-break
    spaces stay, as the feeds carry them on purpose."""
    return F.trim(_c(c), F.lit(" "))


def is_blank(c: Column | str) -> Column:
    """True for NULL or ``''``."""
    c = _c(c)
    return c.isNull() | (c == "")


def first_listed_name(c: Column | str) -> Column:
    """First item of a comma list, without the white space around the comma.

    ``'Ann Lee , Bo Kim'`` -> ``'Ann Lee'``; ``', B'`` -> ``''``.  NULL stays
    NULL.  White space is the regular-expression class ``\\s``.
    """
    return F.element_at(F.split(_c(c), r"\s*,", 2), 1)


def list_items(c: Column | str) -> Column:
    """Distinct non-empty items of a comma list, each trimmed of white space
    (Unicode white space, no-break spaces included)."""
    items = F.transform(F.split(_c(c), ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def leading_minutes(c: Column | str) -> Column:
    """First run of ASCII digits as an int: ``95 min`` -> 95, ``1h 35m`` -> 1.

    NULL when there is no digit or the number is beyond int range.
    """
    digits = F.regexp_extract(_c(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def year_from_path(c: Column | str) -> Column:
    """Year of a file from its path.

    The last folder named 19xx or 20xx wins (``ratings/2014/x.csv`` -> 2014);
    else a 19xx/20xx number standing alone in the file name; else NULL.
    """
    path = _c(c)
    folder = F.regexp_extract(path, rf"^(?:.*/)?({YEAR_TEXT})/", 1)
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    in_name = F.regexp_extract(file_name, rf"(?<![0-9])({YEAR_TEXT})(?![0-9])", 1)
    return F.coalesce(
        F.when(folder != "", folder.cast("int")),
        F.when(in_name != "", in_name.cast("int")),
    )


def added_date(c: Column | str) -> Column:
    """A catalog ``dateAdded`` of the form ``April 15, 2021`` as a date.

    Any other layout (``2021-04-15``, a leading space) is NULL.
    """
    text = _c(c)
    shaped = text.rlike(r"^[A-Z][a-z]+ [1-9][0-9]?, [0-9]{4}$")
    return F.when(shaped, F.try_to_date(text, ADDED_DATE_FORMAT))


def person_id(c: Column | str) -> Column:
    """A director person id: trimmed of spaces, all ASCII digits, as a bigint
    with leading zeros ignored (``000001001`` -> 1001).  Else NULL."""
    text = trim_spaces(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("decimal(38,0)").try_cast("bigint"))


def _composed(titles: pa.Array) -> pa.Array:
    # pyarrow.compute.utf8_normalize leaves accents decomposed in every form.
    return pa.array([t and unicodedata.normalize("NFC", t) for t in titles.to_pylist()], pa.string())


def variant_key(c: Column | str) -> Column:
    """A matching key for titles that differ only in case, Unicode form or
    white space: NFC form, lower-cased by Unicode rules, every run of white
    space (tabs, newlines and no-break spaces included) folded to one space,
    then trimmed.

    Spark has no Unicode normalisation function, so that step is an Arrow
    function over whole columns; apply it to distinct titles, not to every row.
    """
    folded = F.lower(F.arrow_udf(_composed, "string")(_c(c)))
    return F.trim(F.regexp_replace(folded, r"[\s\x0B\x1C-\x1F\x85\p{Z}]+", " "))


def utc_instant(local: str) -> Column:
    """A feed timestamp without zone, read as UTC, as an instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(local)).cast("timestamp")
