"""Cleaning operators: trim, type and filter whole tables in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import (
    is_blank,
    parse_double_sql,
    parse_int_sql,
    quoted,
    trim_spaces_sql,
)
from marquee.operators.schema import string_columns


def project_sql(df: DataFrame, replace: dict[str, str]) -> DataFrame:
    """Replace the named columns by SQL expressions, keeping column order, in
    one ``selectExpr`` (a single call into the JVM however wide the table)."""
    if not replace:
        return df
    exprs = [f"{replace[c]} AS {quoted(c)}" if c in replace else quoted(c) for c in df.columns]
    return df.selectExpr(*exprs)


def trim_strings(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from every string
    column; helper columns (leading ``_``, such as the lineage) stay as read."""
    return project_sql(df, {c: trim_spaces_sql(quoted(c)) for c in string_columns(df)
                            if c not in skip and not c.startswith("_")})


def cast_ints(df: DataFrame, names: list[str]) -> DataFrame:
    """Type the named columns (if present) as int: the integer part of an
    optionally signed number, NULL for anything else or beyond int range."""
    return project_sql(df, {c: parse_int_sql(quoted(c)) for c in names if c in df.columns})


def cast_doubles(df: DataFrame, names: list[str]) -> DataFrame:
    """Type the named columns (if present) as double; ``NaN`` is NaN."""
    return project_sql(df, {c: parse_double_sql(quoted(c)) for c in names if c in df.columns})


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows where any key is NULL, or ``''`` for a string key.

    No keys means no filter.  The predicate is plain column logic, so it is
    pushed towards the scan.
    """
    strings = set(string_columns(df))
    cond = None
    for k in keys:
        bad = is_blank(k) if k in strings else F.col(k).isNull()
        cond = bad if cond is None else (cond | bad)
    return df if cond is None else df.where(~cond)
