"""Column rules: names, numbers, lists, paths and dates, on hand-made values
(odd ones included) and on generated names."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import values as V
from marquee.functions.names import lower_camel, lower_camel_col


def test_lower_camel_examples():
    assert lower_camel("release_year") == "releaseYear"
    assert lower_camel("IMDB Rating") == "imdbRating"
    assert lower_camel("Runtime (min)") == "runtimeMin"
    assert lower_camel("startYear") == "startYear"
    assert lower_camel("TITLE") == "title"
    assert lower_camel("Title") == "title"
    assert lower_camel("  show_id ") == "showId"
    assert lower_camel("__") == "__"


@given(st.text(alphabet="abcXYZ019 _-()é", max_size=12))
def test_lower_camel_is_idempotent(name):
    once = lower_camel(name)
    assert lower_camel(once) == once or not any(ch.isascii() and ch.isalnum() for ch in once)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ019 _-().", max_size=10), min_size=30, max_size=30))
def test_lower_camel_column_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(lower_camel_col(F.col("n"))).collect()]
    assert got == [lower_camel(n) for n in names]


def _eval(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _eval_sql(spark, builder, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.selectExpr(builder("v")).collect()]


INT_CASES = {
    "2014": 2014, " 2014 ": 2014, "2014.0": 2014, "7.9": 7, "-3": -3, "+5": 5, "007": 7, "7.": 7,
    "1,234": None, "n/a": None, "": None, "-": None, "1h 36m": None, "99999999999": None,
    "1e3": None, ".5": None, "\t2014": None, None: None,
}
DOUBLE_CASES = {
    "6.5": 6.5, " 7 ": 7.0, "6,5": None, "n/a": None, "": None, "1e3": 1000.0, "-2.5E-1": -0.25,
    ".5": 0.5, "8.1d": None, "Infinity": None, None: None,
}


def test_parse_int(spark):
    values = list(INT_CASES)
    assert _eval_sql(spark, V.parse_int_sql, values) == list(INT_CASES.values())


def test_parse_double(spark):
    got = _eval_sql(spark, V.parse_double_sql, list(DOUBLE_CASES) + ["NaN"])
    assert got[:-1] == list(DOUBLE_CASES.values())
    assert math.isnan(got[-1])


def test_results_do_not_depend_on_ansi_mode(spark):
    values = list(INT_CASES)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = _eval_sql(spark, V.parse_int_sql, values)
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = _eval_sql(spark, V.parse_int_sql, values)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off == list(INT_CASES.values())


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    got = _eval(spark, V.trim_spaces, ["  a  ", "\ta\t", " a ", None])
    assert got == ["a", "\ta\t", " a ", None]


def test_first_listed_name(spark):
    got = _eval(spark, V.first_listed_name, ["Ann Lee , Bo Kim", "Ann Lee", ", B", "A,B", "A\t,B", None])
    assert got == ["Ann Lee", "Ann Lee", "", "A", "A", None]


def test_list_items(spark):
    got = _eval(spark, V.list_items, ["a, b,a , ,c", "", None])
    assert got == [["a", "b", "c"], [], None]


def test_leading_minutes(spark):
    got = _eval(spark, V.leading_minutes, ["95 min", "1h 35m", "unknown", "99999999999 min", None])
    assert got == [95, 1, None, None, None]


def test_year_from_path(spark):
    got = _eval(spark, V.year_from_path, [
        "ratings/2014/titles_000123.csv", "file:/tmp/x/ratings/2014/sub/a.csv",
        "ratings/2012/ratings_2012_part000006.csv", "ratings/latest/ratings_2019_part1.csv",
        "ratings/x/titles_002012.csv", "catalog/titles_00001.csv", None])
    assert got == [2014, 2014, 2012, 2019, None, None, None]


def test_added_date(spark):
    got = _eval(spark, V.added_date, ["April 15, 2021", "April 5, 2021", " April 15, 2021", "2021-04-15",
                                      "Smarch 1, 2021", None])
    assert got == [dt.date(2021, 4, 15), dt.date(2021, 4, 5), None, None, None, None]


def test_person_id(spark):
    got = _eval(spark, V.person_id, ["000001001", " 42 ", "unknown", "12a", "", None])
    assert got == [1001, 42, None, None, None, None]


def test_variant_key(spark):
    # Made-up titles that differ only in case, Unicode form and white space.
    got = _eval(spark, V.variant_key, ["Café  Noir", "CAFÉ noir ", "café\tnoir", None])
    assert got == ["café noir", "café noir", "café noir", None]
