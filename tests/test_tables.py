"""Table sinks: overwrite, append with schema evolution, strict append, and
the stored strict-append job."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee import jobs
from marquee.operators.tables import SchemaMismatch, Warehouse, write_table


@pytest.fixture()
def wh():
    return Warehouse(tempfile.mkdtemp(prefix="marquee-wh-"), databases=(("bronze", "t_bronze"),
                                                                      ("silver", "t_silver"),
                                                                      ("gold", "t_gold")))


def _bag(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return Counter(tuple(sorted((k, norm(v)) for k, v in r.asDict().items())) for r in df.collect())


def test_evolve_adds_columns_and_reads_nulls(spark, wh):
    name, path = wh.name("bronze", "evolve"), wh.path("bronze", "evolve")
    first = spark.createDataFrame([("a", "1")], "title string, year string")
    second = spark.createDataFrame([("b", "x")], "title string, director string")
    write_table(spark, first, name, path, "overwrite")
    write_table(spark, second, name, path, "append_evolve")
    got = {tuple(sorted(r.asDict().items())) for r in spark.table(name).collect()}
    assert got == {(("director", None), ("title", "a"), ("year", "1")),
                   (("director", "x"), ("title", "b"), ("year", None))}


def test_evolve_rejects_a_type_change(spark, wh):
    name, path = wh.name("bronze", "types"), wh.path("bronze", "types")
    write_table(spark, spark.createDataFrame([("a", 1)], "title string, n int"), name, path, "overwrite")
    with pytest.raises(SchemaMismatch):
        write_table(spark, spark.createDataFrame([("b", "x")], "title string, n string"), name, path,
                    "append_evolve")


def test_strict_append_rejects_drift_and_leaves_the_table(spark, wh):
    name, path = wh.name("silver", "strict"), wh.path("silver", "strict")
    base = spark.createDataFrame([("a", 1)], "title string, n int")
    write_table(spark, base, name, path, "overwrite")
    write_table(spark, spark.createDataFrame([("b", 2)], "title string, n int"), name, path, "append_strict")
    before = _bag(spark.table(name))
    for bad in (spark.createDataFrame([("c", 3, 1)], "title string, n int, extra int"),
                spark.createDataFrame([("c", "3")], "title string, n string")):
        with pytest.raises(SchemaMismatch):
            write_table(spark, bad, name, path, "append_strict")
    assert _bag(spark.table(name)) == before and len(before) == 2


def test_overwrite_replaces_rows_and_schema(spark, wh):
    name, path = wh.name("gold", "over"), wh.path("gold", "over")
    write_table(spark, spark.createDataFrame([("a", 1)], "title string, n int"), name, path, "overwrite")
    write_table(spark, spark.createDataFrame([("b",)], "title string"), name, path, "overwrite")
    assert spark.table(name).columns == ["title"] and spark.table(name).count() == 1


def test_sink_append_strict_job(spark):
    folder = data_dir("sf0.01")
    got = jobs.sink_append_strict(spark, folder)
    want = jobs.silver_ratings(spark, folder).where(F.col("fileYear").between(2010, 2025))
    assert _bag(got) == _bag(want.select(*got.columns))
