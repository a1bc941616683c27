"""Stored tables: path-backed tables registered in the session catalog.

Each layer table is a folder of Parquet files (the format is an argument)
registered as an external table, so dropping a registration never deletes
data.  Three write modes:

* ``overwrite``: replace rows and schema, then register again;
* ``append_evolve``: append, adding columns the table lacks (older rows read
  NULL there; incoming rows read NULL for columns they lack);
* ``append_strict``: append only when names and types match exactly,
  otherwise raise :class:`SchemaMismatch` before anything is written.

Parquet has no transaction log, so an overwrite is not atomic; readers that
need whole versions go through :mod:`marquee.plans.changes`, which writes
each version to a new folder and then repoints the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.runtime import new_run_root


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the stored table."""


@dataclass(frozen=True)
class Warehouse:
    """Where the layer tables live: a root folder and one database per layer."""

    root: str
    fmt: str = "parquet"
    databases: tuple[tuple[str, str], ...] = (("bronze", "bronze"), ("silver", "silver"), ("gold", "gold"))

    def database(self, layer: str) -> str:
        return dict(self.databases)[layer]

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"


def run_warehouse(spark: SparkSession, kind: str) -> Warehouse:
    """A warehouse of one run, in a fresh folder under the shared checkpoint
    folder and with databases of its own, so no user's table is displaced."""
    root = new_run_root(spark, kind)
    run = root.rsplit("-", 1)[-1]
    return Warehouse(root, databases=tuple((layer, f"{layer}_{run}") for layer in ("bronze", "silver", "gold")))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent (idempotent)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """The schema of the files at ``path`` (merged across files), or None."""
    if not _path_exists(spark, path):
        return None
    return spark.read.format(fmt).option("mergeSchema", "true").load(path).schema


def register(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
             schema: StructType | None = None) -> None:
    """(Re)register ``name`` as an external table over ``path``.  A missing
    database is created beside the table's folder, never in a default
    warehouse folder."""
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database, path.rstrip("/").rsplit("/", 1)[0])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source=fmt)
    else:
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema)


def _fields(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_same_schema(incoming: StructType, stored: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match exactly
    (nullability aside)."""
    if _fields(incoming) != _fields(stored):
        theirs, ours = dict(_fields(stored)), dict(_fields(incoming))
        extra = sorted(set(ours) - set(theirs))
        missing = sorted(set(theirs) - set(ours))
        changed = sorted(n for n in set(ours) & set(theirs) if ours[n] != theirs[n])
        raise SchemaMismatch(
            f"schema differs from the stored table: new columns {extra}, missing columns {missing}, "
            f"changed types {changed}, order {'differs' if not (extra or missing or changed) else 'n/a'}")


def evolved_schema(incoming: StructType, stored: StructType) -> StructType:
    """Stored columns, then the incoming columns the table lacks.  A column
    present on both sides with different types raises SchemaMismatch."""
    have = {f.name: f for f in stored.fields}
    for f in incoming.fields:
        if f.name in have and have[f.name].dataType != f.dataType:
            raise SchemaMismatch(f"column {f.name} is {have[f.name].dataType.simpleString()} in the table "
                                 f"but {f.dataType.simpleString()} in the new rows")
    out = StructType(list(stored.fields))
    for f in incoming.fields:
        if f.name not in have:
            out = out.add(f.name, f.dataType, True)
    return out


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str, mode: str = "overwrite",
                fmt: str = "parquet") -> None:
    """Write ``df`` to the table at ``path`` and keep ``name`` registered.

    ``mode`` is ``overwrite``, ``append_evolve`` or ``append_strict``.
    """
    if mode == "overwrite":
        df.write.format(fmt).mode("overwrite").save(path)
        register(spark, name, path, fmt)
        return
    if mode not in ("append_evolve", "append_strict"):
        raise ValueError(f"unknown write mode {mode!r}")
    stored = stored_schema(spark, path, fmt)
    if stored is None:
        df.write.format(fmt).mode("append").save(path)
        register(spark, name, path, fmt)
        return
    if mode == "append_strict":
        check_same_schema(df.schema, stored)
        df.write.format(fmt).mode("append").save(path)
        if not spark.catalog.tableExists(name):
            register(spark, name, path, fmt, stored)
        spark.catalog.refreshTable(name)
        return
    merged = evolved_schema(df.schema, stored)
    df.write.format(fmt).mode("append").save(path)
    if not spark.catalog.tableExists(name):
        register(spark, name, path, fmt, merged)
    else:
        known = {f.name for f in spark.table(name).schema.fields}
        new = [f for f in merged.fields if f.name not in known]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(name)
