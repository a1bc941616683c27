"""Schema operators: inspect ``df.schema`` while building the plan.

Feeds are schema-on-read: which columns exist decides how a job is planned.
None of these launches a Spark job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fold(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` matching ``name`` ignoring case and punctuation,
    preferring an exact match."""
    if name in df.columns:
        return name
    wanted = _fold(name)
    for c in df.columns:
        if _fold(c) == wanted and not c.startswith("_"):
            return c
    return None


def conform_synonyms(df: DataFrame, synonyms: dict[str, list[str]]) -> DataFrame:
    """Replace each group of synonym columns by its canonical column.

    ``synonyms`` maps a canonical name to its synonyms in priority order; the
    canonical column itself comes first.  The result holds the first
    non-NULL value of the group (NULL if no column of the group exists), and
    the synonym columns are dropped.  One ``select``, so the plan stays flat
    however many groups there are.
    """
    consumed: set[str] = set()
    resolved: dict[str, str] = {}
    for canonical, names in synonyms.items():
        found = []
        for n in [canonical, *names]:
            c = find_column(df, n)
            if c is not None and c not in found:
                found.append(c)
        consumed.update(found)
        if not found:
            resolved[canonical] = "CAST(NULL AS STRING)"
        elif len(found) == 1:
            resolved[canonical] = _q(found[0])
        else:
            resolved[canonical] = f"coalesce({', '.join(_q(c) for c in found)})"
    kept = [_q(c) for c in df.columns if c not in consumed]
    return df.selectExpr(*kept, *[f"{e} AS {_q(name)}" for name, e in resolved.items()])


def ensure_columns(df: DataFrame, optional: dict[str, DataType] | None = None,
                   required: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add absent optional columns as typed NULLs; raise ``ValueError`` for an
    absent required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    extra = {name: F.lit(None).cast(t) for name, t in (optional or {}).items() if name not in df.columns}
    return df.withColumns(extra) if extra else df


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
