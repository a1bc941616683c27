"""Survivorship: keep the best row of each key.

``keep_first`` is ``row_number() == 1`` over a window partitioned by the
key.  Catalyst turns that filter into a ``WindowGroupLimit`` that already
runs before the shuffle, so each map task sends at most one row per key:
a hot key holding a third of the rows costs no more than a cold one.
Several windows and a join on the same key reuse one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.values import quoted


def greatest_first(name: str) -> str:
    """Order term (SQL): greatest value first, NULLs last (NaN counts as
    greatest)."""
    return f"{quoted(name)} DESC NULLS LAST"


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first under ``order``.

    ``order`` holds sort terms, either Columns or SQL text such as
    ``"imdbRating DESC NULLS LAST"``; with SQL text the window is built in
    one expression.
    """
    if not order:
        return df
    if all(isinstance(o, str) for o in order):
        window = (f"row_number() OVER (PARTITION BY {', '.join(quoted(k) for k in keys)} "
                  f"ORDER BY {', '.join(order)})")
        return df.selectExpr("*", f"{window} AS _rank").where("_rank = 1").drop("_rank")
    if any(isinstance(o, str) for o in order):
        raise TypeError("order terms must be all SQL text or all Columns")
    w = Window.partitionBy(*[F.col(quoted(k)) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def remaining_columns_order(df: DataFrame, exclude: set[str]) -> list[str]:
    """Tie-break terms over every other column, in name order, each greatest
    first with NULLs last; helper columns (leading ``_``) are ignored."""
    names = sorted(c for c in df.columns if c not in exclude and not c.startswith("_"))
    return [greatest_first(c) for c in names]
