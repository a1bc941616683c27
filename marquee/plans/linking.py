"""Which ratings title is which catalog movie, when title and year are not equal.

Probabilistic record linkage: pairs with similar titles agree or disagree in a few
fields, and how much an agreement says is learnt from the data by
expectation-maximisation.  The weights depend only on how many pairs show each
pattern of agreements, at most 81, so Spark counts patterns once and the rounds
of learning need no data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import leading_minutes
from marquee.operators.survivorship import keep_first
from marquee.plans.gold import BEST, GOLD_COLUMNS, best_rating_order, enrich, gold_rows
from marquee.plans.matching import near_titles
from marquee.plans.silver import ENTITY_KEY
from marquee.runtime import checkpoint_frame, stored

FIELDS = ["sameKey", "sameYear", "sameDirector", "sameRuntime"]
ROUNDS = 20
#: Minutes that two runtimes of one film may differ.
RUNTIME_SLACK = 5
#: Least chance of a match at which a movie takes a row's ratings.
LINKED = 0.8
PAIR = ["title", "releaseYear", "catalogTitle", "catalogYear"]


def compared_pairs(best: DataFrame, movies: DataFrame) -> DataFrame:
    """Pairs of best ratings rows and movies with similar titles and years, and
    whether each of FIELDS agrees; NULL where either side has no value."""
    rows = best.select("title", "releaseYear", F.col("primaryDirector").alias("_by"), F.col("runtimeMinutes").alias("_runs"))
    films = movies.select(
        F.col("title").alias("catalogTitle"), F.col("releaseYear").alias("catalogYear"),
        F.col("primaryDirector").alias("_catBy"), leading_minutes("duration").alias("_catRuns"))

    def equal(left: str, right: str) -> Column:
        return F.nullif(F.lower(left), F.lit("")) == F.nullif(F.lower(right), F.lit(""))

    return near_titles(rows, films).select(
        *PAIR,
        equal("_key", "_catKey").alias("sameKey"),
        (F.col("releaseYear") == F.col("catalogYear")).alias("sameYear"),
        equal("_by", "_catBy").alias("sameDirector"),
        (F.abs(F.col("_runs").cast("long") - F.col("_catRuns")) <= RUNTIME_SLACK).alias("sameRuntime"),
    )


def learnt_weights(patterns: dict[tuple, int], rounds: int = ROUNDS) -> tuple[float, list[float], list[float]]:
    """The share of matches, and per field the chance that it agrees in matches
    and in other pairs, from the number of pairs of each pattern."""
    fields = range(len(FIELDS))
    share, match, other = 0.5, [0.9 for _ in fields], [0.1 for _ in fields]

    def chance(pattern: tuple, agree: list[float]) -> float:
        return math.prod(a if same else 1 - a for same, a in zip(pattern, agree) if same is not None)

    for _ in range(rounds if patterns else 0):
        weight = {}
        for pattern in patterns:
            yes, no = share * chance(pattern, match), (1 - share) * chance(pattern, other)
            weight[pattern] = yes / (yes + no)
        share = sum(n * weight[p] for p, n in patterns.items()) / sum(patterns.values())
        for agree, part in ((match, lambda p: weight[p]), (other, lambda p: 1 - weight[p])):
            for f in fields:
                seen = sum(n * part(p) for p, n in patterns.items() if p[f] is not None)
                if seen:
                    both = sum(n * part(p) for p, n in patterns.items() if p[f])
                    agree[f] = min(0.999, max(0.001, both / seen))
    return share, match, other


def linked_titles(best: DataFrame, movies: DataFrame) -> DataFrame:
    """Every pair of similar titles with the chance that both are the same film."""
    pairs = checkpoint_frame(compared_pairs(best, movies))
    patterns = {tuple(same): n for *same, n in pairs.groupBy(*FIELDS).count().collect()}
    share, match, other = learnt_weights(patterns)

    def chance(start: float, agree: list[float]) -> Column:
        product = F.lit(start)
        for field, a in zip(FIELDS, agree):
            product *= F.when(F.col(field), a).when(~F.col(field), 1 - a).otherwise(1.0)
        return product

    yes, no = chance(share, match), chance(1 - share, other)
    return pairs.select(*PAIR, (yes / (yes + no)).alias("matchProbability"))


def gold_with_linked_ratings(movies: DataFrame, best: DataFrame) -> DataFrame:
    """Gold rows in which movies without a ratings row take the one that most
    probably means them, if its chance is at least LINKED; ``linkedTitle`` and
    ``linkedYear`` name it.

    Only ratings rows that no movie matches are given away, and one may serve
    several movies.  All other movies keep their gold row.
    """
    # Read several times below; of the movies only what identifies a film.
    best = stored(best, "best-ratings")
    films = stored(movies.select(*ENTITY_KEY, "primaryDirector", "duration"), "films")
    pairs = linked_titles(best, films).where(F.col("matchProbability") >= LINKED)
    free = best.join(films.select(*ENTITY_KEY), ENTITY_KEY, "left_anti")
    taken = best.select(F.col("title").alias("catalogTitle"), F.col("releaseYear").alias("catalogYear"))
    candidates = pairs.join(taken, ["catalogTitle", "catalogYear"], "left_anti").join(free, ENTITY_KEY)
    order = ["matchProbability DESC", *best_rating_order(best), "title", "releaseYear"]
    chosen = keep_first(candidates, ["catalogTitle", "catalogYear"], order)
    others = [c for c in best.columns if c not in ENTITY_KEY]
    linked = chosen.select(
        F.col("catalogTitle").alias("title"), F.col("catalogYear").alias("releaseYear"), *others,
        F.col("title").alias("linkedTitle"), F.col("releaseYear").alias("linkedYear"))
    rows = enrich(movies, best.unionByName(linked, allowMissingColumns=True))
    gold = gold_rows(rows, set(best.columns), keep_best=True)
    return gold.select(*GOLD_COLUMNS, *[F.col(BEST + c).alias(c) for c in ("linkedTitle", "linkedYear")])
