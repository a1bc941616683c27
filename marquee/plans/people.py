"""The network of people who share movies: influence, and distance from its centre.

Both take credits, one row per movie, role and person, as the star schema has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.star_schema import with_key
from marquee.runtime import checkpoint_frame, new_run_root

#: Share of a person's influence that passes on to partners.
PASSED_ON = 0.85
#: Rounds end when the influence of every person is known this well, relative to its size.
ACCURACY = 1e-9


def people_influence(credits: DataFrame) -> DataFrame:
    """Per person: movies, partners, and influence as weighted PageRank gives it.

    People without partners pass nothing on; what they would is shared by all, which
    gives everybody the same start, known in advance.  With influence = weight * value,
    the values solve weight * value - PASSED_ON * (values of all partners) = start, a
    symmetric system, by conjugate gradients.  A round adds up each movie's values and
    hands the sums back to its people, so it moves one row per credit, not one per pair
    of partners.
    """
    credited = checkpoint_frame(credits.select("movieKey", "person").distinct())
    people = checkpoint_frame(with_key(credited.groupBy("person").agg(F.count(F.lit(1)).alias("movies")), "id", ["person"]))
    crew = F.count(F.lit(1)).over(Window.partitionBy("movieKey"))
    credited = checkpoint_frame(credited.join(people, "person").select("movieKey", "id", (crew - 1).alias("others")))
    shared = credited.where("others > 0").select("movieKey", "id")
    pairs = shared.join(shared.withColumnRenamed("id", "partner"), "movieKey").where("id <> partner")
    partners = pairs.select("id", "partner").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    ties = credited.groupBy("id").agg(F.sum("others").alias("weight")).join(partners, "id", "left")
    people = checkpoint_frame(people.join(ties.fillna({"partners": 0}), "id"))
    number, alone = people.agg(F.count(F.lit(1)), F.count_if(F.expr("partners = 0"))).first()
    if not number:
        return people.select("person", "movies", "partners", F.lit(0.0).alias("influence"))
    start = (1 - PASSED_ON) / (number - PASSED_ON * alone)

    # No value is off by a larger share than the largest rest has of the start, since
    # all partners' values only add up.
    state = people.where("partners > 0").select(
        "id", "weight", F.lit(0.0).alias("value"), F.lit(start).alias("rest"), (start / F.col("weight")).alias("step"))
    size, largest = _rest(state)
    while largest > ACCURACY * start:
        of_movie = F.sum("step").over(Window.partitionBy("movieKey"))
        given = shared.join(state.select("id", "step"), "id").select("id", (of_movie - F.col("step")).alias("given"))
        moved = F.col("weight") * F.col("step") - PASSED_ON * F.col("given")
        state = checkpoint_frame(state.join(given.groupBy("id").agg(F.sum("given").alias("given")), "id").select(
            *state.columns, moved.alias("moved")))
        length = size / state.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        state = state.select("id", "weight", (F.col("value") + length * F.col("step")).alias("value"),
                             (F.col("rest") - length * F.col("moved")).alias("rest"), "step")
        before, (size, largest) = size, _rest(state)
        state = state.withColumn("step", F.col("rest") / F.col("weight") + size / before * F.col("step"))
    influence = state.select("id", (F.col("weight") * F.col("value")).alias("influence"))
    return people.join(influence, "id", "left").select(
        "person", "movies", "partners", F.coalesce("influence", F.lit(start)).alias("influence"))


def _rest(state: DataFrame) -> tuple[float, float]:
    """How far the values are from solving the system: in all, and at most for one person."""
    rest = F.col("rest")
    size, largest = state.agg(F.sum(rest * rest / F.col("weight")), F.max(F.abs(rest))).first()
    return size or 0.0, largest or 0.0


def collaboration_distance(credits: DataFrame) -> DataFrame:
    """How many shared movies lead from each person to the most credited one, and
    the partner through whom.

    Breadth-first: the people found last mark their movies with the least of their
    names, and whoever else is credited there is one step further.  Nobody is paired
    with each partner, so a round moves no more rows than there are credits.  Each
    round is stored, and the next reads all earlier ones to leave out known people.
    """
    credited = checkpoint_frame(credits.select("movieKey", "person").distinct())
    spark, folder = credited.sparkSession, new_run_root(credited.sparkSession, "distances")
    found = credited.groupBy("person").agg(F.count(F.lit(1)).alias("movies")).orderBy(F.desc("movies"), "person").limit(1)
    found = found.select("person", F.lit(None).cast("string").alias("via"))
    schema, distance = "person string, via string", 0
    while True:
        found.write.parquet(f"{folder}/distance={distance}")
        known = spark.read.schema(f"{schema}, distance int").parquet(folder)
        last = spark.read.schema(schema).parquet(f"{folder}/distance={distance}")
        if last.isEmpty():
            return credited.select("person").distinct().join(known, "person", "left").select("person", "distance", "via")
        marked = credited.join(last.select("person"), "person").groupBy("movieKey").agg(F.min("person").alias("via"))
        reached = credited.join(marked, "movieKey").groupBy("person").agg(F.min("via").alias("via"))
        found = reached.join(known.select("person"), "person", "left_anti").select("person", "via")
        distance += 1
