"""Distance between film people, counted in shared films."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.graph import PERSON_RELS


def collaboration_steps(edges: DataFrame, center: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every person reachable from `center` through common films, with the fewest films between.

    Searches in breadth: each pass takes the films that the newest people
    worked on and then everybody in those films. A film is opened once, so all
    passes together read each credit's film side once, and people in a film
    are never paired. `keep` writes a table and reads it back, which ends the
    plan of each pass.
    """
    credits = keep(edges.filter(F.col("rel").isin(*PERSON_RELS))
                   .select(F.col("source").alias("node_id"), F.col("target").alias("film")).distinct())
    newest = keep(credits.filter(F.col("node_id") == F.lit(center)).select("node_id").distinct()
                  .withColumn("steps", F.lit(0)))
    reached, opened, steps = newest, None, 0
    while not newest.isEmpty():
        steps += 1
        films = credits.join(newest, "node_id", "left_semi").select("film").distinct()
        if opened is not None:
            films = films.join(opened, "film", "left_anti")
        films = keep(films)
        opened = films if opened is None else opened.unionByName(films)
        people = credits.join(films, "film", "left_semi").select("node_id").distinct()
        newest = keep(people.join(reached, "node_id", "left_anti").withColumn("steps", F.lit(steps)))
        reached = reached.unionByName(newest)
    return reached
