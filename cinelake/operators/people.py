"""What the films of every actor and director cost, earned and were rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import trim_space
from cinelake.operators.catalog import catalog_snapshot

LEAST_BUDGET = 10_000  # smaller budgets are unknown or wrong, as in the return ranking


def people_track_record(catalog: DataFrame, cast: DataFrame, directors: DataFrame) -> DataFrame:
    """One row per person with a film in the catalogue, over all their films in either role.

    Actors and directors share one id space. Repeated credits and several roles
    in a film count once. Money is summed over films with revenue and a real
    budget; without one the return is null. The name is the greatest one that
    any credit gives the person.
    """
    role = lambda rows, kind, acted: rows.select(
        "film_id", F.col(f"{kind}_id").alias("person_id"), F.nullif(trim_space(F.col(f"{kind}_name")), F.lit("")).alias("name"),
        F.lit(acted).alias("acted"), F.lit(1 - acted).alias("directed"),
    )
    credits = role(cast, "cast", 1).unionByName(role(directors, "director", 0)).filter("person_id IS NOT NULL")
    names = credits.groupBy("person_id").agg(F.max("name").alias("person_name"))
    parts = credits.groupBy("person_id", "film_id").agg(F.max("acted").alias("acted"), F.max("directed").alias("directed"))
    films = catalog_snapshot(catalog).select(
        "film_id", F.year("release_date").alias("year"), "budget", "revenue", "vote_average",
        ((F.col("revenue") > 0) & (F.col("budget") >= LEAST_BUDGET)).alias("earned"),
    )
    money = lambda column: F.coalesce(F.sum(F.when(F.col("earned"), F.col(column))), F.lit(0))
    people = parts.join(films, "film_id").groupBy("person_id").agg(
        F.count("*").alias("films"), F.sum("acted").cast("bigint").alias("acted_films"),
        F.sum("directed").cast("bigint").alias("directed_films"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_if("earned").alias("roi_films"), money("budget").alias("total_budget"), money("revenue").alias("total_revenue"),
        F.avg("vote_average").alias("avg_rating"),
    )
    return people.join(names, "person_id").select(
        "person_id", "person_name", "films", "acted_films", "directed_films", "first_year", "last_year", "roi_films",
        "total_budget", "total_revenue",
        F.when(F.col("roi_films") > 0, F.col("total_revenue") / F.col("total_budget")).alias("roi"), "avg_rating",
    )
