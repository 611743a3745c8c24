"""The graph's raw node and edge tables, built from the catalogue and community tables.

Ids are written as decimal text, genres as 'genre_<name>' and accounts as
'user_<id>'. The same number may be a film, a person and a company; the graph
build tells them apart by type and relation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import trim_space
from cinelake.operators.catalog import catalog_snapshot

# Votes at which a film is half as prominent as can be.
HALF_PROMINENCE_VOTES = 500


def _genre_names(genres: DataFrame) -> DataFrame:
    named = genres.select("film_id", trim_space(F.col("genre_name")).alias("genre_name"))
    return named.filter(F.col("genre_name") != "")


def _named(rows: DataFrame, node_type: str) -> DataFrame:
    """One node per id of (id, name) rows, labelled with the greatest non-blank trimmed name."""
    name = trim_space(F.col("name"))
    return rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.when(name != "", name)).alias("label")
    ).select(F.col("id").cast("string").alias("node_id"), "label", F.lit(node_type).alias("node_type"))


def assemble_nodes(
    catalog: DataFrame, genres: DataFrame, cast: DataFrame, directors: DataFrame, companies: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """One node per film, person, company, genre and account.

    A film's size grows from 0 to 1 with its votes. Rows without an id give no node.
    """
    votes = F.greatest(F.coalesce(F.col("vote_count"), F.lit(0)), F.lit(0)).cast("double")
    films = catalog_snapshot(
        catalog.select("film_id", "title", "release_date", "vote_average", "vote_count")
    ).filter(F.col("film_id").isNotNull()).select(
        F.col("film_id").cast("string").alias("node_id"), F.col("title").alias("label"),
        F.lit("Movie").alias("node_type"), (votes / (votes + HALF_PROMINENCE_VOTES)).alias("size_score"),
        F.coalesce(F.lpad(F.year("release_date").cast("string"), 4, "0"), F.lit("")).alias("year"),
        F.coalesce(F.col("vote_average").cast("string"), F.lit("")).alias("vote_average"),
    )
    people = cast.select(F.col("cast_id").alias("id"), F.col("cast_name").alias("name")).unionByName(
        directors.select(F.col("director_id").alias("id"), F.col("director_name").alias("name"))
    )
    studios = companies.select(F.col("company_id").alias("id"), F.col("company_name").alias("name"))
    genre_nodes = _genre_names(genres).select("genre_name").distinct().select(
        F.concat(F.lit("genre_"), "genre_name").alias("node_id"), F.col("genre_name").alias("label"),
        F.lit("Genre").alias("node_type"),
    )
    users = accounts.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max(F.coalesce("nickname", "username")).alias("label")
    ).select(F.concat(F.lit("user_"), F.col("account_id").cast("string")).alias("node_id"), "label",
             F.lit("User").alias("node_type"))
    others = reduce(DataFrame.unionByName,
                    [_named(people, "Person"), _named(studios, "Company"), genre_nodes, users])
    plain = others.select("*", F.lit(0.0).alias("size_score"), F.lit("").alias("year"),
                          F.lit("").alias("vote_average"))
    return films.unionByName(plain).withColumn("seq", F.monotonically_increasing_id())


def _edge(source: Column, target: Column, rel: str, weight: Column, desc: Column) -> list[Column]:
    return [source.cast("string").alias("source"), target.cast("string").alias("target"), F.lit(rel).alias("rel"),
            weight.alias("weight"), desc.cast("string").alias("edge_desc")]


def assemble_edges(
    catalog: DataFrame, genres: DataFrame, cast: DataFrame, directors: DataFrame, companies: DataFrame,
    reviews: DataFrame, accounts: DataFrame,
) -> DataFrame:
    """Credits, producers, genres and ratings between the nodes of `assemble_nodes`.

    Several roles of a person in one film are parallel edges. An edge whose film
    or account does not exist is left out, as is a review without a rating.
    """
    film_ids = catalog.select("film_id").distinct()
    one, nothing, film = F.lit(1.0), F.lit(None), F.col("film_id")

    def of_known_films(rows: DataFrame, *columns: str) -> DataFrame:
        present = rows.select("film_id", *columns).filter(F.col(columns[0]).isNotNull())
        return present.distinct().join(film_ids, "film_id", "left_semi")

    rated = (
        reviews.select("review_id", "film_id", "account_id", "rating", "sentiment")
        .filter(F.col("rating").isNotNull() & ~F.isnan("rating"))
        .dropDuplicates(["review_id"])
        .join(film_ids, "film_id", "left_semi")
        .join(accounts.select("account_id"), "account_id", "left_semi")
    )
    return reduce(DataFrame.unionByName, [
        of_known_films(cast, "cast_id", "character_name").select(
            *_edge(F.col("cast_id"), film, "ACTED_IN", one, F.col("character_name"))),
        of_known_films(directors, "director_id").select(
            *_edge(F.col("director_id"), film, "DIRECTED", one, nothing)),
        of_known_films(companies, "company_id").select(
            *_edge(film, F.col("company_id"), "PRODUCED_BY", one, nothing)),
        of_known_films(_genre_names(genres), "genre_name").select(
            *_edge(film, F.concat(F.lit("genre_"), "genre_name"), "HAS_GENRE", one, nothing)),
        rated.select(*_edge(F.concat(F.lit("user_"), F.col("account_id").cast("string")), film, "RATED",
                            F.col("rating") / 10, F.col("sentiment"))),
    ])
