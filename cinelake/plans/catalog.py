"""Catalogue jobs: the per-film snapshot, search, details and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import catalog as ops
from cinelake.operators.people import people_track_record
from cinelake.plans.outputs import publish_tables
from cinelake.sources.tables import read_table, read_tables


def snapshot_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Collapse the raw catalogue export to one row per film and write it as the current snapshot."""
    snap = ops.catalog_snapshot(read_table(spark, source_dir, "film_catalog"))
    return publish_tables(spark, "catalog_snapshot", {"films": snap}, root)["films"]


def filter_query(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    return ops.filter_films(catalog, genres, **filters)


def count_query(spark: SparkSession, source_dir: str, page_size: int = 20, **filters) -> DataFrame:
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    return ops.count_films(catalog, genres, page_size, **filters)


def search_query(
    spark: SparkSession,
    source_dir: str,
    order_by: str = "revenue",
    order_dir: str = "DESC",
    page: int = 1,
    page_size: int = 20,
    **filters,
) -> DataFrame:
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    return ops.search_films(catalog, genres, order_by, order_dir, page, page_size, **filters)


def details_query(spark: SparkSession, source_dir: str, ids: DataFrame | None = None) -> DataFrame:
    catalog, genres, directors, cast = read_tables(
        spark, source_dir, "film_catalog", "film_genres", "film_directors", "film_cast"
    )
    return ops.film_details(catalog, genres, directors, cast, ids)


def genres_query(spark: SparkSession, source_dir: str, clean: bool = False) -> DataFrame:
    return ops.list_genres(read_table(spark, source_dir, "film_genres"), clean)


def top_grossing_query(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    return ops.top_grossing_films(catalog, genres, limit)


def top_rated_query(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    return ops.top_rated_films(catalog, genres, limit)


def track_record_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every actor's and director's films with their money and ratings."""
    return people_track_record(*read_tables(spark, source_dir, "film_catalog", "film_cast", "film_directors"))
