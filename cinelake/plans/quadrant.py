"""Jobs of the return-versus-rating quadrant chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import meta, quadrant
from cinelake.plans.outputs import publish_tables
from cinelake.sources.lake import materialize
from cinelake.sources.tables import read_table, read_tables


def _points(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    film_meta, genres = read_tables(spark, source_dir, "film_meta", "film_genres")
    return quadrant.quadrant_points(film_meta, genres, **params)


def clean_meta_query(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = meta.clean_film_meta(read_table(spark, source_dir, "film_meta"))
    return cleaned.drop("loaded_at")


def genres_by_film_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return meta.genres_by_film(read_table(spark, source_dir, "film_genres"))


def points_query(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    return _points(spark, source_dir, **params)


def medians_query(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    return quadrant.quadrant_medians(materialize(_points(spark, source_dir, **params)))


def medians_approx_query(spark: SparkSession, source_dir: str, eps: float = 0.01, **params) -> DataFrame:
    return quadrant.quadrant_medians_approx(_points(spark, source_dir, **params), eps)


def labels_query(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    points = materialize(_points(spark, source_dir, **params))
    med = quadrant.quadrant_medians(points).first()
    return quadrant.quadrant_labels(points, med["roi_log_median"], med["vote_median"])


def quadrant_job(spark: SparkSession, source_dir: str, root: str | None = None, **params) -> DataFrame:
    """Labelled points, the one-row medians and the genre options, written as one run."""
    film_meta, genres = read_tables(spark, source_dir, "film_meta", "film_genres")
    points = materialize(quadrant.quadrant_points(film_meta, genres, **params))
    medians = quadrant.quadrant_medians(points)
    med = medians.first()
    labelled = quadrant.quadrant_labels(points, med["roi_log_median"], med["vote_median"])
    written = publish_tables(
        spark,
        "box_office_quadrant",
        {"points": labelled, "medians": medians, "genre_options": quadrant.genre_options(genres)},
        root,
    )
    return written["points"]
