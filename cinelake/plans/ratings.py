"""Jobs over the audience rating table and the film metadata copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.ratings import (
    monthly_rating_totals,
    rating_gap_extremes,
    rating_gaps,
    rating_totals,
    reviewer_gaps,
    reviews_against_audience,
)
from cinelake.plans.outputs import publish_tables
from cinelake.sources.lake import intermediates
from cinelake.sources.tables import read_table, read_tables


def totals_query(spark: SparkSession, source_dir: str, min_count: int = 5) -> DataFrame:
    """Rating sum and row count per film over the whole rating table."""
    return rating_totals(read_table(spark, source_dir, "audience_ratings"), min_count)


def gaps_query(spark: SparkSession, source_dir: str, min_count: int = 5) -> DataFrame:
    """Audience average on ten points beside the catalogue score, per film."""
    totals = totals_query(spark, source_dir, min_count)
    return rating_gaps(totals, read_table(spark, source_dir, "film_meta"))


def gap_extremes_job(
    spark: SparkSession,
    source_dir: str,
    limit: int = 12,
    min_count: int = 5,
    root: str | None = None,
) -> DataFrame:
    """The rating-comparison job: both extreme lists written as one table."""
    extremes = rating_gap_extremes(gaps_query(spark, source_dir, min_count), limit)
    return publish_tables(spark, "rating_gap_extremes", {"extremes": extremes}, root)["extremes"]


def monthly_totals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating sums and counts per film and month of rating."""
    return monthly_rating_totals(read_table(spark, source_dir, "audience_ratings"))


def reviews_against_audience_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Compare reviews with what the audience thought at the time; one run holds them and a row per reviewer."""
    reviews, ratings = read_tables(spark, source_dir, "film_reviews", "audience_ratings")
    with intermediates(spark, root) as keep:
        compared = keep(reviews_against_audience(reviews, ratings))
        return publish_tables(
            spark, "reviews_against_audience", {"reviews": compared, "reviewers": reviewer_gaps(compared)}, root
        )["reviews"]
