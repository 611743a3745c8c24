"""Streaming jobs run over a folder of source tables until every file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.lake import new_location
from cinelake.streaming import ratings, reviews


def _files(source_dir: str, table: str) -> str:
    """A pattern for just this table, which a stream reads whether it is a file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{table}[.]parquet"


def rating_totals_stream_job(
    spark: SparkSession, source_dir: str, min_count: int = 5, root: str | None = None
) -> DataFrame:
    """Stream the folder's rating files into a per-film totals table and return it."""
    location = new_location(spark, "rating_totals_stream", root)
    query = ratings.start_rating_totals(
        spark, _files(source_dir, "audience_ratings"), f"{location}/totals", f"{location}/checkpoint", min_count,
    )
    query.awaitTermination()
    return ratings.current_rating_totals(spark, f"{location}/totals")


def review_stats_stream_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the folder's review files into a per-film review statistics table and return it."""
    location = new_location(spark, "review_stats_stream", root)
    query = reviews.start_review_stats(
        spark, _files(source_dir, "film_reviews"), f"{location}/stats", f"{location}/checkpoint",
    )
    query.awaitTermination()
    return reviews.current_review_stats(spark, f"{location}/stats")


def compact_outputs_job(spark: SparkSession, totals_path: str, stats_path: str) -> DataFrame:
    """Fold what both streams have stored into one current row per film, and return the rows.

    Run it at any time, also while the streams go on.
    """
    outputs = {
        "audience_ratings": ratings.compact_rating_totals(spark, totals_path),
        "film_reviews": reviews.compact_review_stats(spark, stats_path),
    }
    parts = [df.select(F.lit(table).alias("stream_table"), "*") for table, df in outputs.items()]
    return parts[0].unionByName(parts[1])
