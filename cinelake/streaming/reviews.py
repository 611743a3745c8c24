"""Per-film review counts and mean ratings kept current as reviews stream in.

Re-delivered copies of a review are dropped across batches by a streaming
deduplication on review_id; no watermark is set, because a copy may arrive at
any later time and late reviews still count. The dedup state therefore keeps
every review id seen (a state store backed by RocksDB keeps that off the JVM
heap). Per-film sums and counts follow in the same query, and changed films
are upserted each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.functions import half_up
from cinelake.sources.schemas import FILM_REVIEWS
from cinelake.streaming.upserts import batch_writer, compact, current_rows

STATS_SCHEMA = "film_id bigint, review_count bigint, avg_rating double, rating_sum double"


def start_review_stats(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over review files appearing under `source_path`."""
    reader = spark.readStream.schema(FILM_REVIEWS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stats = (
        reader.parquet(source_path)
        .dropDuplicates(["review_id"])
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
        .select(
            "film_id",
            "review_count",
            F.when(F.col("rated") > 0, half_up(F.col("rating_sum") / F.col("rated"), 2))
            .otherwise(F.lit(0.0)).alias("avg_rating"),
            "rating_sum",
        )
    )
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(batch_writer(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_review_stats(spark: SparkSession, output_path: str) -> DataFrame:
    """The output table: one row per film with at least one review."""
    return current_rows(spark, output_path, ["film_id"], _schema(spark)).drop("rating_sum")


def compact_review_stats(spark: SparkSession, output_path: str) -> DataFrame:
    """Fold the stored batches into one row per film and return them: film_id, event_count, rating_sum."""
    compact(spark, output_path, ["film_id"], _schema(spark))
    rows = current_rows(spark, output_path, ["film_id"], _schema(spark))
    return rows.select("film_id", F.col("review_count").alias("event_count"), "rating_sum")


def _schema(spark: SparkSession) -> StructType:
    return spark.createDataFrame([], STATS_SCHEMA).schema
