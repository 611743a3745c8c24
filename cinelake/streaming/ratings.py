"""Per-film rating sums and counts kept current while rating events stream in.

The running totals live in Spark's state store, keyed by film; each trigger
emits only the films whose totals changed (update mode), already filtered to
films with at least `min_count` rows. Counts never fall, so a film once
written stays valid. No watermark is set: late events still count, which
means the state holds one small row per film for the life of the query.
Progress and state are checkpointed, so a restart resumes without losing or
double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.sources.schemas import AUDIENCE_RATINGS
from cinelake.streaming.upserts import batch_writer, compact, current_rows

TOTALS_SCHEMA = "film_id bigint, rating_sum double, rating_count bigint"


def start_rating_totals(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    min_count: int = 5,
    file_pattern: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over rating files appearing under `source_path`."""
    if not 1 <= min_count <= 10_000:
        raise ValueError("min_count must lie in 1..10000")
    reader = spark.readStream.schema(AUDIENCE_RATINGS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = (
        reader.parquet(source_path)
        .groupBy("film_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
        .filter(F.col("rating_count") >= min_count)
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(batch_writer(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rating_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The output table: one row per film with at least min_count rating rows."""
    return current_rows(spark, output_path, ["film_id"], _schema(spark))


def compact_rating_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Fold the stored batches into one row per film and return them: film_id, event_count, rating_sum."""
    compact(spark, output_path, ["film_id"], _schema(spark))
    rows = current_rating_totals(spark, output_path)
    return rows.select("film_id", F.col("rating_count").alias("event_count"), "rating_sum")


def _schema(spark: SparkSession) -> StructType:
    return spark.createDataFrame([], TOTALS_SCHEMA).schema
