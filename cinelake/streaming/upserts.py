"""An upsert table fed by micro-batches, and its compaction.

Each micro-batch writes the rows it changed into a fresh folder and then enters
the folder in a log. Readers and compaction know batches by the log only, so one
that is still being written, or that Spark writes again after a failure, is
never seen in part. Rows hold totals, not differences.

`compact` folds the logged batches into one snapshot. Readers take the newest
logged snapshot and the batches after it. The log entry is written last: a
compaction that stops half-way leaves readers with what they had.

Folders are removed one compaction late, so a reader that began before the
newest one still finds its files, and only by the process that wrote them: the
stream removes its own batches, also if another job compacts them.
`unneeded_folders` lists what earlier processes left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Folders written by this process, the only ones that it may remove.
_written: set[str] = set()


def batch_writer(output_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that upserts the batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        location = f"{output_path}/_batches/{batch_id}-{uuid.uuid4().hex}"
        _write_own(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), location)
        _log(batch.sparkSession, f"{output_path}/_batch_log", location, batch_id)
        _remove_own(batch.sparkSession, output_path)

    return write


def _write_own(rows: DataFrame, folder: str) -> None:
    rows.write.mode("errorifexists").parquet(folder)
    _written.add(folder)


def _log(spark: SparkSession, log: str, location: str, upto: int) -> None:
    """One file with one row, which appears whole or not at all."""
    entry = spark.createDataFrame([(location, upto)], "location string, upto bigint")
    entry.coalesce(1).write.mode("append").parquet(log)


def _logged(spark: SparkSession, log: str) -> list[Row]:
    """Entries (location, upto), newest first."""
    try:
        return spark.read.parquet(log).orderBy(F.desc("upto"), "location").collect()
    except AnalysisException:
        return []


def unneeded_folders(spark: SparkSession, output_path: str) -> list[str]:
    """Batches and snapshots that the two newest snapshots have replaced, whether or not they are removed yet."""
    snapshots = _snapshots(spark, output_path)
    if len(snapshots) < 2:
        return []
    batches = _logged(spark, f"{output_path}/_batch_log")
    return [b["location"] for b in batches if b["upto"] <= snapshots[1]["upto"]] + [s["location"] for s in snapshots[2:]]


def _remove_own(spark: SparkSession, output_path: str) -> None:
    for folder in _written.intersection(unneeded_folders(spark, output_path)):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(folder)


def _snapshots(spark: SparkSession, output_path: str) -> list[Row]:
    """Logged snapshots, newest first; `upto` is the last batch folded in."""
    return _logged(spark, f"{output_path}/_snapshot_log")


def current_rows(
    spark: SparkSession, output_path: str, key: Sequence[str], schema: StructType, upto: int | None = None
) -> DataFrame:
    """The newest row per key across the snapshot and later batches (empty before the first batch).

    With `upto`, batches after that one are left out.
    """
    snapshots = _snapshots(spark, output_path)[:1]
    folded = snapshots[0]["upto"] if snapshots else -1
    # A batch that was written twice is logged twice, with the same rows.
    batches = {b["upto"]: b["location"] for b in _logged(spark, f"{output_path}/_batch_log")}
    later = [at for batch, at in batches.items() if batch > folded and (upto is None or batch <= upto)]
    locations = [s["location"] for s in snapshots] + later
    if not locations:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields]).add("batch_id", LongType())).parquet(*locations)
    names = [f.name for f in schema.fields]
    values = F.struct(*[n for n in names if n not in key])
    latest = rows.groupBy(*key).agg(F.max_by(values, F.col("batch_id")).alias("_row"))
    return latest.select(*key, "_row.*").select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact(spark: SparkSession, output_path: str, key: Sequence[str], schema: StructType) -> None:
    """Fold all batches so far into a new snapshot; does nothing if there are no new ones.

    Runs beside the stream: a batch that arrives meanwhile has a higher id and
    stays for the next compaction.
    """
    snapshots, batches = _snapshots(spark, output_path), _logged(spark, f"{output_path}/_batch_log")
    if not batches or (snapshots and batches[0]["upto"] <= snapshots[0]["upto"]):
        return
    newest = batches[0]["upto"]
    location = f"{output_path}/_snapshots/{uuid.uuid4().hex}"
    rows = current_rows(spark, output_path, key, schema, newest)
    _write_own(rows.withColumn("batch_id", F.lit(newest).cast("bigint")), location)
    _log(spark, f"{output_path}/_snapshot_log", location, newest)
    _remove_own(spark, output_path)
