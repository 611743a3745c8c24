"""Where jobs write their outputs, and how a set of outputs becomes current.

Every run writes into a fresh folder, so a job that dies half-way never leaves
a mix of old and new files behind, and a rerun never appends to earlier output.
A run becomes current by adding one row to the job's commit log; readers take
the newest committed run. Several tables written by one run therefore switch
together.

The root folder is an argument, or the cluster's shared `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for job outputs and checkpoints.

    Order: the explicit argument, the session's `spark.checkpoint.dir`, the
    checkpoint folder already set on the context. Only a local-mode session
    without any of these gets a private folder of its own.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "no output folder: pass root= or set spark.checkpoint.dir to a shared folder"
        )
    own = tempfile.mkdtemp(prefix="cinelake-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder no earlier run has used."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{lake_root(spark, root)}/cinelake/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, location: str) -> None:
    df.write.mode("errorifexists").parquet(location)


def commit(spark: SparkSession, job: str, location: str, root: str | None = None) -> None:
    """Make a written run the current one by appending to the job's commit log."""
    log = f"{lake_root(spark, root)}/cinelake/{job}/_commits"
    row = spark.createDataFrame([(location,)], "location string").withColumn(
        "committed_at", F.current_timestamp()
    )
    row.coalesce(1).write.mode("append").parquet(log)


def current_location(spark: SparkSession, job: str, root: str | None = None) -> str | None:
    """The newest committed run of a job, or None before the first commit."""
    log = f"{lake_root(spark, root)}/cinelake/{job}/_commits"
    try:
        latest = (
            spark.read.parquet(log)
            .orderBy(F.col("committed_at").desc(), F.col("location").desc())
            .limit(1)
            .collect()
        )
    except AnalysisException:
        return None
    return latest[0]["location"] if latest else None


def materialize(df: DataFrame, root: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write a DataFrame that several later passes read, and read it back.

    The copy goes to the shared checkpoint folder as Parquet: one pass over
    the input (a reliable RDD checkpoint would compute it twice unless it were
    cached), a lost executor does not force the upstream plan to run again,
    and later reads still prune columns and push filters into the scan.
    The copy stays, unless this is called within `temporary_copies`.
    `options` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    location = f"{lake_root(spark, root)}/cinelake/_materialized/{uuid.uuid4().hex}"
    if (made := _copies.get()) is not None:
        made.append(location)
    df.write.options(**options or {}).mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[list[str]]:
    """Removes what `materialize` writes within the block when the block ends, whether it succeeds or fails.

    Operators that return a table still to be computed read their copies when it
    is, so write the result within the block:

        with temporary_copies(spark):
            near_duplicates(docs).write.parquet(path)

    Gives the list of folders to remove. Blocks may be nested; each removes its own.
    """
    made: list[str] = []
    outer = _copies.set(made)
    try:
        yield made
    finally:
        _copies.reset(outer)
        for folder in made:
            _remove(spark, folder)


@contextmanager
def intermediates(spark: SparkSession, root: str | None = None) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a `materialize` whose copies live until the block ends, whether it succeeds or fails.

    For jobs that write their results inside the block. Only the folder made
    here is removed, and those around it that were made for it and are empty.
    """
    base = lake_root(spark, root)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    around = [path(p) for p in (f"{base}/cinelake/_materialized", f"{base}/cinelake", base)]
    added = [p for p in around if not files.exists(p)]
    folder = f"{base}/cinelake/_materialized/{uuid.uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        location = f"{folder}/{uuid.uuid4().hex}"
        write_parquet(df, location)
        return spark.read.parquet(location)

    try:
        yield keep
    finally:
        _remove(spark, folder)
        for p in added:
            if files.exists(p) and not len(files.listStatus(p)):
                files.delete(p, False)
