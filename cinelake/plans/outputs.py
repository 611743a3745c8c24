"""Writing a job's result tables as one committed run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.lake import commit, new_location, write_parquet


def publish_tables(
    spark: SparkSession, job: str, tables: dict[str, DataFrame], root: str | None = None
) -> dict[str, DataFrame]:
    """Write each table under one new run folder, then commit the run.

    The tables are written as concurrent Spark jobs, so the scheduler can fill
    the cluster with tasks of one table while another's small stages finish.
    The run is committed only after every write succeeded; a failed write
    leaves an uncommitted folder that readers never see.

    Returns the tables read back from the written files, which also cuts the
    lineage: later steps start from files, not from the recomputed plan.
    """
    location = new_location(spark, job, root)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        writes = [pool.submit(write_parquet, df, f"{location}/{name}") for name, df in tables.items()]
    for done in writes:
        done.result()
    commit(spark, job, location, root)
    return {name: spark.read.parquet(f"{location}/{name}") for name in tables}
