"""The check of the source tables before analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import audit
from cinelake.plans.outputs import publish_tables
from cinelake.sources.lake import intermediates
from cinelake.sources.tables import read_table


def audit_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Count the rows that break each rule; write a clean copy and a quarantine of every table.

    The run holds `clean_<table>`, `failing_<table>` and `report`, which is
    returned. The source tables stay as they are.
    """
    catalog, accounts = read_table(spark, source_dir, "film_catalog"), read_table(spark, source_dir, "accounts")
    outputs, counts = {}, []
    with intermediates(spark, root) as keep:
        for table in [*audit.FILM_TABLES, "film_catalog"]:
            checked = keep(audit.check_table(table, read_table(spark, source_dir, table), catalog, accounts))
            outputs[f"clean_{table}"] = audit.clean_rows(table, checked)
            outputs[f"failing_{table}"] = audit.failing_rows(table, checked)
            counts.append(audit.rule_counts(table, checked))
        outputs["report"] = reduce(DataFrame.unionByName, counts)
        return publish_tables(spark, "audit_source_tables", outputs, root)["report"]
