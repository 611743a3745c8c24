"""Source table checks: broken references, repeated rows and impossible ratings.

Equal rows are first folded into one row with its number of copies. That
combines map-side, so a row delivered millions of times reaches no task as
millions of rows, and every rule is then tested once per distinct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Tables that name catalogue films.
FILM_TABLES = ["film_genres", "film_cast", "film_directors", "film_companies", "audience_ratings", "film_reviews"]

# Rating column of a table with its allowed range, bounds included.
RATING_RANGES = {
    "audience_ratings": ("rating", 0.5, 5.0),
    "film_reviews": ("rating", 0.0, 10.0),
    "film_catalog": ("vote_average", 0.0, 10.0),
}


def rules_of(table: str) -> list[str]:
    """The rules that apply to a table."""
    rules = ["unknown_film"] if table in FILM_TABLES else []
    if table == "film_reviews":
        rules.append("unknown_account")
    rules.append("repeated_row")
    if table in RATING_RANGES:
        rules.append("bad_rating")
    return rules


def _folded(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies; null equals null and NaN equals NaN.

    Grouping turns -0.0 into 0.0, so doubles are taken from a stored row.
    """
    doubles = [f.name for f in rows.schema.fields if isinstance(f.dataType, DoubleType)]
    stored = [F.first(c).alias(f"_stored_{c}") for c in doubles]
    grouped = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"), *stored)
    return grouped.select(
        *[F.col(f"_stored_{c}").alias(c) if c in doubles else F.col(c) for c in rows.columns], "_copies"
    )


def _bad_rating(table: str) -> Column:
    name, low, high = RATING_RANGES[table]
    value = F.col(name)
    return F.coalesce(F.isnan(value) | (value < low) | (value > high), F.lit(False))


def _marked_unknown(rows: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Rows with a flag that is true where `key` is missing from `known`; a null key names nothing."""
    ids = known.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    return rows.join(ids, key, "left").withColumn(flag, F.col("_known").isNull()).drop("_known")


def check_table(table: str, rows: DataFrame, catalog: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct rows of a table with `_failed`, the number of copies failing each rule.

    Of equal rows, all but one fail 'repeated_row'; any other rule fails all copies.
    """
    marked = _folded(rows)
    flags = {"repeated_row": F.col("_copies") - 1}
    rules = rules_of(table)
    if "unknown_film" in rules:
        marked = _marked_unknown(marked, catalog, "film_id", "_unknown_film")
        flags["unknown_film"] = F.when(F.col("_unknown_film"), F.col("_copies")).otherwise(0)
    if "unknown_account" in rules:
        marked = _marked_unknown(marked, accounts, "account_id", "_unknown_account")
        flags["unknown_account"] = F.when(F.col("_unknown_account"), F.col("_copies")).otherwise(0)
    if "bad_rating" in rules:
        flags["bad_rating"] = F.when(_bad_rating(table), F.col("_copies")).otherwise(0)
    failed = F.struct(*[flags[rule].cast("bigint").alias(rule) for rule in rules])
    return marked.select(*rows.columns, "_copies", failed.alias("_failed"))


def clean_rows(table: str, checked: DataFrame) -> DataFrame:
    """One copy of each row that fails no rule but repetition."""
    passes = F.lit(True)
    for rule in rules_of(table):
        if rule != "repeated_row":
            passes = passes & (F.col(f"_failed.{rule}") == 0)
    return checked.filter(passes).drop("_copies", "_failed")


def failing_rows(table: str, checked: DataFrame) -> DataFrame:
    """Failing rows with the rule they break and how many equal rows break it."""
    broken = F.array(*[
        F.struct(F.lit(rule).alias("broken_rule"), F.col(f"_failed.{rule}").alias("failing_copies"))
        for rule in rules_of(table)
    ])
    rows = [c for c in checked.columns if c not in ("_copies", "_failed")]
    return checked.select(*rows, F.inline(broken)).filter(F.col("failing_copies") > 0)


def rule_counts(table: str, checked: DataFrame) -> DataFrame:
    """One row per rule of the table: rows checked and rows failing."""
    rules = rules_of(table)
    total = F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_checked")
    sums = checked.agg(total, *[F.coalesce(F.sum(f"_failed.{r}"), F.lit(0)).alias(r) for r in rules])
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows_failed")) for r in rules])
    return sums.select("rows_checked", F.inline(per_rule)).select(
        F.lit(table).alias("table_name"), "rule", "rows_checked", "rows_failed"
    )
