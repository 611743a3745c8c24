"""Community jobs over accounts and written reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import community as ops
from cinelake.sources.tables import read_table, read_tables


def filter_accounts_query(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return ops.filter_accounts(read_table(spark, source_dir, "accounts"), **filters)


def lookup_accounts_query(
    spark: SparkSession, source_dir: str, keys: DataFrame | None = None, by: str = "id"
) -> DataFrame:
    """Profiles for a key table; by default the authors named by the review table."""
    accounts = read_table(spark, source_dir, "accounts")
    if keys is None:
        reviews = read_table(spark, source_dir, "film_reviews")
        keys = reviews.select("account_id") if by == "id" else accounts.select("username")
    return ops.lookup_accounts(accounts, keys, by)


def count_accounts_query(spark: SparkSession, source_dir: str, page_size: int = 20, **filters) -> DataFrame:
    return ops.count_accounts(read_table(spark, source_dir, "accounts"), page_size, **filters)


def search_accounts_query(
    spark: SparkSession, source_dir: str, page: int = 1, page_size: int = 20, **filters
) -> DataFrame:
    return ops.search_accounts(read_table(spark, source_dir, "accounts"), page, page_size, **filters)


def accounts_by_cursor_query(
    spark: SparkSession, source_dir: str, last_id: int | None = None, page_size: int = 20
) -> DataFrame:
    """Keyset page below `last_id`; without one, the first page (below every id)."""
    accounts = read_table(spark, source_dir, "accounts")
    if last_id is None:
        last_id = 2**63 - 1
    return ops.accounts_by_cursor(accounts, last_id, page_size)


def _inputs(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return read_tables(spark, source_dir, "film_reviews", "accounts", "film_catalog")


def enrich_reviews_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.enrich_reviews(*_inputs(spark, source_dir))


def review_cards_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.review_cards(enrich_reviews_query(spark, source_dir))


def review_stats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    reviews, catalog = read_tables(spark, source_dir, "film_reviews", "film_catalog")
    return ops.review_stats_by_film(reviews, catalog)


def review_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    reviews, accounts = read_tables(spark, source_dir, "film_reviews", "accounts")
    return ops.review_counts_by_account(reviews, accounts)


def reviews_by_film_query(spark: SparkSession, source_dir: str, page: int = 1, page_size: int = 10) -> DataFrame:
    return ops.reviews_by_film(*_inputs(spark, source_dir), page, page_size)


def reviews_by_account_query(spark: SparkSession, source_dir: str, page: int = 1, page_size: int = 10) -> DataFrame:
    return ops.reviews_by_account(*_inputs(spark, source_dir), page, page_size)


def latest_reviews_query(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    return ops.latest_reviews(*_inputs(spark, source_dir), limit)


def hot_reviews_query(spark: SparkSession, source_dir: str, limit: int = 5) -> DataFrame:
    return ops.hot_reviews(*_inputs(spark, source_dir), limit)


def sentiment_mix_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, the split of its reviews across sentiments."""
    return ops.review_sentiment_mix(read_table(spark, source_dir, "film_reviews"))
