"""Dashboard jobs: headline figures, summary tables and per-film serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators import catalog as cat
from cinelake.operators import community as com
from cinelake.operators import dashboard as ops
from cinelake.operators import serving
from cinelake.operators.graph import kg_from_catalog
from cinelake.plans.outputs import publish_tables
from cinelake.sources.schemas import FILM_META
from cinelake.sources.tables import read_table, read_tables, table_path
from cinelake.sources.warehouse import read_warehouse_table, register_parquet_table


def metrics_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.global_metrics(read_table(spark, source_dir, "film_catalog"))


def genre_distribution_query(spark: SparkSession, source_dir: str, limit: int | None = None) -> DataFrame:
    return ops.genre_distribution(read_table(spark, source_dir, "film_genres"), limit)


def rating_distribution_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.rating_distribution(read_table(spark, source_dir, "film_catalog"))


def language_query(
    spark: SparkSession, source_dir: str, lang: str | None = "en", table: str | None = None
) -> DataFrame:
    """Language slice of a warehouse film table by name, by default of the folder's film_meta."""
    if table is None:
        table = "cinelake_film_meta"
        register_parquet_table(spark, table, table_path(source_dir, "film_meta"))
    return ops.language_summary(read_warehouse_table(spark, table, FILM_META), lang)


def trends_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.production_trends(read_table(spark, source_dir, "film_catalog"))


def roi_query(
    spark: SparkSession, source_dir: str, limit: int = 10, min_budget: int = 10_000,
    basis: str = "gross",
) -> DataFrame:
    return ops.roi_ranking(read_table(spark, source_dir, "film_catalog"), limit, min_budget, basis)


def summaries_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the three precomputed dashboard tables together and report their row counts."""
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    written = publish_tables(
        spark,
        "dashboard_summaries",
        {
            "genre_distribution": ops.genre_distribution(genres),
            "rating_distribution": ops.rating_distribution(catalog),
            "roi_ranking": ops.roi_ranking(catalog),
        },
        root,
    )
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("summary"), "row_count")
        for name, df in written.items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def cards_query(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, genres, directors = read_tables(
        spark, source_dir, "film_catalog", "film_genres", "film_directors"
    )
    return serving.film_cards(catalog, genres, directors)


def posters_query(spark: SparkSession, source_dir: str, size: str = "w500") -> DataFrame:
    return serving.poster_urls(read_table(spark, source_dir, "film_catalog"), size)


def financial_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.financial_breakdown(read_table(spark, source_dir, "film_catalog"))


def trajectory_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.revenue_trajectory(read_table(spark, source_dir, "film_catalog"))


def keyword_tags_query(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    catalog, genres = read_tables(spark, source_dir, "film_catalog", "film_genres")
    return serving.keyword_tags(catalog, genres, limit)


def _section(name: str, df: DataFrame, rank) -> DataFrame:
    """One bundle section: (section, rank, item) with the row as a JSON object."""
    cols = [c for c in df.columns if c != "rank"]
    return df.select(
        F.lit(name).alias("section"),
        rank.cast("int").alias("rank"),
        F.to_json(F.struct(*cols)).alias("item"),
    )


def bundle_query(spark: SparkSession, source_dir: str, genre_limit: int = 8) -> DataFrame:
    """The one-call dashboard payload as rows (section, rank, item).

    Sections: hero (the top-grossing film's card), keywords, financials and
    trajectory of the hero, its star graph, production trends, genre share,
    the five latest review cards and six discovery tiles (top-rated films).
    The hero and the tiles, seven ids at most, are found first. Per-film sections
    then read only those films: the ids stand in filters that reach the scans.
    """
    catalog, genres, directors, reviews, accounts = read_tables(
        spark, source_dir, "film_catalog", "film_genres", "film_directors", "film_reviews", "accounts"
    )
    hero = [r.film_id for r in cat.top_grossing_films(catalog, genres, 1).select("film_id").collect()]
    tiles = [r.film_id for r in cat.top_rated_films(catalog, genres, 6).orderBy("rank").select("film_id").collect()]

    def of(ids: list[int]) -> list[DataFrame]:
        return [table.filter(F.col("film_id").isin(ids)) for table in (catalog, genres, directors)]

    hero_rows, hero_genres, hero_directors = of(hero)
    details = (
        cat.catalog_snapshot(hero_rows.select("film_id", "title"))
        .join(cat.joined_names(hero_genres, "genre_name", "genres"), "film_id", "left")
        .join(cat.joined_names(hero_directors, "director_name", "directors"), "film_id", "left")
    )
    place = F.array_position(F.array(*map(F.lit, tiles)).cast("array<bigint>"), F.col("film_id"))
    latest = com.latest_reviews(reviews, accounts, catalog, 5)
    cards = com.review_cards(latest.withColumn("updated_at", F.lit(None).cast("timestamp_ntz")))
    trends = ops.production_trends(catalog)
    sections = [
        _section("hero", serving.film_cards(hero_rows, hero_genres, hero_directors), F.lit(1)),
        _section("keywords", serving.keyword_tags(hero_rows, hero_genres), F.col("position") + 1),
        _section("financials", serving.financial_breakdown(hero_rows), F.lit(1)),
        _section("trajectory", serving.revenue_trajectory(hero_rows), F.col("day") / 10 + 1),
        _section("star_graph", kg_from_catalog(details), F.col("position") + 1),
        _section("trends", trends, F.row_number().over(Window.orderBy("year"))),
        _section("genres", ops.genre_distribution(genres, genre_limit), F.col("rank")),
        _section("latest_reviews", cards.join(latest.select("review_id", "rank"), "review_id"),
                 F.col("rank")),
        _section("discovery", serving.film_cards(*of(tiles)), place),
    ]
    out = sections[0]
    for more in sections[1:]:
        out = out.unionByName(more)
    return out
