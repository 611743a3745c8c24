"""Dashboard figures and summary tables over the catalogue.

The summaries (genre distribution, rating distribution, ROI top list) have one
row per genre, per rating bucket or per listed film, so their final ranking
windows run over a handful of rows. The heavy part, the catalogue scan and
the per-film snapshot, is an ordinary partial-plus-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import half_up, jround, trim_space
from cinelake.operators.catalog import catalog_snapshot, widen
from cinelake.operators.ranking import rank_all, top_ranked


def global_metrics(catalog: DataFrame) -> DataFrame:
    """Headline figures over raw rows with revenue > 0 and budget > 0; repeats count."""
    return (
        catalog.filter((F.col("revenue") > 0) & (F.col("budget") > 0))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("budget").alias("total_budget"),
            half_up(F.avg("vote_average"), 2).alias("avg_rating"),
        )
    )


def genre_distribution(genres: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct films per trimmed, non-blank genre name, largest first.

    Spark plans the distinct count as a partial dedup of (genre, film) pairs
    before the shuffle, so a genre covering a large share of films does not
    pile its raw rows onto one task.
    """
    named = genres.select(trim_space(F.col("genre_name")).alias("genre_name"), "film_id")
    counts = (
        named.filter(F.col("genre_name").isNotNull() & (F.col("genre_name") != ""))
        .groupBy("genre_name")
        .agg(F.count_distinct("film_id").alias("movie_count"))
    )
    ranked = rank_all(counts, [F.col("movie_count").desc(), F.col("genre_name").asc()])
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked.select("rank", "genre_name", "movie_count")


def rating_distribution(catalog: DataFrame) -> DataFrame:
    """Films of the snapshot per unit rating bucket '0-1' .. '9-10'; 10 falls in the last."""
    snap = catalog_snapshot(catalog.select("film_id", "vote_average"))
    bucket = F.least(F.floor("vote_average"), F.lit(9)).cast("int")
    return (
        snap.filter(F.col("vote_average").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .select(
            "bucket",
            F.format_string("%d-%d", F.col("bucket"), F.col("bucket") + 1).alias("rating_range"),
            "movie_count",
        )
    )


def language_summary(meta: DataFrame, lang: str | None = "en") -> DataFrame:
    """Row count, mean budget and total revenue for one language, or each language when None.

    NaN and infinities follow IEEE arithmetic, as in the warehouse.
    """
    rows = meta if lang is None else meta.filter(F.col("original_language") == F.lit(lang))
    return rows.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("budget").alias("avg_budget"),
        F.sum("revenue").alias("total_revenue"),
    )


def production_trends(catalog: DataFrame) -> DataFrame:
    """Raw rows per release year, with growth against the previous year present."""
    per_year = (
        catalog.filter(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    prev = F.lag("count").over(Window.orderBy("year"))
    growth = (F.col("count") - prev) / prev * 100
    return per_year.select(
        F.col("year").cast("int"),
        "count",
        F.when(prev.isNull(), F.lit(0.0)).otherwise(jround(growth, 1)).alias("growth"),
    )


def roi_ranking(
    catalog: DataFrame, limit: int = 10, min_budget: int = 10_000, basis: str = "gross"
) -> DataFrame:
    """Films of the snapshot ranked by return on budget.

    basis 'gross' is revenue / budget; 'net_pct' is profit / budget * 100.
    """
    if basis not in ("gross", "net_pct"):
        raise ValueError("basis is 'gross' or 'net_pct'")
    snap = catalog_snapshot(catalog.select("film_id", "budget", "revenue"))
    eligible = snap.filter((F.col("revenue") > 0) & (F.col("budget") >= min_budget))
    rev, bud = F.col("revenue").cast("double"), F.col("budget").cast("double")
    roi = rev / bud if basis == "gross" else (rev - bud) / bud * 100
    scored = eligible.select(
        "film_id", "budget", "revenue", (F.col("revenue") - F.col("budget")).alias("profit"), roi.alias("roi_ratio"),
    )
    top = top_ranked(scored, [F.col("roi_ratio").desc(), F.col("film_id").asc()], limit)
    shown = widen(catalog.select("film_id", "title", "poster_path"), top.select("film_id", "rank"))
    return top.join(shown.drop("film_id"), "rank").select("rank", "film_id", "title", "budget", "revenue", "profit", "roi_ratio",
                      "poster_path").orderBy("rank")
