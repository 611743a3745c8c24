"""Return-versus-rating quadrants: eligible films, the two medians, four classes.

The medians are two numbers; they are computed exactly (see `quantiles`) and
applied to the points as literals, so labelling is a plain projection with no
join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.meta import clean_film_meta, genres_by_film
from cinelake.operators.quantiles import exact_median
from cinelake.functions import trim_space

POINT_COLUMNS = ["film_id", "title", "year", "vote_average", "vote_count", "budget", "revenue",
                 "roi", "roi_log", "genres"]

MIN_BUDGET = 10_000


def _clamp(value: int, lo: int, hi: int) -> int:
    return max(lo, min(hi, int(value)))


def quadrant_points(
    meta: DataFrame,
    genres: DataFrame,
    year_from: int = 1980,
    year_to: int = 2020,
    genre: str | None = None,
    min_votes: int = 30,
) -> DataFrame:
    """Cleaned film_meta rows eligible for the chart, with ROI, log ROI and genres.

    Years clamp to 1900-2035 (never swapped) and votes to 0-1,000,000. Raw
    bounds on vote_count, budget and revenue are applied before cleaning so
    they reach the scan; any row that passes after cleaning also passes them.
    """
    year_from, year_to = _clamp(year_from, 1900, 2035), _clamp(year_to, 1900, 2035)
    min_votes = _clamp(min_votes, 0, 1_000_000)
    raw = meta.filter((F.col("budget") >= MIN_BUDGET) & (F.col("revenue") > 0))
    if min_votes > 0:
        raw = raw.filter(F.col("vote_count") >= min_votes)
    clean = clean_film_meta(raw).filter(
        F.col("year").isNotNull()
        & F.col("year").between(year_from, year_to)
        & (F.col("vote_count") >= min_votes)
        & (F.col("budget") >= MIN_BUDGET)
        & (F.col("revenue") > 0)
    )
    by_film = genres_by_film(genres).select(
        F.col("film_id").cast("string").alias("film_id"), "genres"
    )
    points = clean.join(by_film, "film_id", "left").withColumn(
        "genres", F.coalesce(F.col("genres"), F.array().cast("array<string>"))
    )
    wanted = (genre or "").strip()
    if wanted:
        points = points.filter(F.array_contains("genres", F.lit(wanted)))
    roi = F.col("revenue") / F.col("budget")
    return points.select(
        "film_id", "title", "year", "vote_average", "vote_count", "budget", "revenue",
        roi.alias("roi"),
        F.log10(F.greatest(roi, F.lit(0.01))).alias("roi_log"),
        "genres",
    )


def quadrant_medians(points: DataFrame) -> DataFrame:
    """Exact medians of roi_log and vote_average over the points; 0.0 for no points."""
    spark = points.sparkSession
    n = points.count()
    roi_median = exact_median(points, "roi_log", n)
    vote_median = exact_median(points, "vote_average", n)
    return spark.createDataFrame(
        [(n, roi_median, vote_median)], "n bigint, roi_log_median double, vote_median double"
    )


def quadrant_medians_approx(points: DataFrame, eps: float = 0.01) -> DataFrame:
    """Medians within a rank error of eps * n, from one sketch pass; n is exact."""
    if not 0 < eps < 0.5:
        raise ValueError("eps must lie in (0, 0.5)")
    accuracy = max(1_000, int(2 / eps) + 1)
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.percentile_approx("roi_log", 0.5, accuracy), F.lit(0.0)).alias("roi_log_median"),
        F.coalesce(F.percentile_approx("vote_average", 0.5, accuracy), F.lit(0.0)).alias("vote_median"),
    )


def quadrant_labels(points: DataFrame, roi_log_median: float, vote_median: float) -> DataFrame:
    """Each point with its class; a value equal to the median counts as high."""
    hi_return = F.col("roi_log") >= F.lit(roi_log_median)
    hi_rating = F.col("vote_average") >= F.lit(vote_median)
    quadrant = (
        F.when(hi_return & hi_rating, "high_return_high_rating")
        .when(hi_rating, "low_return_high_rating")
        .when(hi_return, "high_return_low_rating")
        .otherwise("low_return_low_rating")
    )
    return points.select(*POINT_COLUMNS, quadrant.alias("quadrant"))


def genre_options(genres: DataFrame) -> DataFrame:
    """Every distinct trimmed non-blank genre name, in code-point order."""
    names = genres.select(trim_space(F.col("genre_name")).alias("genre_name"))
    return names.filter(F.col("genre_name") != "").distinct().orderBy("genre_name")
