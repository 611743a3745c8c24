"""Audience ratings against catalogue scores.

rating_totals -> rating_gaps -> rating_gap_extremes answers: which films do
audiences rate furthest above or below their catalogue score? The rating table
is the large fact table, so it is reduced to one row per film (with map-side
partial aggregation, which also absorbs a film that draws a large share of all
ratings) before it meets the film table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import half_up, is_finite, leading_year, trim_space


def _check_range(name: str, value: int, lo: int, hi: int) -> None:
    if not lo <= value <= hi:
        raise ValueError(f"{name} must lie in {lo}..{hi}, got {value}")


def rating_totals(ratings: DataFrame, min_count: int = 5) -> DataFrame:
    """Per film: sum of non-null ratings and count of rating rows, for films with enough rows.

    Null ratings and re-delivered rows add to the count, so sum / count is not
    the mean of the non-null ratings.
    """
    _check_range("min_count", min_count, 1, 10_000)
    return (
        ratings.groupBy("film_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
        .filter(F.col("rating_count") >= min_count)
    )


def latest_meta(meta: DataFrame) -> DataFrame:
    """One film_meta row per text id: the copy with the latest loaded_at.

    Other columns break exact loaded_at ties, so the pick is repeatable.
    """
    cols = [c for c in meta.columns if c not in ("film_id", "loaded_at")]
    newest = F.max(F.struct("loaded_at", *cols)).alias("row")
    return meta.groupBy("film_id").agg(newest).select("film_id", "row.*")


def rating_gaps(totals: DataFrame, meta: DataFrame) -> DataFrame:
    """Audience average on ten points next to the catalogue score, per film.

    Films match film_meta by exact text id; the latest meta copy decides, and a
    missing or non-finite catalogue score drops the film (a score of 0 stays).
    """
    scored = latest_meta(meta.select("film_id", "loaded_at", "title", "release_date", "vote_average"))
    scored = scored.filter(is_finite(F.col("vote_average")))
    rated = totals.filter(F.col("rating_sum").isNotNull()).select(
        F.col("film_id").cast("string").alias("film_id"), "rating_sum", "rating_count"
    )
    avg = F.col("rating_sum") / F.col("rating_count")
    title = trim_space(F.col("title"))
    return rated.join(scored, "film_id", "inner").select(
        "film_id",
        F.when(title.isNull() | (title == ""), F.col("film_id")).otherwise(title).alias("title"),
        leading_year(F.col("release_date")).alias("year"),
        half_up(avg, 3).alias("user_avg"),
        half_up(avg * 2, 2).alias("user_avg_on_ten"),
        half_up(F.col("vote_average"), 2).alias("tmdb_avg"),
        half_up(avg * 2 - F.col("vote_average"), 2).alias("delta"),
        "rating_count",
    )


def rating_gap_extremes(gaps: DataFrame, limit: int = 12) -> DataFrame:
    """The films rated furthest above ('higher') and below ('lower') their catalogue score.

    Uses the rounded delta, so a gap that rounds to 0.00 is on neither side.
    Both lists come from one pass: the size of the gap orders each side (delta
    descending above, ascending below), and the per-side rank filter lets each
    task keep only its best `limit` rows per side before the shuffle.
    """
    _check_range("limit", limit, 1, 50)
    delta = F.col("delta")
    signed = gaps.filter(delta != 0).withColumn(
        "side", F.when(delta > 0, F.lit("higher")).otherwise(F.lit("lower"))
    )
    order = [F.abs(delta).desc(), F.col("rating_count").desc(),
             F.col("film_id").try_cast("bigint").asc(), F.col("film_id").asc()]
    rank = F.row_number().over(Window.partitionBy("side").orderBy(*order)).cast("int")
    ranked = signed.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return ranked.select("side", "rank", "film_id", "title", "year", "user_avg", "user_avg_on_ten",
                         "tmdb_avg", "delta", "rating_count")


def monthly_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per film and calendar month of rated_at: rating sum and row count, for score trend lines.

    Late events land in the month they were rated in, not the month they
    arrived. A film with a large share of ratings costs one partial row per
    task and month, as in `rating_totals`.
    """
    month = F.trunc(F.to_date(F.col("rated_at")), "month").alias("month")
    return ratings.groupBy("film_id", month).agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )


def reviews_against_audience(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each review beside the audience average its film had when the review was written.

    Ratings count up to the review's own moment; null ones count as rows but
    not in the sum. No review is paired with ratings: a film's totals are
    carried forward from day to day, and within the day of a review from event
    to event, so the work for a much-rated film is spread over its days.
    """
    number = lambda column: F.when(~F.isnan(column), F.col(column))
    own = reviews.dropDuplicates(["review_id"]).select("review_id", "account_id", "film_id", "created_at", "rating")
    events = ratings.select(
        "film_id", F.col("rated_at").alias("at"), F.lit(1).alias("rows"), number("rating").alias("value"),
    ).unionByName(own.select("film_id", F.col("created_at").alias("at"), F.lit(0).alias("rows"), "review_id"), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("at"))
    days = events.groupBy("film_id", "day").agg(
        F.sum("rows").alias("rows"), F.sum("value").alias("value"), F.count("review_id").alias("reviews")
    )
    earlier = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "film_id", "day", "reviews", F.sum("rows").over(earlier).alias("rows_before"), F.sum("value").over(earlier).alias("value_before")
    ).filter("reviews > 0").drop("reviews")
    # Of events at the same moment, ratings come first.
    so_far = Window.partitionBy("film_id", "day").orderBy("at", F.desc("rows")).rowsBetween(Window.unboundedPreceding, 0)
    reached = events.join(before, ["film_id", "day"]).select(
        "review_id", "rows_before", "value_before", F.sum("rows").over(so_far).alias("rows_today"), F.sum("value").over(so_far).alias("value_today")
    ).filter("review_id IS NOT NULL")
    count = F.coalesce("rows_before", F.lit(0)) + F.coalesce("rows_today", F.lit(0))
    rated = F.coalesce("value_before", "value_today").isNotNull()
    total = F.coalesce("value_before", F.lit(0.0)) + F.coalesce("value_today", F.lit(0.0))
    return own.join(reached, "review_id", "left").select(
        "review_id", "account_id", "film_id", "created_at", "rating", count.alias("audience_count"),
        F.when(rated, 2 * total / count).alias("audience_avg_on_ten"),
    ).withColumn("gap", number("rating") - F.col("audience_avg_on_ten"))


def reviewer_gaps(compared: DataFrame) -> DataFrame:
    """Per account, its reviews with a gap to the audience and their mean gap."""
    return compared.groupBy("account_id").agg(F.count("gap").alias("reviews"), F.avg("gap").alias("mean_gap"))
