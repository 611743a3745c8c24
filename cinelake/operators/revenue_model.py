"""A ridge model of log revenue: features, distributed fit, scores and reports.

The fit needs only XᵀX (66 distinct entries of a symmetric 11 × 11 matrix),
Xᵀy and the column means: one aggregation over the feature rows, combined
map-side. Only the 11 × 11 system is solved on the driver. Coefficients then
enter every later step as literals, so scoring, histograms, rankings and
explanations are projections and small aggregations with no join to the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import half_up, jround
from cinelake.operators.meta import (
    clean_film_meta,
    company_counts,
    genre_counts,
    top_billed_cast_counts,
)
from cinelake.operators.quantiles import order_statistics

# Model inputs in coefficient order.
FEATURES = [
    "intercept", "vote_average", "log_budget", "log_votes", "runtime_100", "month_norm",
    "log_popularity", "has_collection", "genre_load", "company_load", "cast_load",
]
MIN_ROWS = 30


class TooFewRowsError(ValueError):
    """The model needs at least 30 feature rows."""


@dataclass(frozen=True)
class RidgeModel:
    """Fitted coefficients (unrounded) and feature means, in FEATURES order."""

    coefficients: tuple[float, ...]
    means: tuple[float, ...]
    n: int

    def prediction(self) -> Column:
        terms = [F.col(f) * F.lit(b) for f, b in zip(FEATURES, self.coefficients)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total


def _text_keyed(counts: DataFrame, value: str) -> DataFrame:
    return counts.select(F.col("film_id").cast("string").alias("film_id"), value)


def revenue_features(
    meta: DataFrame, genres: DataFrame, companies: DataFrame, cast: DataFrame
) -> DataFrame:
    """Eligible cleaned films (repeats stay) with y = ln(revenue) and the eleven features.

    Bridge counts are joined on the decimal text of the bridge film id; a
    missing count is 0.
    """
    known = F.col("revenue") > 0
    return _features(clean_film_meta(meta.filter(known & _usable())).filter(known), genres, companies, cast)


def unknown_revenue_features(
    meta: DataFrame, genres: DataFrame, companies: DataFrame, cast: DataFrame
) -> DataFrame:
    """The same features for films that could take part in the fit but for their revenue, which is unknown."""
    return _features(clean_film_meta(meta.filter(_usable())).filter(F.col("revenue") == 0), genres, companies, cast)


def _usable() -> Column:
    """The model's conditions on all but revenue."""
    return (
        (F.col("budget") >= 10_000) & (F.col("vote_average") > 0) & (F.col("vote_count") >= 8) & (F.col("runtime") > 10)
    )


def _features(films: DataFrame, genres: DataFrame, companies: DataFrame, cast: DataFrame) -> DataFrame:
    films = films.filter(_usable())
    joined = (
        films.join(_text_keyed(genre_counts(genres), "genre_rows"), "film_id", "left")
        .join(_text_keyed(company_counts(companies), "company_rows"), "film_id", "left")
        .join(_text_keyed(top_billed_cast_counts(cast), "top_billed"), "film_id", "left")
    )
    g = F.coalesce(F.col("genre_rows"), F.lit(0))
    c = F.coalesce(F.col("company_rows"), F.lit(0))
    k = F.coalesce(F.col("top_billed"), F.lit(0))
    return joined.select(
        "film_id", "loaded_at", "title", "year", "revenue", "budget",
        F.log(F.col("revenue")).alias("y"),
        F.lit(1.0).alias("intercept"),
        F.col("vote_average"),
        F.log(F.col("budget")).alias("log_budget"),
        F.log(F.col("vote_count") + 1).alias("log_votes"),
        (F.col("runtime") / 100).alias("runtime_100"),
        ((F.col("month") - 1) / 11.0).alias("month_norm"),
        F.log(F.col("popularity") + 1).alias("log_popularity"),
        F.col("has_collection").cast("double").alias("has_collection"),
        (g / 5.0).alias("genre_load"),
        (F.least(c, F.lit(8)) / 4.0).alias("company_load"),
        (F.least(k, F.lit(12)) / 8.0).alias("cast_load"),
    )


def fit_ridge(features: DataFrame, lam: float = 2.0) -> RidgeModel:
    """beta = (XᵀX + lam·I)⁻¹ Xᵀy over all feature rows; the intercept is penalised too.

    Raises TooFewRowsError below 30 rows.
    """
    row = features.agg(*_normal_sums()).first().asDict()
    if row["n"] < MIN_ROWS:
        raise TooFewRowsError(f"the ridge fit needs at least {MIN_ROWS} rows, got {row['n']}")
    return _solve(row, lam)


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]


def _normal_sums() -> list[Column]:
    """Row count and the sums behind XᵀX, Xᵀy, the feature means and the mean of y."""
    sums = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"xx_{i}_{j}") for i, j in _pairs()]
    sums += [F.sum(F.col(f) * F.col("y")).alias(f"xy_{i}") for i, f in enumerate(FEATURES)]
    sums += [F.sum(f).alias(f"x_{i}") for i, f in enumerate(FEATURES)]
    return [F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), *sums]


def _solve(row: dict[str, float], lam: float) -> RidgeModel:
    p = len(FEATURES)
    xtx = np.zeros((p, p))
    for i, j in _pairs():
        xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(p)])
    beta = np.linalg.solve(xtx + lam * np.eye(p), xty)
    means = tuple(float(row[f"x_{i}"] / row["n"]) for i in range(p))
    return RidgeModel(tuple(float(b) for b in beta), means, row["n"])


def fit_by_year(features: DataFrame, lam: float = 2.0) -> DataFrame:
    """One ridge fit per release year, over the films of all earlier years.

    Years with fewer than 30 earlier rows are left out. The sums of a fit add
    up over years, so the films are aggregated once per year and each year
    only adds the year before it; the driver holds one row per year.
    """
    per_year = features.filter(F.col("year").isNotNull()).groupBy("year").agg(*_normal_sums()).orderBy("year")
    earlier: dict[str, float] = {}
    fits = []
    for row in per_year.collect():
        sums = row.asDict()
        year = sums.pop("year")
        if earlier.get("n", 0) >= MIN_ROWS:
            fits.append((int(year), earlier["n"], earlier["y"] / earlier["n"],
                         list(_solve(earlier, lam).coefficients)))
        earlier = {name: earlier.get(name, 0) + value for name, value in sums.items()}
    return features.sparkSession.createDataFrame(
        fits, "year int, train_rows bigint, train_mean double, coefficients array<double>"
    )


def backtest_errors(features: DataFrame, fits: DataFrame) -> DataFrame:
    """Per year, how far the fit over earlier films misses that year's films.

    `baseline_rmse` is the error of always predicting the mean of the earlier films.
    """
    prediction = sum((F.col(f) * F.col("coefficients")[i] for i, f in enumerate(FEATURES)), F.lit(0.0))
    scored = features.join(F.broadcast(fits), "year").select(
        "year", "train_rows", (F.col("y") - prediction).alias("error"),
        (F.col("y") - F.col("train_mean")).alias("baseline_error"),
    )
    return scored.groupBy("year").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("baseline_error") * F.col("baseline_error"))).alias("baseline_rmse"),
    )


def coefficient_table(features: DataFrame, model: RidgeModel) -> DataFrame:
    """One row per feature: position, name, coefficient, coefficient to 6 dp, mean."""
    rows = [
        (i, f, b, float(np.floor(b * 1e6 + 0.5) / 1e6), m)
        for i, (f, b, m) in enumerate(zip(FEATURES, model.coefficients, model.means))
    ]
    return features.sparkSession.createDataFrame(
        rows, "position int, feature string, coefficient double, coefficient_6 double, mean double"
    )


def score_residuals(features: DataFrame, model: RidgeModel) -> DataFrame:
    """Prediction β·x and residual y − β·x per feature row."""
    pred = model.prediction()
    return features.select(
        "film_id", "loaded_at", "title", "year", "vote_average", "revenue", "budget", "y",
        pred.alias("prediction"),
        (F.col("y") - pred).alias("residual"),
    )


def estimate_revenue(features: DataFrame, model: RidgeModel) -> DataFrame:
    """The revenue that the model expects of every feature row, and its logarithm."""
    scored = features.select("film_id", "title", "year", "budget", model.prediction().alias("prediction"))
    return scored.withColumn("estimated_revenue", F.exp("prediction"))


def model_summary(scored: DataFrame) -> DataFrame:
    """n, R² (4 dp), residual mean and sample deviation (5 dp), all floor(x·10^d + 0.5)/10^d."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("ss_res"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("ss_tot"),
        F.avg("residual").alias("mean"),
        F.stddev_samp("residual").alias("sd"),
    )
    r2 = F.when(F.col("ss_tot") <= 1e-10, F.lit(0.0)).otherwise(1 - F.col("ss_res") / F.col("ss_tot"))
    return stats.select(
        "n",
        F.coalesce(jround(r2, 4), F.lit(0.0)).alias("r2"),
        jround(F.col("mean"), 5).alias("residual_mean"),
        F.when(F.col("n") < 2, F.lit(0.0)).otherwise(jround(F.col("sd"), 5)).alias("residual_sd"),
    )


def model_r2(scored: DataFrame) -> float:
    """The rounded R² of `model_summary` as a number."""
    return float(model_summary(scored).first()["r2"])


def residual_histogram(scored: DataFrame, bins: int = 18) -> DataFrame:
    """Residual histogram between the 5th and 95th rank positions; outliers fold into end bins.

    lo and hi are exact order statistics; every residual lands in one bin, so
    the counts sum to n. All bins appear, empty ones with 0.
    """
    spark = scored.sparkSession
    n = scored.count()
    if n == 0:
        raise TooFewRowsError("no residuals to bin")
    lo, hi = order_statistics(
        scored, "residual", [int(np.floor(0.05 * (n - 1))), int(np.floor(0.95 * (n - 1)))], n
    )
    step = (hi - lo) / bins
    if step == 0:
        step = 1.0
    e = F.col("residual")
    inner = F.least(F.floor((e - F.lit(lo)) / F.lit(step)), F.lit(bins - 1))
    bin_of = F.when(e < F.lit(lo), 0).when(e >= F.lit(hi), bins - 1).otherwise(inner).cast("int")
    counts = scored.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(step)).alias("bin_from"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(step)).alias("bin_to"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def residual_rankings(scored: DataFrame, limit: int = 12) -> DataFrame:
    """Films furthest above ('over') and below ('under') the prediction; no sign filter."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must lie in 1..50")
    rounded = scored.select(
        "film_id", "loaded_at", "title", "year", "vote_average", "revenue", "budget",
        half_up(F.col("y"), 4).alias("actual_log_revenue"),
        half_up(F.col("prediction"), 4).alias("predicted_log_revenue"),
        half_up(F.col("residual"), 4).alias("residual"),
    )
    # One pass for both lists: every row enters each side once, ordered by
    # residual (descending for 'over', ascending for 'under'); the per-side
    # rank filter keeps each task's best `limit` rows per side.
    sides = rounded.withColumn("side", F.explode(F.array(F.lit("over"), F.lit("under"))))
    key = F.when(F.col("side") == "over", F.col("residual")).otherwise(-F.col("residual")) + 0.0
    order = [key.desc(), F.col("film_id").try_cast("bigint").asc(), F.col("film_id").asc(),
             F.col("loaded_at").asc()]
    rank = F.row_number().over(Window.partitionBy("side").orderBy(*order)).cast("int")
    cols = ["side", "rank", "film_id", "title", "year", "vote_average", "revenue", "budget",
            "actual_log_revenue", "predicted_log_revenue", "residual"]
    return sides.withColumn("rank", rank).filter(F.col("rank") <= limit).select(*cols)


def explain_predictions(
    features: DataFrame, model: RidgeModel, r2: float, ids: DataFrame | None = None
) -> DataFrame:
    """Per film, each non-intercept feature's pull away from the mean prediction.

    c = J(β·(x − mean), 5); pct = J(100·|c| / Σ|c|, 2) from the rounded c (the
    divisor is 1 when the sum is at most 1e-15). A film with several feature
    rows is explained from its latest one. Ranks come from sorting the ten
    contributions inside each row, so no shuffle is needed beyond picking the
    latest row.
    """
    rows = features if ids is None else features.join(
        ids.select(F.col(ids.columns[0]).cast("string").alias("film_id")), "film_id", "left_semi")
    latest = Window.partitionBy("film_id").orderBy(F.col("loaded_at").desc())
    rows = rows.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
    pred = model.prediction()
    parts = [
        F.struct(
            F.lit(j).alias("position"),
            F.lit(FEATURES[j]).alias("feature"),
            jround(F.lit(model.coefficients[j]) * (F.col(FEATURES[j]) - F.lit(model.means[j])), 5)
            .alias("contribution"),
        )
        for j in range(1, len(FEATURES))
    ]
    with_parts = rows.select(
        "film_id",
        half_up(F.col("y"), 4).alias("actual"),
        half_up(pred, 4).alias("predicted"),
        half_up(F.col("y") - pred, 4).alias("residual"),
        F.array(*parts).alias("parts"),
    )
    total = F.aggregate("parts", F.lit(0.0), lambda acc, s: acc + F.abs(s["contribution"]))
    divisor = F.when(total <= 1e-15, F.lit(1.0)).otherwise(total)
    shares = F.transform(
        "parts",
        lambda s: F.struct(
            (-jround(F.lit(100.0) * F.abs(s["contribution"]) / divisor, 2)).alias("neg_pct"),
            s["position"].alias("position"),
            s["feature"].alias("feature"),
            s["contribution"].alias("contribution"),
        ),
    )
    ordered = with_parts.select(
        "film_id", "actual", "predicted", "residual",
        F.posexplode(F.array_sort(shares)).alias("pos", "s"),
    )
    return ordered.select(
        "film_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("s.feature").alias("feature"),
        F.col("s.contribution").alias("contribution"),
        (-F.col("s.neg_pct") + 0.0).alias("pct"),
        "actual", "predicted", "residual",
        F.lit(r2).alias("r2"),
    )
