"""Jobs of the revenue ridge model and its residual analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import meta
from cinelake.operators import revenue_model as rm
from cinelake.plans.outputs import publish_tables
from cinelake.sources.lake import intermediates, materialize
from cinelake.sources.tables import read_table, read_tables


def genre_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return meta.genre_counts(read_table(spark, source_dir, "film_genres"))


def company_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return meta.company_counts(read_table(spark, source_dir, "film_companies"))


def top_billed_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return meta.top_billed_cast_counts(read_table(spark, source_dir, "film_cast"))


def features_query(spark: SparkSession, source_dir: str) -> DataFrame:
    film_meta, genres, companies, cast = read_tables(
        spark, source_dir, "film_meta", "film_genres", "film_companies", "film_cast"
    )
    return rm.revenue_features(film_meta, genres, companies, cast)


def _fitted(spark: SparkSession, source_dir: str, lam: float) -> tuple[DataFrame, rm.RidgeModel]:
    """Features and model. The fit comes first: with too few rows it fails before anything is written."""
    features = features_query(spark, source_dir)
    return features, rm.fit_ridge(features, lam)


def fit_query(spark: SparkSession, source_dir: str, lam: float = 2.0) -> DataFrame:
    features, model = _fitted(spark, source_dir, lam)
    return rm.coefficient_table(features, model)


def scores_query(spark: SparkSession, source_dir: str, lam: float = 2.0) -> DataFrame:
    features, model = _fitted(spark, source_dir, lam)
    return rm.score_residuals(features, model)


def summary_query(spark: SparkSession, source_dir: str, lam: float = 2.0) -> DataFrame:
    return rm.model_summary(scores_query(spark, source_dir, lam))


def histogram_query(spark: SparkSession, source_dir: str, lam: float = 2.0) -> DataFrame:
    return rm.residual_histogram(materialize(scores_query(spark, source_dir, lam)))


def rankings_query(spark: SparkSession, source_dir: str, lam: float = 2.0, limit: int = 12) -> DataFrame:
    return rm.residual_rankings(scores_query(spark, source_dir, lam), limit)


def explain_query(
    spark: SparkSession, source_dir: str, lam: float = 2.0, ids: DataFrame | None = None
) -> DataFrame:
    features, model = _fitted(spark, source_dir, lam)
    r2 = rm.model_r2(rm.score_residuals(features, model))
    return rm.explain_predictions(features, model, r2, ids)


def residual_analysis_job(
    spark: SparkSession, source_dir: str, lam: float = 2.0, limit: int = 12, root: str | None = None
) -> DataFrame:
    """Fit once over one snapshot of the inputs; write coefficients, scores, histogram, rankings.

    Below 30 feature rows the fit raises before any result is written.
    """
    with intermediates(spark, root) as keep:
        features = keep(features_query(spark, source_dir))
        model = rm.fit_ridge(features, lam)
        scored = keep(rm.score_residuals(features, model))
        written = publish_tables(
            spark,
            "residual_analysis",
            {
                "coefficients": rm.coefficient_table(features, model),
                "scores": scored,
                "histogram": rm.residual_histogram(scored),
                "rankings": rm.residual_rankings(scored, limit),
                "summary": rm.model_summary(scored),
            },
            root,
        )
    return written["summary"]


def backtest_job(spark: SparkSession, source_dir: str, lam: float = 2.0, root: str | None = None) -> DataFrame:
    """Test the model on each year's films with a fit over earlier ones; write fits and errors."""
    with intermediates(spark, root) as keep:
        features = keep(features_query(spark, source_dir).select("year", "y", *rm.FEATURES))
        fits = rm.fit_by_year(features, lam)
        written = publish_tables(
            spark, "revenue_backtest", {"coefficients": fits, "errors": rm.backtest_errors(features, fits)}, root
        )
    return written["errors"]


def estimate_query(spark: SparkSession, source_dir: str, lam: float = 2.0) -> DataFrame:
    """Estimated revenue of films whose revenue is unknown, by the model of those whose revenue is known."""
    tables = read_tables(spark, source_dir, "film_meta", "film_genres", "film_companies", "film_cast")
    model = rm.fit_ridge(rm.revenue_features(*tables), lam)
    return rm.estimate_revenue(rm.unknown_revenue_features(*tables), model)
