import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators import revenue_model as rm
from cinelake.operators.quantiles import exact_median, order_statistics
from cinelake.plans import revenue_model as jobs
from cinelake.sources.tables import read_tables


def _features(spark, rows):
    """Feature rows with all features 0 except the intercept, and the given targets."""
    data = [(str(i), None, "t", 2000, 1.0, 1.0, y) for i, y in enumerate(rows)]
    df = spark.createDataFrame(
        data, "film_id string, loaded_at timestamp_ntz, title string, year int, revenue double,"
              " budget double, y double")
    for f in rm.FEATURES:
        df = df.withColumn(f, F.lit(1.0 if f == "intercept" else 0.0))
    return df


def test_fit_matches_numpy_on_real_features(spark, sf_mid):
    features = jobs.features_query(spark, sf_mid).toPandas()
    x = features[rm.FEATURES].to_numpy()
    y = features["y"].to_numpy()
    want = np.linalg.solve(x.T @ x + 2.0 * np.eye(x.shape[1]), x.T @ y)
    got = jobs.fit_query(spark, sf_mid).orderBy("position").toPandas()
    assert list(got["feature"]) == rm.FEATURES
    assert np.allclose(got["coefficient"], want, rtol=1e-8, atol=1e-10)
    assert np.allclose(got["mean"], x.mean(axis=0))
    # The normal equations hold for the fitted coefficients.
    beta = got["coefficient"].to_numpy()
    assert np.allclose((x.T @ x + 2.0 * np.eye(11)) @ beta, x.T @ y, rtol=1e-7)


def test_intercept_only_example(spark):
    feats = _features(spark, [16.0] * 30)
    model = rm.fit_ridge(feats)
    assert model.coefficients[0] == pytest.approx(15.0)
    summary = rm.model_summary(rm.score_residuals(feats, model)).first()
    assert (summary.n, summary.r2, summary.residual_mean, summary.residual_sd) == (30, 0.0, 1.0, 0.0)
    with pytest.raises(rm.TooFewRowsError):
        rm.fit_ridge(_features(spark, [16.0] * 29))


def _scored(spark, residuals):
    return spark.createDataFrame([(str(i), float(e)) for i, e in enumerate(residuals)],
                                 "film_id string, residual double")


def test_histogram_cases(spark):
    hist = rm.residual_histogram(_scored(spark, range(20))).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [1] * 17 + [3]
    assert hist[0]["bin_from"] == 0.0 and hist[-1]["bin_to"] == pytest.approx(18.0)
    flat = rm.residual_histogram(_scored(spark, [2.5] * 30)).orderBy("bin").collect()
    assert [r["count"] for r in flat] == [0] * 17 + [30]
    assert flat[1]["bin_from"] == 3.5


def test_order_statistics_match_sorting(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(size=5000), 2)  # many ties
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ranks = [0, 1, 249, 2500, 4749, 4999]
    assert order_statistics(df, "v", ranks) == [float(x) for x in np.sort(values)[ranks]]
    assert exact_median(df, "v", 5000) == pytest.approx(float(np.median(values)))
    assert exact_median(df.limit(0), "v", 0) == 0.0


def test_explanations_rank_and_share(spark, sf_mid):
    out = jobs.explain_query(spark, sf_mid).toPandas()
    per_film = out.groupby("film_id")
    assert (per_film.size() == 10).all()
    assert all(sorted(r) == list(range(1, 11)) for r in per_film["rank"].apply(list))
    sums = per_film["pct"].sum()
    assert ((sums > 99.9) & (sums < 100.1) | (sums == 0)).all()


def _jround(x, d):
    return np.floor(x * 10**d + 0.5) / 10**d


def test_reports_match_a_numpy_recomputation(spark, sf_mid):
    feats = jobs.features_query(spark, sf_mid).toPandas()
    x = feats[rm.FEATURES].to_numpy()
    y = feats["y"].to_numpy()
    beta = np.linalg.solve(x.T @ x + 2.0 * np.eye(11), x.T @ y)
    res = y - x @ beta
    n = len(res)

    # Histogram: lo/hi at the rank positions, outliers folded into the end bins.
    srt = np.sort(res)
    lo, hi = srt[int(np.floor(0.05 * (n - 1)))], srt[int(np.floor(0.95 * (n - 1)))]
    step = (hi - lo) / 18 or 1.0
    bins = np.where(res < lo, 0, np.where(res >= hi, 17, np.minimum(17, np.floor((res - lo) / step))))
    want = np.bincount(bins.astype(int), minlength=18)
    got = jobs.histogram_query(spark, sf_mid).orderBy("bin").toPandas()
    assert list(got["count"]) == list(want)
    assert got["bin_from"][0] == pytest.approx(lo)

    # Summary.
    summary = jobs.summary_query(spark, sf_mid).first()
    r2 = 1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert summary.n == n
    assert summary.r2 == pytest.approx(_jround(r2, 4))
    assert summary.residual_sd == pytest.approx(_jround(res.std(ddof=1), 5))

    # Rankings: the largest rounded residual first, ties by id as a number.
    feats["res4"] = np.round(res, 4)
    feats["id_num"] = feats["film_id"].astype("int64")
    over = feats.sort_values(["res4", "id_num", "loaded_at"], ascending=[False, True, True]).head(12)
    got_over = jobs.rankings_query(spark, sf_mid).filter("side = 'over'").orderBy("rank").toPandas()
    assert list(got_over["film_id"]) == list(over["film_id"])

    # Explanations: contributions of the latest row per film.
    latest = feats.sort_values("loaded_at").groupby("film_id").tail(1).set_index("film_id")
    means = x.mean(axis=0)
    expl = jobs.explain_query(spark, sf_mid).toPandas()
    for film_id in list(latest.index[:25]):
        row = latest.loc[film_id]
        c = {f: _jround(beta[j] * (row[f] - means[j]), 5) for j, f in enumerate(rm.FEATURES) if j}
        mine = expl[expl["film_id"] == film_id].set_index("feature")
        for f, v in c.items():
            assert mine.loc[f, "contribution"] == pytest.approx(v, abs=1e-9)


def test_missing_revenue_is_estimated_by_the_model_of_known_films(spark, sf_small):
    coefficients = {r.feature: r.coefficient for r in jobs.fit_query(spark, sf_small).collect()}
    tables = read_tables(spark, sf_small, "film_meta", "film_genres", "film_companies", "film_cast")
    unknown = rm.unknown_revenue_features(*tables).collect()
    want = sorted((r.film_id, sum(c * r[f] for f, c in coefficients.items())) for r in unknown)
    got = sorted((r.film_id, r.prediction, r.estimated_revenue) for r in jobs.estimate_query(spark, sf_small).collect())
    assert len(got) == len(want) > 0
    assert all(r.revenue == 0 and r.budget >= 10_000 and r.runtime_100 > 0.1 for r in unknown)
    for (film, prediction, revenue), (same, value) in zip(got, want):
        assert film == same and np.isclose(prediction, value) and np.isclose(revenue, np.exp(value))
