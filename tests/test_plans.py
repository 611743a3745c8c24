"""Physical-plan checks: no Python evaluation, and no single-task step over an unbounded table."""

from __future__ import annotations

import pytest

from cinelake.plans import catalog, community, dashboard, graph, quadrant, ratings, revenue_model

QUERIES = {
    "rating_totals": ratings.totals_query,
    "rating_gaps": ratings.gaps_query,
    "monthly_rating_totals": ratings.monthly_totals_query,
    "filter_films": catalog.filter_query,
    "count_films": catalog.count_query,
    "search_films": catalog.search_query,
    "film_details": catalog.details_query,
    "top_grossing_films": catalog.top_grossing_query,
    "global_metrics": dashboard.metrics_query,
    "genre_distribution": dashboard.genre_distribution_query,
    "rating_distribution": dashboard.rating_distribution_query,
    "production_trends": dashboard.trends_query,
    "roi_ranking": dashboard.roi_query,
    "film_cards": dashboard.cards_query,
    "poster_urls": dashboard.posters_query,
    "keyword_tags": dashboard.keyword_tags_query,
    "enrich_reviews": community.enrich_reviews_query,
    "reviews_by_film": community.reviews_by_film_query,
    "latest_reviews": community.latest_reviews_query,
    "review_stats_by_film": community.review_stats_query,
    "review_sentiment_mix": community.sentiment_mix_query,
    "search_accounts": community.search_accounts_query,
    "quadrant_points": quadrant.points_query,
    "revenue_features": revenue_model.features_query,
    "kg_resolve_edges": graph.resolve_edges_query,
    "kg_one_hop": graph.one_hop_query,
    "kg_filter_nodes": graph.filter_nodes_query,
    "kg_top_films": graph.top_films_query,
}

# Single-task steps allowed besides a global aggregate of per-task partial
# rows: a limited top-k list, or one row per genre name or year.
SMALL_DIMENSIONS = {"genre_distribution", "production_trends"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _gathered_unreduced(plan: str) -> list[str]:
    """Inputs of single-partition exchanges that are not one partial row per task."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate(keys=[], functions=[partial_" not in child:
                bad.append(child.strip())
    return bad


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_jvm_only_and_distributed(spark, sf_small, name):
    plan = _plan(QUERIES[name](spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    bad = _gathered_unreduced(plan)
    if bad and name not in SMALL_DIMENSIONS:
        assert "TakeOrderedAndProject" in plan or "Limit" in plan, bad


def test_rating_scan_reads_two_columns_and_combines_early(spark, sf_small):
    df = ratings.totals_query(spark, sf_small)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<film_id:bigint,rating:double>" in plan
    assert plan.count("HashAggregate") >= 2  # partial before the shuffle, final after


def test_year_filter_reaches_the_scan(spark, sf_small):
    df = catalog.filter_query(spark, sf_small, year=2001)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(release_date,2001-01-01)" in plan
    assert "LessThan(release_date,2002-01-01)" in plan


def test_review_pages_cut_each_film_early(spark, sf_small):
    plan = _plan(community.reviews_by_film_query(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_ranked_lists_take_one_pass_with_per_side_limits(spark, sf_small):
    from cinelake.operators.ratings import rating_gap_extremes

    plan = _plan(rating_gap_extremes(ratings.gaps_query(spark, sf_small)))
    assert "WindowGroupLimit" in plan
    assert plan.count("FileScan parquet") == 2  # ratings and film metadata, once each


def test_neighbourhoods_of_all_nodes_look_up_no_centres(spark, sf_small):
    assert "Join" not in _plan(graph.one_hop_query(spark, sf_small))
    assert "Join" in _plan(graph.one_hop_query(spark, sf_small, spark.range(3).selectExpr("string(id) AS center")))
