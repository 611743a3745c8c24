"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cinelake.operators.sql import available, reference_sql
from cinelake.plans import (
    audit,
    catalog,
    community,
    dashboard,
    graph,
    maintenance,
    quadrant,
    ratings,
    revenue_model,
    streams,
)
from tests.compare import assert_matches_sql, duck_over

QUERIES = {
    "rating_totals": ratings.totals_query,
    "rating_gaps": ratings.gaps_query,
    "rating_gap_extremes": ratings.gap_extremes_job,
    "catalog_snapshot": catalog.snapshot_job,
    "filter_films": catalog.filter_query,
    "count_films": catalog.count_query,
    "search_films": catalog.search_query,
    "film_details": catalog.details_query,
    "list_genres": catalog.genres_query,
    "top_grossing_films": catalog.top_grossing_query,
    "top_rated_films": catalog.top_rated_query,
    "global_metrics": dashboard.metrics_query,
    "genre_distribution": dashboard.genre_distribution_query,
    "rating_distribution": dashboard.rating_distribution_query,
    "language_summary": dashboard.language_query,
    "production_trends": dashboard.trends_query,
    "roi_ranking": dashboard.roi_query,
    "film_cards": dashboard.cards_query,
    "poster_urls": dashboard.posters_query,
    "financial_breakdown": dashboard.financial_query,
    "revenue_trajectory": dashboard.trajectory_query,
    "filter_accounts": community.filter_accounts_query,
    "lookup_accounts": community.lookup_accounts_query,
    "count_accounts": community.count_accounts_query,
    "search_accounts": community.search_accounts_query,
    "accounts_by_cursor": community.accounts_by_cursor_query,
    "enrich_reviews": community.enrich_reviews_query,
    "review_cards": community.review_cards_query,
    "review_stats_by_film": community.review_stats_query,
    "review_counts_by_account": community.review_counts_query,
    "reviews_by_film": community.reviews_by_film_query,
    "reviews_by_account": community.reviews_by_account_query,
    "latest_reviews": community.latest_reviews_query,
    "hot_reviews": community.hot_reviews_query,
    "clean_film_meta": quadrant.clean_meta_query,
    "genres_by_film": quadrant.genres_by_film_query,
    "quadrant_points": quadrant.points_query,
    "quadrant_medians": quadrant.medians_query,
    "quadrant_labels": quadrant.labels_query,
    "box_office_quadrant": quadrant.quadrant_job,
    "genre_counts": revenue_model.genre_counts_query,
    "company_counts": revenue_model.company_counts_query,
    "top_billed_cast_counts": revenue_model.top_billed_query,
    "revenue_features": revenue_model.features_query,
    "rating_totals_stream": streams.rating_totals_stream_job,
    "monthly_rating_totals": ratings.monthly_totals_query,
    "review_sentiment_mix": community.sentiment_mix_query,
    "review_stats_stream": streams.review_stats_stream_job,
    "kg_normalize_nodes": graph.normalize_nodes_query,
    "kg_normalize_edges": graph.normalize_edges_query,
    "kg_role_counts": graph.role_counts_query,
    "kg_resolve_nodes": graph.resolve_nodes_query,
    "kg_resolve_edges": graph.resolve_edges_query,
    "kg_person_stats": graph.person_stats_query,
    "kg_adjacency": graph.adjacency_query,
    "kg_node_scores": graph.node_scores_query,
    "kg_top_films": graph.top_films_query,
    "kg_top_people": graph.top_people_query,
    "kg_filter_nodes": graph.filter_nodes_query,
    "kg_one_hop": graph.one_hop_query,
    "kg_build": graph.build_job,
    "kg_hub_graph": graph.hub_graph_query,
    "kg_ego_graph": graph.ego_graph_query,
    "keyword_tags": dashboard.keyword_tags_query,
    "kg_from_catalog": graph.from_catalog_query,
    "register_accounts": maintenance.register_accounts_job,
    "dashboard_summaries": dashboard.summaries_job,
    "append_films": maintenance.append_films_job,
    "update_films": maintenance.update_films_job,
    "delete_films": maintenance.delete_films_job,
    "append_reviews": maintenance.append_reviews_job,
    "update_reviews": maintenance.update_reviews_job,
    "delete_reviews": maintenance.delete_reviews_job,
    "append_accounts": maintenance.append_accounts_job,
    "update_accounts": maintenance.update_accounts_job,
    "delete_accounts": maintenance.delete_accounts_job,
    "erase_accounts": maintenance.erase_accounts_job,
    "audit_source_tables": audit.audit_job,
    "kg_assemble": graph.assemble_job,
    "people_track_record": catalog.track_record_query,
    "reviews_against_audience": ratings.reviews_against_audience_job,
}


def test_every_reference_sql_has_a_query():
    assert set(available()) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf_mid, name):
    if name not in available():
        pytest.skip("no reference SQL")
    con = duck_over(sf_mid)
    assert_matches_sql(QUERIES[name](spark, sf_mid), reference_sql(name), con)
