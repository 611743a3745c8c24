"""Filters, sort keys, pages and switches, on small tables worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.operators import catalog, community, graph, ranking
from cinelake.plans import graph as graph_plans
from cinelake.sources.schemas import ACCOUNTS, FILM_CATALOG, FILM_REVIEWS


@pytest.fixture(scope="module")
def films(spark):
    rows = [  # film_id, title, release_date, budget, revenue, vote_average
        (1, "The Long Road", dt.date(1999, 12, 31), 100, 500, 7.0),
        (2, "long_road 2", dt.date(2000, 1, 1), 200, 400, 6.0),
        (2, "Long Road II", dt.date(2000, 1, 1), 250, 450, 5.0),
        (3, "100% Sure", dt.date(2000, 12, 31), None, None, None),
        (4, None, None, 200, 300, 9.0),
    ]
    full = [(i, t, "en", None, d, b, r, 90.0, v, 1, 1.0, None, None) for i, t, d, b, r, v in rows]
    return spark.createDataFrame(full, FILM_CATALOG)


@pytest.fixture(scope="module")
def genres(spark):
    rows = [(1, "Drama"), (1, "Drama"), (2, "drama"), (3, " Comedy "), (4, ""), (4, None)]
    return spark.createDataFrame(rows, "film_id bigint, genre_name string")


@pytest.mark.parametrize(("filters", "ids"), [
    ({"title": "LONG"}, [1, 2, 2]),
    ({"title": "g_r"}, [1, 2, 2]),
    ({"title": "1%s"}, [3]),
    ({"title": ""}, [1, 2, 2, 3, 4]),
    ({"genre": "DRAMA"}, [1, 2, 2]),
    ({"genre": "comedy"}, []),
    ({"year": 2000}, [2, 2, 3]),
    ({"min_budget": 200}, [2, 2, 4]),
    ({"max_budget": 200}, [1, 2, 4]),
    ({"min_rating": 6, "max_rating": 7}, [1, 2]),
    ({"title": "road", "year": 2000, "min_budget": 201}, [2]),
])
def test_film_filters(films, genres, filters, ids):
    found = catalog.filter_films(films, genres, **filters)
    assert sorted(r.film_id for r in found.collect()) == ids
    total = len(set(ids))
    assert catalog.count_films(films, genres, page_size=2, **filters).first() == (total, -(-total // 2))


@pytest.mark.parametrize(("key", "direction", "ids"), [
    ("revenue", "desc", [1, 2, 4, 3]),
    ("revenue", "asc", [3, 4, 2, 1]),
    ("popularity", "DESC", [1, 2, 4, 3]),
    ("BUDGET", "desc", [2, 4, 1, 3]),
    ("vote_average", "Desc", [4, 1, 2, 3]),
    ("title", "asc", [4, 3, 1, 2]),
    ("release_date", "upwards", [4, 1, 2, 3]),
    ("id", "desc", [4, 3, 2, 1]),
])
def test_search_order(films, genres, key, direction, ids):
    found = catalog.search_films(films, genres, order_by=key, order_dir=direction)
    assert [r.film_id for r in found.orderBy("rank").collect()] == ids


def test_genre_options(genres):
    assert {r.genre_name for r in catalog.list_genres(genres).collect()} == {"Drama", "drama", " Comedy ", ""}
    assert catalog.list_genres(genres, clean=True).orderBy("rank").collect() == [("Comedy", 1), ("Drama", 2), ("drama", 3)]


@pytest.mark.parametrize("descending", [True, False])
def test_far_pages_equal_near_ones(spark, monkeypatch, descending):
    rows = spark.range(500).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("key"))
    order = [F.col("key").desc() if descending else F.col("key").asc(), F.col("id").asc()]
    pages = [(1, 20), (4, 20), (25, 20), (26, 20), (2, 333)]
    near = [ranking.page_ranked(rows, order, *page).collect() for page in pages]
    monkeypatch.setattr(ranking, "KEPT_ROWS", 0)
    far = [ranking.page_ranked(rows, order, *page) for page in pages]
    assert [sorted(f.collect(), key=str) for f in far] == [sorted(n, key=str) for n in near]
    assert "TakeOrderedAndProject" not in far[0]._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def accounts(spark):
    # Made-up accounts for the test.
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "Ann", "USER", 1), (2, "ben", "user", 0), (3, "Cy", "ADMIN", 1), (4, "ann2", None, None)]
    return spark.createDataFrame(
        [(i, name, None, None, None, role, status, day, None) for i, name, role, status in rows], ACCOUNTS
    )


def test_account_filters_and_lookup(spark, accounts):
    ids = lambda df: sorted(r.account_id for r in df.collect())
    assert ids(community.filter_accounts(accounts, role="User")) == [1, 2]
    assert ids(community.filter_accounts(accounts, status=0)) == [2]
    assert ids(community.filter_accounts(accounts, role="admin", status=0)) == []
    names = spark.createDataFrame([("ANN",), ("Ben",), ("nobody",)], "name string")
    assert ids(community.lookup_accounts(accounts, names, by="username")) == [1, 2]
    second = community.search_accounts(accounts, page=2, page_size=3)
    assert [(r["rank"], r.account_id) for r in second.collect()] == [(4, 1)]


def test_second_review_page(spark, films, accounts):
    rows = [(i, 1, 1 + i % 2, 5.0, "text", None, dt.datetime(2024, 1, i), None) for i in range(1, 8)]
    reviews = spark.createDataFrame(rows, FILM_REVIEWS)
    second = community.reviews_by_film(reviews, accounts, films, page=2, page_size=2)
    assert sorted((r.film_id, r["rank"], r.review_id) for r in second.collect()) == [(1, 3, 2), (2, 3, 3), (2, 4, 1)]


@pytest.fixture(scope="module")
def built(spark):
    """A resolved graph of two films, an actor, a director and a genre."""
    nodes = [
        ("1", "old film", "Movie", 0.9, 1985, 4.0), ("2", "new film", "Movie", 0.5, 2010, 8.0),
        ("a", "actor", "Person", None, None, None), ("d", "director", "Person", None, None, None),
        ("g1", "Drama", "Genre", None, None, None),
    ]
    edges = [
        ("a", "1", "ACTED_IN", 1.0, None), ("a", "2", "ACTED_IN", 1.0, None), ("d", "2", "DIRECTED", None, None),
        ("2", "g1", "HAS_GENRE", 1.0, None),
    ]
    return (
        spark.createDataFrame(
            nodes, "node_id string, label string, node_type string, size_score double, year int, vote_average double"
        ),
        spark.createDataFrame(edges, "source string, target string, rel string, weight double, edge_desc string"),
    )


@pytest.mark.parametrize(("view", "ids"), [
    ({}, ["1", "2", "a", "d", "g1"]),
    ({"show": {"movie": False, "genre": False}}, ["a", "d"]),
    ({"show": {"actor": False}}, ["1", "2", "d", "g1"]),
    ({"show": {"director": False}}, ["1", "2", "a", "g1"]),
    ({"vote": (10, 5)}, ["2", "a", "d", "g1"]),
    ({"year": (2000, 1980)}, ["1", "a", "d", "g1"]),
])
def test_graph_switches_and_ranges(spark, built, view, ids):
    shown = graph_plans.filter_nodes_query(spark, "no folder", built, **view)
    assert sorted(r.node_id for r in shown.collect()) == ids


@pytest.mark.parametrize(("kind", "members"), [("movie", ["1", "2"]), ("actor", ["a"]), ("director", ["d"]), (None, [])])
def test_hubs(spark, built, kind, members):
    rows = graph_plans.hub_graph_query(spark, "no folder", kind, built).collect()
    assert sorted(r.target for r in rows if r.element == "edge") == members
    assert sum(r.element == "node" for r in rows) == len(members) + (1 if kind else 3)


def test_ego_graph_keeps_edges_between_members_alone(spark, built):
    centers = spark.createDataFrame([("1",), ("2",)], "center string")
    rows = graph_plans.ego_graph_query(spark, "no folder", centers, built).collect()
    assert sorted((r.center, r.node_id) for r in rows if r.element == "node") == [
        ("1", "1"), ("1", "a"), ("2", "2"), ("2", "a"), ("2", "d"), ("2", "g1")]
    assert sorted((r.center, r.source, r.target) for r in rows if r.element == "edge") == [
        ("1", "a", "1"), ("2", "2", "g1"), ("2", "a", "2"), ("2", "d", "2")]
