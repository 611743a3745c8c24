"""Small hand-built inputs with results worked out by hand."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.operators import catalog, community, dashboard, graph, meta, quadrant, serving
from cinelake.operators.quantiles import exact_median
from cinelake.sources.schemas import FILM_CATALOG, FILM_META, KG_EDGES, KG_NODES


def _films(spark, rows):
    """Catalogue rows from (film_id, vote_average, revenue) and optional extras."""
    full = [(i, f"t{i}", None, None, None, 1, r, None, v, 1, 1.0, None, None) for i, v, r in rows]
    return spark.createDataFrame(full, FILM_CATALOG)


def test_snapshot_takes_each_column_maximum(spark):
    snap = catalog.catalog_snapshot(_films(spark, [(1, 8.0, 10), (1, 2.0, 100)])).first()
    assert (snap.film_id, snap.vote_average, snap.revenue) == (1, 8.0, 100)


def test_search_pages_on_matching_rows_then_widens(spark):
    films = _films(spark, [(1, 8.0, 10), (1, 2.0, 100), (2, 8.0, 50), (3, 8.0, 30)])
    genres = spark.createDataFrame([(1, "Drama")], "film_id bigint, genre_name string")

    def ids(page, size):
        out = catalog.search_films(films, genres, page=page, page_size=size, min_rating=5)
        return [(r.rank, r.film_id, r.revenue) for r in out.orderBy("rank").collect()]

    assert ids(1, 2) == [(1, 2, 50), (2, 3, 30)]
    assert ids(2, 2) == [(1, 1, 100)]
    assert ids(1, 3) == [(1, 1, 100), (2, 2, 50), (3, 3, 30)]
    assert ids(3, 2) == []


def test_production_growth_uses_previous_year_present(spark):
    rows = [(i, dt.date(y, 1, 1)) for i, y in enumerate([2000] * 16 + [2001] * 15 + [2003] * 30)]
    films = spark.createDataFrame(
        [(i, None, None, None, d, None, None, None, None, 1, 1.0, None, None) for i, d in rows],
        FILM_CATALOG,
    )
    got = [(r.year, r["count"], r.growth) for r in dashboard.production_trends(films).orderBy("year").collect()]
    assert got == [(2000, 16, 0.0), (2001, 15, -6.2), (2003, 30, 100.0)]


def test_top_billed_caps_at_seven(spark):
    rows = [(f, c, None, None) for f, n in [(1, 3), (2, 7), (3, 9)] for c in range(n)]
    cast = spark.createDataFrame(rows, "film_id bigint, cast_id bigint, cast_name string, character_name string")
    got = {r.film_id: r.top_billed for r in meta.top_billed_cast_counts(cast).collect()}
    assert got == {1: 3, 2: 7, 3: 7}


def _meta_rows(spark, rows):
    base = ("t", None, 50000.0, 100.0, 7.0, 40, 100.0, 1.0, None, "en", dt.datetime(2026, 1, 1))
    full = []
    for i, overrides in enumerate(rows):
        r = dict(zip(["title", "release_date", "budget", "revenue", "vote_average", "vote_count",
                      "runtime", "popularity", "collection_id", "original_language", "loaded_at"], base))
        r.update(overrides)
        full.append((r.pop("film_id", str(i + 1)), *r.values()))
    return spark.createDataFrame(full, FILM_META)


def test_clean_film_meta_dates_and_flags(spark):
    dates = ["1995-10-30", "1995/3/2", "1995", "1995-13-01", "95-07-01", "", None, "2011-10"]
    collections = [" 0 ", " 1069 ", "", None, "0", "12", "x", " "]
    rows = [{"release_date": d, "collection_id": c} for d, c in zip(dates, collections)]
    rows.append({"film_id": " ", "release_date": "2000-01-01"})
    rows.append({"release_date": "2000-01-01", "budget": float("nan"), "revenue": float("inf"),
                 "vote_average": None, "vote_count": None, "title": "  Padded\t"})
    got = meta.clean_film_meta(_meta_rows(spark, rows)).orderBy(F.col("film_id").cast("int")).collect()
    assert [(r.year, r.month) for r in got[:8]] == [
        (1995, 10), (1995, 3), (1995, 6), (1995, 6), (None, 7), (None, 6), (None, 6), (2011, 10)]
    assert [r.has_collection for r in got[:8]] == [0, 1, 0, 0, 0, 1, 1, 0]
    last = got[-1]
    assert len(got) == 9
    assert (last.budget, last.revenue, last.vote_average, last.vote_count, last.title) == (
        0.0, 0.0, 0.0, 0, "Padded")


def test_quadrant_keeps_threshold_film_and_zero_rating(spark):
    rows = [{"release_date": "2000-05-01", "budget": 10000.0, "revenue": 1.0, "vote_average": None,
             "vote_count": 30},
            {"release_date": "2000-05-01", "budget": 9999.0, "revenue": 1.0, "vote_count": 30}]
    genres = spark.createDataFrame([(1, " Drama "), (1, "Drama"), (1, "")], "film_id bigint, genre_name string")
    points = quadrant.quadrant_points(_meta_rows(spark, rows), genres).collect()
    assert len(points) == 1
    p = points[0]
    assert (p.film_id, p.roi_log, p.vote_average, p.genres) == ("1", -2.0, 0.0, ["Drama", "Drama"])


def test_exact_median_even_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_median(df, "v", 4) == 2.5
    assert exact_median(df.limit(0), "v", 0) == 0.0


def test_keyword_tags_example(spark):
    films = spark.createDataFrame(
        [(1, None, None, None, None, None, None, None, None, 1, 1.0, None, "war/ spy,war")], FILM_CATALOG)
    genres = spark.createDataFrame([(1, "Drama"), (1, " spy")], "film_id bigint, genre_name string")
    got = [(r.name, r.weight) for r in serving.keyword_tags(films, genres).orderBy("position").collect()]
    # genres join as ' spy, Drama' (code-point order puts the space first); pieces are trimmed.
    assert got == [("war", 10), ("spy", 9), ("Drama", 8)]


def test_poster_candidates(spark):
    paths = [None, "null", "  ", "x.jpg", "/y.jpg", "https://media.tmdb.org.invalid/t/p/w185/abc.jpg",
             "https://cdn.posters.example/p.jpg", "https://img7.b-cdn.net.invalid/t/p/original"]
    films = spark.createDataFrame(
        [(i, None, None, None, None, None, None, None, None, 1, 1.0, p, None) for i, p in enumerate(paths)],
        FILM_CATALOG)
    got = {}
    for r in serving.poster_urls(films).collect():
        got.setdefault(r.film_id, []).append((r.candidate, r.url))
    assert got[0] == got[1] == got[2] == [(1, "/default-movie-poster.png")]
    assert sorted(got[3])[1] == (2, "https://image.tmdb.org/t/p/w500/x.jpg")
    assert sorted(got[4])[0] == (1, "https://tmdb-image-prod.b-cdn.net/t/p/w500/y.jpg")
    assert sorted(got[5])[2] == (3, "/tmdb-proxy/t/p/w500/abc.jpg")
    assert sorted(got[6])[1] == (2, "https://image.tmdb.org/t/p/w500/https://cdn.posters.example/p.jpg")
    assert sorted(got[7])[1][1].endswith("/https://img7.b-cdn.net.invalid/t/p/original")


def test_review_card_dates(spark):
    # Made-up reviews for the test.
    times = [dt.datetime(2024, 1, 2, 3, 4), dt.datetime(2024, 1, 2, 3, 4, 5),
             dt.datetime(2024, 1, 2, 3, 4, 0, 120000), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None]
    enriched = spark.createDataFrame(
        [(i, 7, 1, None, "c", None, t, None, None, None, None, None) for i, t in enumerate(times)],
        "review_id bigint, account_id bigint, film_id bigint, rating double, content string,"
        " sentiment string, created_at timestamp_ntz, updated_at timestamp_ntz, user_name string,"
        " user_avatar string, movie_title string, movie_poster string",
    )
    cards = community.review_cards(enriched).orderBy("review_id").collect()
    assert [c.date for c in cards] == ["2024-01-02T03:04", "2024-01-02T03:04:05",
                                       "2024-01-02T03:04:00.120", "2024-01-02T03:04:05.123456", ""]
    assert (cards[0].author, cards[0].avatar, cards[0].sentiment, cards[0].movie_title) == (
        "Anonymous", "https://i.pravatar.cc/150?u=7", "Neutral", "Unknown")


def test_account_keyword_tokens(spark):
    # Made-up accounts for the test.
    accounts = spark.createDataFrame(
        [(1, "Bob_Smith", None), (2, "carol", "Mr. Smith!"), (3, "ab", "x y"), (4, "dave", None)],
        "account_id bigint, username string, nickname string",
    )
    hits = lambda kw: sorted(r.account_id for r in community.filter_accounts(accounts, keyword=kw).collect())
    assert hits("smith") == [2]
    assert hits("BOB_smith") == [1]
    assert hits("ab") == []
    assert hits("") == [1, 2, 3, 4]


# ------------------------------------------------------------------ graph

def _nodes(spark, rows):
    return spark.createDataFrame(
        [(i, lbl, t, s, "", "", q) for q, (i, lbl, t, s) in enumerate(rows)], KG_NODES)


def test_id_normalisation(spark):
    ids = ["862.0", "007", "2.5", "-2.5", "1e3", "user_1", "-0.4", " 12 ", "USER-x"]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    got = [r[0] for r in df.select(graph.normalize_id(F.col("v"))).collect()]
    assert got == ["862", "7", "3", "-2", "1e3", "user_1", "0", "12", "USER-x"]


@pytest.mark.parametrize("person_uses, expected", [
    (1, {("5", "Movie"), ("5__kg_pe", "Person"), ("5__kg_co", "Company"), ("6", "User")}),
    (2, {("5__kg_mv", "Movie"), ("5", "Person"), ("5__kg_co", "Company"), ("6", "User")}),
])
def test_shared_ids_split_by_role_counts(spark, person_uses, expected):
    nodes = graph.kg_normalize_nodes(_nodes(spark, [
        ("5", "p", "Person", None), ("5.0", "m", "Movie", 0.5), ("5", "c", "Company", 0.0),
        ("6", "g", "Genre", 0.0), ("6", "u", "User", 0.0), ("7", "x", "Alien", 0.0),
        ("7", "m7", "Movie", 0.0)]))
    edges = [("5", "99", "ACTED_IN")] * person_uses + [("1", "5", "DIRECTED")]
    edge_df = graph.kg_normalize_edges(spark.createDataFrame(
        [(s, t, r, None, None) for s, t, r in edges], KG_EDGES))
    resolved = graph.kg_resolve_nodes(nodes, graph.kg_role_counts(edge_df))
    assert {(r.node_id, r.node_type) for r in resolved.collect()} == expected


def test_edges_follow_roles_and_drop_missing_ends(spark):
    nodes = graph.kg_normalize_nodes(_nodes(spark, [
        ("5", "p", "Person", None), ("5", "m", "Movie", 0.5), ("9", "m9", "Movie", 0.1),
        ("3", "c", "Company", 0.0), ("5", "c5", "Company", 0.0)]))
    raw_edges = spark.createDataFrame([
        ("5", "9.0", "ACTED_IN", None, ' "lead" '),
        ("9", "5", "DIRECTED", float("nan"), None),
        ("5", "5", "PRODUCED_BY", 0.5, ""),
        ("9", "404", "PRODUCED_BY", 1.0, ""),
    ], KG_EDGES)
    edges = graph.kg_normalize_edges(raw_edges)
    resolved = graph.kg_resolve_nodes(nodes, graph.kg_role_counts(edges))
    out = {(r.source, r.target, r.rel, r.weight, r.edge_desc)
           for r in graph.kg_resolve_edges(edges, resolved).collect()}
    # ps(5) = 1 and mv(5) = 2, so the film keeps '5' and the person becomes '5__kg_pe'.
    assert out == {("5__kg_pe", "9", "ACTED_IN", 1.0, '"lead"'),
                   ("9", "5", "DIRECTED", 1.0, ""),
                   ("5", "5__kg_co", "PRODUCED_BY", 0.5, "")}


def test_ego_graph_relation_switch_removes_edges_not_nodes(spark):
    nodes = graph.kg_normalize_nodes(_nodes(spark, [("1", "film", "Movie", 0.5), ("g1", "Drama", "Genre", 0.0)]))
    edges = graph.kg_normalize_edges(spark.createDataFrame([("1", "g1", "HAS_GENRE", 1.0, "")], KG_EDGES))
    resolved = graph.kg_resolve_nodes(nodes, graph.kg_role_counts(edges))
    resolved_edges = graph.kg_resolve_edges(edges, resolved)
    stats = graph.kg_person_stats(resolved_edges)
    centers = spark.createDataFrame([("1",)], "center string")
    off = graph.kg_ego_graph(resolved, resolved_edges, stats, centers, relations={"HAS_GENRE": False})
    assert sorted((r.element, r.node_id) for r in off.collect()) == [("node", "1"), ("node", "g1")]
    on = graph.kg_ego_graph(resolved, resolved_edges, stats, centers)
    assert sorted((r.element, r.source, r.target) for r in on.filter("element = 'edge'").collect()) == [
        ("edge", "1", "g1")]


def _graph(spark, types, edges):
    """Resolved nodes of the given types and resolved edges, as the graph build stores them."""
    nodes = spark.createDataFrame(
        [(i, i, t, i, 0.0, None, None) for i, t in types.items()],
        "node_id string, raw_id string, node_type string, label string, size_score double, year int, vote_average double",
    )
    return nodes, spark.createDataFrame(
        [(*e, "") for e in edges], "source string, target string, rel string, weight double, edge_desc string")


@pytest.mark.parametrize("some", [False, True])
def test_ego_graph_has_every_edge_between_members(spark, some):
    # Random edges between any nodes: three joined to each other, self-loops, repeats, hidden users.
    rng = random.Random(5)
    types = {str(i): rng.choice(graph.NODE_TYPES) for i in range(24)}
    edges = [(str(rng.randrange(24)), str(rng.randrange(24)), rng.choice(graph.RELATIONS), rng.choice([0.5, 1.0]))
             for _ in range(90)]
    edges += edges[:9] + [("3", "3", "RATED", 0.5), ("4", "4", "HAS_GENRE", 1.0)]
    centers = ["3", "4", "11", "nowhere", None, "3"] if some else [*types]
    nodes, edge_rows = _graph(spark, types, edges)
    got = graph.kg_ego_graph(
        nodes, edge_rows, graph.kg_person_stats(edge_rows),
        spark.createDataFrame([(c,) for c in centers], "center string"), relations={"DIRECTED": False},
    ).collect()
    expected = Counter()
    for c in {*centers} - {None}:
        near = {c} | {t for s, t, *_ in edges if s == c} | {s for s, t, *_ in edges if t == c}
        members = {n for n in near if types.get(n, "User") != "User"}
        expected.update((c, "node", n, None, None, None, None, None) for n in members)
        expected.update((c, "edge", None, s, t, r, w, r == "RATED" and w < 0.85)
                        for s, t, r, w in edges if r != "DIRECTED" and s in members and t in members)
    assert Counter(map(tuple, got)) == expected


def test_one_hop_lists_each_neighbour_once(spark):
    # Repeats in both directions, a self-loop, a missing neighbour and a link listed from one side only.
    links = [("a", "b"), ("b", "a"), ("b", "a"), ("a", "b"), ("c", "c"), ("b", "c"), ("a", None), (None, "a"), ("c", "a")]
    adjacency = spark.createDataFrame(links, "node string, neighbour string")

    def hop(centers, every_node=False):
        rows = graph.kg_one_hop(adjacency, spark.createDataFrame([(c,) for c in centers], "id string"), every_node)
        return Counter(map(tuple, rows.collect()))

    of_a, of_b, of_c = [("a", "a"), ("a", "b"), ("a", None)], [("b", "b"), ("b", "a"), ("b", "c")], [("c", "c"), ("c", "a")]
    assert hop(["a", "c", "a", "alone", None]) == Counter([*of_a, *of_c, ("alone", "alone"), (None, None)])
    adjacency = adjacency.filter("node IS NOT NULL")
    assert hop(["a", "b", "c", "alone"], every_node=True) == Counter([*of_a, *of_b, *of_c, ("alone", "alone")])


def test_only_ids_in_two_roles_can_close_a_triangle(spark):
    types = {"f1": "Movie", "f2": "Movie", "p": "Person", "g": "Genre", "u": "User", "c": "Company"}
    usual = [("p", "f1", "ACTED_IN", 1.0), ("p", "f2", "DIRECTED", 1.0), ("f1", "g", "HAS_GENRE", 1.0),
             ("f2", "g", "HAS_GENRE", 1.0), ("u", "f1", "RATED", 1.0), ("f2", "c", "PRODUCED_BY", 1.0)]

    def double(edges):
        return {r.node_id for r in graph._double_ids(_graph(spark, types, edges)[1]).collect()}

    assert double(usual) == set()
    assert double([*usual, ("f1", "f2", "ACTED_IN", 1.0), ("g", "g", "RATED", 1.0)]) == {"f1", "g"}
