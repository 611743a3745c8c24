"""Hand-worked and recomputed cases of the audit, erasure, collaboration, backtest and registration jobs."""

from __future__ import annotations

import math
from datetime import date

import numpy as np

from cinelake.operators import audit, erasure, graph_assembly
from cinelake.operators import changes as ch
from cinelake.operators import revenue_model as rm
from cinelake.operators.collaboration import collaboration_steps
from cinelake.plans import graph, revenue_model
from cinelake.sources.lake import materialize, temporary_copies
from cinelake.sources.schemas import ACCOUNTS, AUDIENCE_RATINGS, CHANGE_LOG, FILM_CATALOG


def test_audit_counts_copies_and_keeps_one(spark):
    catalog = spark.createDataFrame([(1, *[None] * 12)], FILM_CATALOG)
    accounts = spark.createDataFrame([], ACCOUNTS)
    nan = float("nan")
    rows = spark.createDataFrame(
        [(1, 1, 4.0, None)] * 3 + [(1, 1, nan, None)] * 2 + [(1, 2, 0.4, None), (1, None, None, None)],
        AUDIENCE_RATINGS,
    )
    checked = audit.check_table("audience_ratings", rows, catalog, accounts)
    counts = {r.rule: (r.rows_checked, r.rows_failed)
              for r in audit.rule_counts("audience_ratings", checked).collect()}
    assert counts == {"unknown_film": (7, 2), "repeated_row": (7, 3), "bad_rating": (7, 3)}
    assert [tuple(r) for r in audit.clean_rows("audience_ratings", checked).collect()] == [(1, 1, 4.0, None)]
    failing = audit.failing_rows("audience_ratings", checked).collect()
    assert sum(r.failing_copies for r in failing) == 8


def test_audit_of_empty_tables(spark):
    empty = spark.createDataFrame([], AUDIENCE_RATINGS)
    checked = audit.check_table("audience_ratings", empty, spark.createDataFrame([], FILM_CATALOG),
                                spark.createDataFrame([], ACCOUNTS))
    assert {(r.rows_checked, r.rows_failed) for r in audit.rule_counts("audience_ratings", checked).collect()} == {(0, 0)}


def test_erasure_knows_member_ids_in_any_spelling(spark):
    members = spark.createDataFrame([(7, "7")], "erased_id bigint, member string")
    edges = spark.createDataFrame(
        [("user_7", "1"), (" USER-7\t", "1"), ("7", "1"), ("user_70", "1"), ("user_07", "1"), ("1", "User_7"),
         (None, "2"), ("user_7", "user-7")],
        "source string, target string",
    )
    kept = erasure.erase_by_graph_id(edges, members, ["source", "target"])
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(
        map(repr, [("7", "1"), ("user_70", "1"), ("user_07", "1"), (None, "2")]))
    lost = erasure.losses_by_id("kg_edges", edges, members, ["source", "target"]).first()
    assert lost["rows_removed"] == 4


def _steps(pairs, center):
    """Plain breadth-first search over (person, film) pairs."""
    steps, queue = {center: 0} if any(p == center for p, _ in pairs) else {}, [center]
    while queue:
        person = queue.pop(0)
        films = {f for p, f in pairs if p == person}
        for other in sorted({p for p, f in pairs if f in films} - set(steps)):
            steps[other] = steps[person] + 1
            queue.append(other)
    return steps


def test_collaboration_steps_equal_a_plain_search(spark, sf_small):
    edges = materialize(graph.resolve(spark, sf_small)[1])
    pairs = {(r.source, r.target) for r in edges.filter("rel IN ('ACTED_IN', 'DIRECTED')").collect()}
    for center in [min(p for p, _ in pairs), "nobody"]:
        got = {r.node_id: r.steps for r in collaboration_steps(edges, center, materialize).collect()}
        assert got == _steps(pairs, center)


def test_backtest_equals_a_fit_per_year(spark, sf_mid):
    rows = revenue_model.features_query(spark, sf_mid).toPandas().dropna(subset=["year"])
    got = {r.year: r for r in revenue_model.backtest_job(spark, sf_mid).collect()}
    x, y, year = rows[rm.FEATURES].to_numpy(float), rows["y"].to_numpy(float), rows["year"].to_numpy(int)
    wanted = {int(v) for v in set(year) if (year < v).sum() >= 30}
    assert set(got) == wanted and wanted
    for v in wanted:
        before, now = year < v, year == v
        beta = np.linalg.solve(x[before].T @ x[before] + 2.0 * np.eye(x.shape[1]), x[before].T @ y[before])
        error = y[now] - x[now] @ beta
        base = y[now] - y[before].mean()
        assert (got[v].train_rows, got[v].test_rows) == (before.sum(), now.sum())
        assert math.isclose(got[v].rmse, math.sqrt((error**2).mean()), rel_tol=1e-6)
        assert math.isclose(got[v].bias, error.mean(), rel_tol=1e-6, abs_tol=1e-7)
        assert math.isclose(got[v].baseline_rmse, math.sqrt((base**2).mean()), rel_tol=1e-9)


def test_a_name_registered_and_deleted_in_the_batch_is_free_again(spark):
    # Made-up accounts. Ids count on from 5: ann 6, bob 7, then ann again 8.
    def insert(seq, name):
        return (seq, "account", "insert", None, None, None, None, (name, None, None, None, None, None))

    def delete(seq, target):
        return (seq, "account", "delete", target, None, None, None, None)

    accounts = spark.createDataFrame([(5, "zed", *[None] * 7)], ACCOUNTS)
    log = spark.createDataFrame(
        [insert(1, "ann"), insert(2, "Ann"), insert(3, "bob"), delete(4, 6), insert(5, "ANN"), insert(6, "ann"),
         delete(7, 8), insert(8, "ann"), insert(9, "zed"), delete(10, 5), insert(11, "ZED"), insert(12, None)],
        CHANGE_LOG,
    )
    applied = ch.apply_changes(ch.ACCOUNT, accounts, log)
    assert {(r.account_id, r.username) for r in applied.table.collect()} == {(7, "bob"), (9, "ann"), (10, "ZED")}
    assert {(r.change_seq, r.reason) for r in applied.rejected.collect()} == {
        (2, "username repeated in batch"), (6, "username repeated in batch"), (9, "username taken"),
        (12, "username missing")}


def test_assembled_nodes(spark):
    films = spark.createDataFrame(
        [(7, "Dusk", date(1999, 5, 1), 7.5, 500), (7, "Dusk", None, None, None), (8, "Dawn", None, None, None), (None, "Lost", None, 1.0, 9)],
        "film_id bigint, title string, release_date date, vote_average double, vote_count bigint",
    )
    genres = spark.createDataFrame([(7, " Drama "), (8, "Drama"), (8, " "), (8, None)], "film_id bigint, genre_name string")
    cast = spark.createDataFrame([(7, 7, " Ann "), (8, 7, ""), (8, 9, None), (8, None, "Nobody")], "film_id bigint, cast_id bigint, cast_name string")
    directors = spark.createDataFrame([(7, 7, "Ann"), (7, 10, "Bo")], "film_id bigint, director_id bigint, director_name string")
    companies = spark.createDataFrame([(7, 7, "Lantern"), (8, 7, "Lantern")], "film_id bigint, company_id bigint, company_name string")
    accounts = spark.createDataFrame(
        [(1, "ann1", None), (2, "bo2", "Bo"), (None, "ghost", None)], "account_id bigint, username string, nickname string"
    )
    nodes = graph_assembly.assemble_nodes(films, genres, cast, directors, companies, accounts).collect()
    got = {(r.node_type, r.node_id): (r.label, r.size_score, r.year, r.vote_average) for r in nodes}
    assert got == {
        ("Movie", "7"): ("Dusk", 0.5, "1999", "7.5"), ("Movie", "8"): ("Dawn", 0.0, "", ""),
        ("Person", "7"): ("Ann", 0.0, "", ""), ("Person", "9"): (None, 0.0, "", ""), ("Person", "10"): ("Bo", 0.0, "", ""),
        ("Company", "7"): ("Lantern", 0.0, "", ""), ("Genre", "genre_Drama"): ("Drama", 0.0, "", ""),
        ("User", "user_1"): ("ann1", 0.0, "", ""), ("User", "user_2"): ("Bo", 0.0, "", ""),
    }
    assert len(nodes) == len(got) == len({r.seq for r in nodes})


def test_temporary_copies_go_when_their_block_ends(spark, tmp_path):
    root = str(tmp_path)
    stays = materialize(spark.range(3), root)
    with temporary_copies(spark):
        outer = materialize(spark.range(4), root)
        with temporary_copies(spark):
            materialize(spark.range(5), root)
        assert outer.count() == 4
        assert len(list(tmp_path.glob("cinelake/_materialized/*"))) == 2
    assert stays.count() == 3
    assert len(list(tmp_path.glob("cinelake/_materialized/*"))) == 1
