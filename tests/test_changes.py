import datetime as dt

from pyspark.sql import functions as F

from cinelake.operators import changes as ch
from cinelake.sources.schemas import ACCOUNTS, CHANGE_LOG, FILM_CATALOG

T0 = dt.datetime(2026, 1, 1, 12, 0)


def _films(spark, rows):
    full = [(i, t, None, None, None, b, None, None, None, 10, 1.0, None, None) for i, t, b in rows]
    return spark.createDataFrame(full, FILM_CATALOG)


def _change(seq, entity, op, target=None, film=None, review=None, account=None):
    return (seq, entity, op, target, T0 + dt.timedelta(minutes=seq), film, review, account)


def _film_struct(title, budget=None):
    return (title, None, None, None, budget, None, None, None, None)


def test_null_update_overwrites_every_row_of_the_id(spark):
    films = _films(spark, [(1, "a", 5), (1, "b", 6), (2, "c", 7)])
    log = spark.createDataFrame(
        [_change(1, "film", "update", 1, film=_film_struct("x", 9)),
         _change(2, "film", "update", 1, film=_film_struct(None, 3)),
         _change(3, "film", "update", 99, film=_film_struct("ghost"))],
        CHANGE_LOG,
    )
    out = ch.update_rows(ch.FILM, films, log).orderBy("film_id", "budget").collect()
    assert [(r.film_id, r.title, r.budget, r.vote_count) for r in out] == [
        (1, None, 3, 10), (1, None, 3, 10), (2, "c", 7, 10)]


def test_inserts_get_ids_after_the_largest(spark):
    films = _films(spark, [(7, "a", 1), (3, "b", 1)])
    log = spark.createDataFrame(
        [_change(5, "film", "insert", film=_film_struct("second")),
         _change(2, "film", "insert", film=_film_struct("first")),
         _change(3, "film", "delete", 3)],
        CHANGE_LOG,
    )
    out = ch.append_rows(ch.FILM, films, log).filter(F.col("film_id") > 7).orderBy("film_id").collect()
    assert [(r.film_id, r.title, r.vote_count) for r in out] == [(8, "first", None), (9, "second", None)]
    kept, existed = ch.delete_rows(ch.FILM, films, log)
    assert [r.film_id for r in kept.collect()] == [7]
    assert [r.film_id for r in existed.collect()] == [3]


def _accounts(spark, names):
    # Made-up accounts for the test.
    rows = [(i + 1, n, None, None, None, "USER", 1, T0, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, ACCOUNTS)


def _acct(username, nickname=None, role=None, status=None):
    return (username, nickname, None, None, role, status)


def test_registration_rejects_taken_and_repeated_names(spark):
    accounts = _accounts(spark, ["Alice", "bob"])
    log = spark.createDataFrame(
        [_change(1, "account", "insert", account=_acct("ALICE")),
         _change(2, "account", "insert", account=_acct("carol")),
         _change(3, "account", "insert", account=_acct("Carol", role="ADMIN")),
         _change(4, "account", "insert", account=_acct(None)),
         _change(5, "account", "insert", account=_acct("dave", nickname="D", status=0))],
        CHANGE_LOG,
    )
    snapshot, rejected = ch.register_accounts(accounts, log)
    new = snapshot.filter("account_id > 2").orderBy("account_id").collect()
    assert [(r.account_id, r.username, r.nickname, r.role, r.status) for r in new] == [
        (3, "carol", "carol", "USER", 1), (4, "dave", "D", "USER", 0)]
    assert new[0].created_at == new[0].updated_at == T0 + dt.timedelta(minutes=2)
    assert sorted(r.change_seq for r in rejected.collect()) == [1, 3, 4]


def test_replay_follows_change_order(spark):
    films = _films(spark, [(1, "a", 5), (2, "b", 6)])
    log = spark.createDataFrame(
        [_change(1, "film", "delete", 1),
         _change(2, "film", "update", 1, film=_film_struct("late")),  # finds nothing
         _change(3, "film", "insert", film=_film_struct("new")),      # gets id 3
         _change(4, "film", "update", 3, film=_film_struct("renamed")),
         _change(5, "film", "update", 2, film=_film_struct("b2")),
         _change(6, "film", "delete", 3),
         _change(7, "film", "delete", 3)],                            # already gone
        CHANGE_LOG,
    )
    applied = ch.apply_changes(ch.FILM, films, log)
    assert [(r.film_id, r.title) for r in applied.table.collect()] == [(2, "b2")]
    assert applied.inserted.count() == 1
    assert sorted(r.change_seq for r in applied.updated.collect()) == [4, 5]
    assert sorted(r.change_seq for r in applied.deleted.collect()) == [1, 6]


def test_replay_frees_a_deleted_name(spark):
    accounts = _accounts(spark, ["alice"])
    log = spark.createDataFrame(
        [_change(1, "account", "insert", account=_acct("Alice")),   # taken
         _change(2, "account", "delete", 1),
         _change(3, "account", "insert", account=_acct("ALICE")),   # free now
         _change(4, "account", "insert", account=_acct("alice"))],  # taken by seq 3
        CHANGE_LOG,
    )
    applied = ch.apply_changes(ch.ACCOUNT, accounts, log)
    assert [(r.account_id, r.username) for r in applied.table.collect()] == [(2, "ALICE")]
    assert sorted(r.change_seq for r in applied.rejected.collect()) == [1, 4]
