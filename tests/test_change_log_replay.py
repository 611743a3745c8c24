"""The set-based replay equals a plain one-by-one replay of the change log."""

from __future__ import annotations

from cinelake.operators import changes as ch
from cinelake.plans.maintenance import apply_change_log_job
from cinelake.sources.tables import read_table
from tests.compare import _canon

FILM_SET = ["title", "original_language", "overview", "release_date", "budget", "revenue", "runtime",
            "vote_average", "poster_path"]


def _replay(rows, key, columns, changes, entity, insert_row, update_fields, taken=None):
    """Apply changes one at a time to a list of row dicts; return rows and counts."""
    table = [dict(r) for r in rows]
    next_id = max((r[key] for r in table), default=0)
    counts = {"inserted": 0, "updated": 0, "deleted": 0, "rejected": 0}
    for c in changes:
        if c["entity"] != entity:
            continue
        if c["op"] == "insert":
            if taken is not None:
                name = c["account"]["username"]
                live = {r["username"].lower() for r in table}
                if name is None or name.lower() in live:
                    counts["rejected"] += 1
                    continue
            next_id += 1
            table.append(insert_row(next_id, c))
            counts["inserted"] += 1
        elif c["op"] == "update":
            hit = [r for r in table if r[key] == c["target_id"]]
            for r in hit:
                r.update(update_fields(c))
            counts["updated"] += bool(hit)
        elif c["op"] == "delete":
            before = len(table)
            table = [r for r in table if r[key] != c["target_id"]]
            counts["deleted"] += len(table) < before
    return [tuple(r[k] for k in columns) for r in table], counts


def test_replay_matches_one_by_one(spark, sf_small):
    log = sorted((r.asDict(recursive=True) for r in read_table(spark, sf_small, "change_log").collect()),
                 key=lambda c: c["change_seq"])
    films = [r.asDict() for r in read_table(spark, sf_small, "film_catalog").collect()]
    reviews = [r.asDict() for r in read_table(spark, sf_small, "film_reviews").collect()]
    accounts = [r.asDict() for r in read_table(spark, sf_small, "accounts").collect()]

    film_rows, film_counts = _replay(
        films, "film_id", ch.FILM.columns, log, "film",
        lambda i, c: {"film_id": i, **{k: c["film"][k] for k in FILM_SET},
                      "vote_count": None, "popularity": None, "keywords": None},
        lambda c: {k: c["film"][k] for k in FILM_SET},
    )
    review_rows, review_counts = _replay(
        reviews, "review_id", ch.REVIEW.columns, log, "review",
        lambda i, c: {"review_id": i, **{k: c["review"][k] for k in
                      ("account_id", "film_id", "rating", "content", "sentiment")},
                      "created_at": c["changed_at"], "updated_at": None},
        lambda c: {"rating": c["review"]["rating"], "content": c["review"]["content"],
                   "sentiment": c["review"]["sentiment"], "updated_at": c["changed_at"]},
    )
    a = lambda c: c["account"]
    account_rows, account_counts = _replay(
        accounts, "account_id", ch.ACCOUNT.columns, log, "account",
        lambda i, c: {"account_id": i, "username": a(c)["username"],
                      "nickname": a(c)["nickname"] if a(c)["nickname"] is not None else a(c)["username"],
                      "avatar": a(c)["avatar"], "email": a(c)["email"],
                      "role": a(c)["role"] if a(c)["role"] is not None else "USER",
                      "status": a(c)["status"] if a(c)["status"] is not None else 1,
                      "created_at": c["changed_at"], "updated_at": c["changed_at"]},
        lambda c: {**{k: a(c)[k] for k in ("nickname", "avatar", "email", "role", "status")},
                   "updated_at": c["changed_at"]},
        taken=True,
    )

    changes = read_table(spark, sf_small, "change_log")
    for spec, table_name, want in ((ch.FILM, "film_catalog", film_rows),
                                   (ch.REVIEW, "film_reviews", review_rows),
                                   (ch.ACCOUNT, "accounts", account_rows)):
        got = ch.apply_changes(spec, read_table(spark, sf_small, table_name), changes).table
        canon = lambda rows: sorted((tuple(_canon(x) for x in r) for r in rows), key=repr)
        assert canon(got.collect()) == canon(want), table_name

    summary = {r.entity: r.asDict() for r in apply_change_log_job(spark, sf_small).collect()}
    for entity, counts, rows in (("film", film_counts, film_rows), ("review", review_counts, review_rows),
                                 ("account", account_counts, account_rows)):
        assert {k: summary[entity][k] for k in counts} == counts, entity
        assert summary[entity]["rows_after"] == len(rows)
