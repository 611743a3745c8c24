"""Inputs in other forms than the usual: folders of part files, other time zones, long ids, many ties."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators.community import _iso_local
from cinelake.operators.graph import normalize_id
from cinelake.operators.quantiles import order_statistics
from cinelake.plans import community, ratings, revenue_model, streams
from cinelake.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("parts", [1, 5])
def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path, parts):
    for name in ("audience_ratings", "film_reviews", "film_catalog"):
        read_table(spark, sf_small, name).repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
    totals = streams.rating_totals_stream_job(spark, str(tmp_path))
    want = ratings.totals_query(spark, sf_small)
    assert totals.count() > 0 and _rows(totals) == _rows(want.select(*totals.columns))
    stats = streams.review_stats_stream_job(spark, str(tmp_path))
    batch = community.review_stats_query(spark, sf_small)
    known = {r.film_id: r[1] for r in batch.collect()}
    assert stats.count() > 0
    assert all(known[r.film_id] == r.review_count for r in stats.collect() if r.film_id in known)


def test_review_dates_do_not_pass_through_the_session_zone(spark):
    times = [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 2, 30, 5), dt.datetime(2021, 3, 14, 2, 30, 0, 500_000), dt.datetime(2021, 3, 14, 2, 30, 0, 1)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(_iso_local(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == ["2021-03-14T02:30", "2021-03-14T02:30:05", "2021-03-14T02:30:00.500", "2021-03-14T02:30:00.000001"]


def test_ids_are_rounded_as_text(spark):
    cases = {
        "862.0": "862", " 862 ": "862", "9007199254740993": "9007199254740993", "12345678901234567890.0": "12345678901234567890",
        "0.49999999999999994": "0", "0.5": "1", "1.5": "2", "-1.5": "-1", "-1.51": "-2", "-0.2": "0", "007": "7", "0": "0",
        "9.9": "10", "1e3": "1e3", "user_5": "user_5", "": "",
    }
    got = spark.createDataFrame([(c,) for c in cases], "id string").select("id", normalize_id(F.col("id")).alias("n")).collect()
    assert {r.id: r.n for r in got} == cases


def test_a_value_that_half_of_the_rows_share_is_read_without_a_sort(spark, monkeypatch):
    table = spark.range(10_000).select(F.when(F.col("id") % 2 == 0, 5.0).otherwise(F.col("id") / 1000).alias("x"))
    monkeypatch.setattr(type(table), "offset", lambda *_: pytest.fail("sorted up to the rank"))
    assert order_statistics(table, "x", [5000]) == [5.0]


def test_too_few_films_leave_no_files(spark, sf_small, tmp_path):
    source, root = tmp_path / "source", tmp_path / "out"
    for name in ("film_meta", "film_genres", "film_companies", "film_cast"):
        read_table(spark, sf_small, name).limit(5).write.parquet(f"{source}/{name}.parquet")
    with pytest.raises(ValueError):
        revenue_model.residual_analysis_job(spark, str(source), root=str(root))
    assert not os.path.exists(root)
