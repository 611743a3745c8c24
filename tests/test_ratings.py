from pyspark.sql import functions as F

from cinelake.operators.ratings import rating_gap_extremes, rating_gaps, rating_totals


def test_null_ratings_count_but_do_not_sum(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 5.0), (3, 1, None), (4, 2, None)],
        "user_id bigint, film_id bigint, rating double",
    )
    meta = spark.createDataFrame(
        [("1", "  Film  ", "2001-02-03", 5.5), ("2", None, None, 3.0)],
        "film_id string, title string, release_date string, vote_average double",
    ).withColumn("loaded_at", F.current_timestamp())
    totals = rating_totals(ratings, min_count=1)
    got = {r.film_id: (r.rating_sum, r.rating_count) for r in totals.collect()}
    assert got == {1: (9.0, 3), 2: (None, 1)}
    gaps = rating_gaps(totals, meta).collect()
    assert len(gaps) == 1
    g = gaps[0]
    assert (g.title, g.year, g.user_avg, g.user_avg_on_ten, g.delta) == ("Film", 2001, 3.0, 6.0, 0.5)


def test_zero_delta_is_on_neither_side(spark):
    gaps = spark.createDataFrame(
        [("1", "a", None, 4.0, 8.0, 8.0, 0.0, 5), ("2", "b", None, 4.0, 8.0, 7.0, 1.0, 5),
         ("3", "c", None, 4.0, 8.0, 9.0, -1.0, 9), ("10", "d", None, 4.0, 8.0, 7.0, 1.0, 5)],
        "film_id string, title string, year int, user_avg double, user_avg_on_ten double,"
        " tmdb_avg double, delta double, rating_count bigint",
    )
    rows = rating_gap_extremes(gaps, limit=12).orderBy("side", "rank").collect()
    assert [(r.side, r.rank, r.film_id) for r in rows] == [
        ("higher", 1, "2"), ("higher", 2, "10"), ("lower", 1, "3")
    ]
