import os
import tempfile

from cinelake.operators.community import review_stats_by_film
from cinelake.operators.ratings import rating_totals
from cinelake.plans import streams
from cinelake.sources.tables import read_table
from cinelake.streaming import ratings, reviews, upserts
from tests.compare import _canon


def _rows(df):
    return sorted(tuple(_canon(x) for x in r) for r in df.collect())


def _split_into_files(df, folder, parts, prefix):
    """Write a table as several files, then rename them so a stream picks them in order."""
    os.makedirs(folder, exist_ok=True)
    staging = tempfile.mkdtemp(prefix="stage-")
    df.repartition(parts).write.parquet(staging + "/t")
    files = sorted(f for f in os.listdir(staging + "/t") if f.endswith(".parquet"))
    return [(os.path.join(staging, "t", f), os.path.join(folder, f"{prefix}-{i}.parquet"))
            for i, f in enumerate(files)]


def test_rating_stream_equals_batch_totals_across_restart(spark, sf_small):
    table = read_table(spark, sf_small, "audience_ratings")
    work = tempfile.mkdtemp(prefix="ratings-stream-")
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    moves = _split_into_files(table, src, 3, "audience_ratings")
    for a, b in moves[:2]:
        os.rename(a, b)
    ratings.start_rating_totals(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    # Stop, add the last file and restart from the same checkpoint.
    os.rename(*moves[2])
    ratings.start_rating_totals(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = ratings.current_rating_totals(spark, out)
    assert _rows(got) == _rows(rating_totals(table))


def test_review_stream_ignores_redeliveries_across_batches(spark, sf_small):
    table = read_table(spark, sf_small, "film_reviews")
    work = tempfile.mkdtemp(prefix="reviews-stream-")
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    # The whole table twice, in separate files: every review is re-delivered later.
    first = _split_into_files(table, src, 2, "film_reviews-a")
    second = _split_into_files(table, src, 2, "film_reviews-b")
    for a, b in first + second:
        os.rename(a, b)
    reviews.start_review_stats(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = reviews.current_review_stats(spark, out)
    films = table.select("film_id").distinct()
    want = review_stats_by_film(table, table, films)
    assert _rows(got) == _rows(want)


def test_stream_jobs_over_a_source_folder(spark, sf_small):
    got = streams.rating_totals_stream_job(spark, sf_small)
    assert _rows(got) == _rows(rating_totals(read_table(spark, sf_small, "audience_ratings")))
    assert streams.review_stats_stream_job(spark, sf_small).count() > 0


def test_streams_read_just_their_table(spark, sf_small, tmp_path):
    table = read_table(spark, sf_small, "audience_ratings")
    table.repartition(2).write.parquet(f"{tmp_path}/audience_ratings.parquet")
    table.write.parquet(f"{tmp_path}/audience_ratings_2019.parquet")
    assert _rows(streams.rating_totals_stream_job(spark, str(tmp_path))) == _rows(rating_totals(table))


TOTALS = "film_id bigint, rating_sum double, rating_count bigint"


def _batch(spark, *totals):
    return spark.createDataFrame(list(totals), TOTALS)


def _totals(spark, out):
    return sorted(map(tuple, ratings.current_rating_totals(spark, out).collect()))


def test_compaction_leaves_an_unfinished_batch_for_later(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    write = upserts.batch_writer(out)
    write(_batch(spark, (1, 5.0, 1), (2, 3.0, 1)), 0)
    with monkeypatch.context() as stopped:  # the second batch's files are in place, but its writer is not done
        stopped.setattr(upserts, "_log", lambda *args: None)
        write(_batch(spark, (1, 9.0, 2), (3, 4.0, 1)), 1)
    before = _totals(spark, out)
    ratings.compact_rating_totals(spark, out)
    assert _totals(spark, out) == before == [(1, 5.0, 1), (2, 3.0, 1)]
    write(_batch(spark, (1, 9.0, 2), (3, 4.0, 1)), 1)  # written again after the failure
    want = [(1, 9.0, 2), (2, 3.0, 1), (3, 4.0, 1)]
    assert _totals(spark, out) == want
    ratings.compact_rating_totals(spark, out)
    ratings.compact_rating_totals(spark, out)
    assert _totals(spark, out) == want


def test_a_stopped_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    upserts.batch_writer(out)(_batch(spark, (1, 5.0, 1)), 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(upserts, "_log", lambda *args: None)
        ratings.compact_rating_totals(spark, out)
    assert _totals(spark, out) == [(1, 5.0, 1)]


def test_the_stream_removes_batches_that_another_process_compacted(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    write = upserts.batch_writer(out)
    for batch in range(3):
        write(_batch(spark, (batch, 1.0, 1)), batch)
        with monkeypatch.context() as elsewhere:
            elsewhere.setattr(upserts, "_written", set())
            ratings.compact_rating_totals(spark, out)
    assert len(os.listdir(f"{out}/_batches")) == 2
    write(_batch(spark, (3, 1.0, 1)), 3)
    assert sorted(name[0] for name in os.listdir(f"{out}/_batches")) == ["2", "3"]
    assert len(_totals(spark, out)) == 4
    assert len(upserts.unneeded_folders(spark, out)) == 3  # two batches, and a snapshot that its own process left
