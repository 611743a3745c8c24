import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators.quadrant import quadrant_medians_approx
from cinelake.plans import quadrant as quadrant_jobs
from cinelake.sources.lake import commit, current_location, materialize, new_location


@pytest.mark.parametrize("eps", [0.01, 0.05])
def test_approximate_medians_stay_within_rank_error(spark, sf_mid, eps):
    points = quadrant_jobs.points_query(spark, sf_mid).toPandas()
    row = quadrant_medians_approx(spark.createDataFrame(points), eps).first()
    n = len(points)
    assert row.n == n
    need = int(np.floor((0.5 - eps) * n))
    for col, v in (("roi_log", row.roi_log_median), ("vote_average", row.vote_median)):
        values = points[col].to_numpy()
        assert (values <= v).sum() >= need and (values >= v).sum() >= need


def test_exact_medians_match_numpy(spark, sf_mid):
    points = quadrant_jobs.points_query(spark, sf_mid).toPandas()
    got = quadrant_jobs.medians_query(spark, sf_mid).first()
    assert got.roi_log_median == pytest.approx(float(np.median(points["roi_log"])))
    assert got.vote_median == pytest.approx(float(np.median(points["vote_average"])))


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    points = quadrant_jobs.points_query(spark, sf_mid)
    a = sorted(map(tuple, points.select("film_id", "roi").collect()))
    b = sorted(map(tuple, points.repartition(7, "title").select("film_id", "roi").collect()))
    assert a == b


def test_commit_log_points_at_newest_run(spark):
    assert current_location(spark, "never_written") is None
    first = new_location(spark, "probe_job")
    second = new_location(spark, "probe_job")
    assert first != second
    commit(spark, "probe_job", first)
    commit(spark, "probe_job", second)
    assert current_location(spark, "probe_job") == second


def test_materialize_keeps_rows(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    copy = materialize(df)
    assert sorted(r.sq for r in copy.collect()) == [i * i for i in range(100)]


def test_graph_queries_run_on_the_stored_build(spark, sf_small):
    from cinelake.operators import graph as g
    from cinelake.plans import graph as graph_jobs

    counts = {r.graph_table: r.row_count for r in graph_jobs.build_job(spark, sf_small).collect()}
    nodes, edges = graph_jobs.load_built_graph(spark)
    assert (nodes.count(), edges.count()) == (counts["nodes"], counts["edges"])
    assert nodes.groupBy("node_id").count().filter("count > 1").count() == 0
    ends = edges.select(F.col("source").alias("node_id")).union(edges.select("target"))
    assert ends.join(nodes, "node_id", "left_anti").count() == 0
    stats = g.kg_person_stats(edges)
    assert g.kg_top_people(stats, "director").count() > 0
