import glob
import os
import tempfile

from pyspark.sql import functions as F

from cinelake.plans import exports
from cinelake.sources import kg_csv
from cinelake.sources.tables import read_table


def _part_text(path):
    return "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{path}/part-*")))


def test_quoting_dialect(spark):
    out = tempfile.mkdtemp(prefix="kgcsv-") + "/nodes"
    nodes = spark.createDataFrame(
        [("1", "a,b", "Movie", None, "", "7.5", 1), ("2", 'q"r', "Person", 1e-4, None, None, 2)],
        "node_id string, label string, node_type string, size_score double, year string,"
        " vote_average string, seq bigint",
    ).coalesce(1)
    kg_csv.export_kg_nodes(nodes, out)
    text = _part_text(out)
    assert text == ('node_id,label,type,size_score,year,vote_average\n'
                    '1,"a,b",Movie,0.0,,7.5\n2,"q""r",Person,1.0E-4,,\n')
    assert not text.startswith("﻿")


def test_round_trip_with_bom_and_blank_lines(spark, sf_small):
    edges = read_table(spark, sf_small, "kg_edges")
    exported = exports.export_edges_job(spark, sf_small)
    want = sorted(tuple(r) for r in exported.collect())
    assert len(want) == edges.count()
    # Rewrite the export as one file with a byte-order mark and empty lines, as
    # other tools produce it; the reader must give the same records back.
    folder = tempfile.mkdtemp(prefix="kgcsv-")
    files = sorted(glob.glob(f"{exported.inputFiles()[0].rsplit('/', 1)[0].replace('file:', '')}/part-*"))
    body = []
    for i, f in enumerate(files):
        lines = open(f, encoding="utf-8", newline="").read()
        if i:
            lines = lines.split("\n", 1)[1]
        body.append(lines)
    with open(os.path.join(folder, "edges.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿" + "\n\n".join(body) + "\n\n")
    back = kg_csv.read_kg_edges_csv(spark, folder)
    assert sorted(tuple(r) for r in back.collect()) == want
    weights = {r.weight for r in back.select("weight").distinct().collect()}
    assert "1.0" in weights


def test_edge_desc_header_accepted(spark):
    folder = tempfile.mkdtemp(prefix="kgcsv-")
    with open(os.path.join(folder, "e.csv"), "w", encoding="utf-8") as fh:
        fh.write('source,target,rel,weight,edge_desc\n1,2,ACTED_IN,,"as ""lead"", uncredited"\n')
    rows = kg_csv.read_kg_edges_csv(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("1", "2", "ACTED_IN", "", 'as "lead", uncredited')]


def test_csv_weights_and_sizes_follow_text_rules(spark):
    from cinelake.operators import graph as g

    edges = spark.createDataFrame(
        [("1", "2", "ACTED_IN", "", ""), ("1", "2", "ACTED_IN", "abc", ""), ("1", "2", "ACTED_IN", "0.8", "")],
        "source string, target string, rel string, weight string, desc string",
    )
    nodes = spark.createDataFrame(
        [("1", "p", "Person", "", "", ""), ("2", "m", "Movie", "0.5", "1999", "7.1")],
        "node_id string, label string, type string, size_score string, year string, vote_average string",
    )
    n = g.kg_normalize_nodes(g.kg_nodes_from_records(nodes))
    e = g.kg_normalize_edges(g.kg_edges_from_records(edges))
    resolved = g.kg_resolve_nodes(n, g.kg_role_counts(e))
    weights = sorted(r.weight for r in g.kg_resolve_edges(e, resolved).collect())
    assert weights == [0.0, 0.8, 1.0]
    sizes = {r.node_id: r.size_score for r in resolved.collect()}
    assert sizes == {"1": 0.0, "2": 0.5}


def test_build_from_exports_equals_direct_build(spark, sf_small):
    from cinelake.plans import graph as graph_jobs

    counts = {r.graph_table: r.row_count for r in graph_jobs.build_from_csv_job(spark, sf_small).collect()}
    direct = {r.graph_table: r.row_count for r in graph_jobs.build_job(spark, sf_small).collect()}
    assert counts["nodes"] > 0 and counts["edges"] > 0
    assert counts == direct


def test_files_with_other_column_orders_and_sizes(spark):
    from cinelake.operators import graph as g

    folder = tempfile.mkdtemp(prefix="kgcsv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("label,node_id,type\nfirst,1,Movie\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("node_id,label,type\n1,later,Movie\n" + "".join(f"{i},x,Movie\n" for i in range(2, 500)))
    records = kg_csv.read_kg_nodes_csv(spark, folder, with_position=True)
    assert {(r.node_id, r.label) for r in records.collect()} >= {("1", "first"), ("1", "later"), ("2", "x")}
    nodes = g.kg_normalize_nodes(g.kg_nodes_from_records(records))
    no_edges = spark.createDataFrame([], "id string, ps bigint, mv bigint")
    labels = {r.node_id: r.label for r in g.kg_resolve_nodes(nodes, no_edges).collect()}
    assert labels["1"] == "first"


def test_headers_of_many_files_take_a_fixed_number_of_jobs(spark, tmp_path):
    def jobs(count):
        folder = tmp_path / f"with space {count}"
        folder.mkdir()
        for i in range(count):
            head, row = ("source,target,rel", f"a{i},b,X") if i % 2 else ("\ufefftarget,source,rel", f"b,a{i},X")
            (folder / f"part-{i}.csv").write_text(f"\n{head}\n{row}\n" if i % 3 else f"{head}\n{row}\n", encoding="utf-8")
        spark.sparkContext.setJobGroup(f"headers-{count}", "")
        edges = kg_csv.read_kg_edges_csv(spark, str(folder))
        used = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"headers-{count}"))
        assert sorted((r.source, r.target) for r in edges.collect()) == sorted((f"a{i}", "b") for i in range(count))
        return used

    assert jobs(200) == jobs(100)
    spark.sparkContext.setJobGroup("", "")
