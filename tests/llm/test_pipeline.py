"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from cinelake.sources.lake import lake_root, materialize


def test_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_small))
        assert docs.columns == columns
        if name != "source mix":
            assert 0 < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_a_run_leaves_only_its_result(spark, sf_small):
    lake = Path(lake_root(spark).removeprefix("file:"))
    folders = lambda: {file.parent for file in lake.rglob("*.parquet")}
    before = folders()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.count() > 0
    assert folders() - before == {Path(file.removeprefix("file://")).parent for file in packed.inputFiles()}
