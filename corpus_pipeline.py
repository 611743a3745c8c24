"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read again,
so a stage that loses executors starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.mixing import mixed_documents
from cinelake.llm.packing import pack_documents
from cinelake.llm.quality import passing_documents
from cinelake.llm.secret_scan import redact_secrets
from cinelake.llm.simhash import one_of_each
from cinelake.sources.lake import new_location, temporary_copies, write_parquet
from cinelake.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return one_of_each(docs, shingle=3, max_bits=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or sampled until their sources have their target shares."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_epochs=2.0)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces.

    Only they stay in the lake: a stage's own copies go once its output is
    written, and the outputs of the other stages when the last one is done.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    with temporary_copies(spark) as outputs:
        for _, stage in STAGES:
            location = new_location(spark, "corpus_pipeline")
            outputs.append(location)
            with temporary_copies(spark):
                write_parquet(stage(spark, docs, source_dir), location)
            docs = spark.read.parquet(location)
        outputs.remove(location)
    return docs
