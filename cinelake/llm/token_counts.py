"""Token counts of whole texts, kept in a table of counts by content digest.

Texts repeat within a corpus and between its versions, and encoding is by far
the dearest step. Counts are therefore stored under the digests of the text and
of the tokenizer file; only texts that have no stored count are encoded, each
once, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tokens import encoder, tokenizer_digest, tokenizer_path

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"
_NO_ID = -(2**63)


def content_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes. Null counts as empty.

    Nothing else is normalised, as any change to the text could change its tokens.
    """
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer, one row per digest; none before the first write."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException:
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    mine = stored.filter(F.col("tokenizer") == tokenizer)
    return mine.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            counts = [len(encode(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"]
            )

    return run


def count_tokens(
    docs: DataFrame, cache: str, tokenizer: str | None = None, context: int = 1024
) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `context` tokens) for every document.

    `cache` is a folder of stored counts on storage that all executors share;
    new counts are appended to it. A rerun after a failure may append a count
    twice, as may a row that repeats with its id; reading evens that out. Null text counts as empty and has no
    tokens. Repeated rows and null ids are kept as they are; other columns are
    ignored.
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)
    version = tokenizer_digest(path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({
        "digest": content_digest(F.col("text")),
        "holder": F.coalesce("doc_id", F.lit(_NO_ID)),
    })
    # One document stands for all that hold the same text, so texts move by document
    # and a text with very many copies does not gather in one task.
    missing = (
        texts.groupBy("digest").agg(F.min("holder").alias("holder"))
        .join(read_cache(spark, cache, version), "digest", "left_anti")
    )
    counted = (
        texts.select("holder", "digest", "text")
        .join(missing.hint("shuffle_hash"), ["holder", "digest"], "left_semi")
        .select("digest", "text")
        .mapInArrow(_count(path), "digest binary, n_tokens bigint")
    )
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return (
        texts.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
        .join(read_cache(spark, cache, version), "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
    )
