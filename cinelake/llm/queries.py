"""The operators of this package over a folder of tables, with production parameters.

Each takes a Spark session and the folder that holds documents, pages and
embeddings as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.alignment import align_tokens
from cinelake.llm.bpe import decode_ids, encode_texts
from cinelake.llm.lexical import build_index, ranked_search
from cinelake.llm.line_dedup import remove_repeated_passages
from cinelake.llm.mixing import mix_sources
from cinelake.llm.nearest import nearest_neighbours
from cinelake.llm.packing import pack_documents
from cinelake.llm.quality import quality_verdicts
from cinelake.llm.secret_scan import BASE_KINDS, find_secrets
from cinelake.llm.simhash import near_duplicates
from cinelake.llm.token_counts import count_tokens
from cinelake.llm.tokens import tokenizer_path
from cinelake.llm.warc import archived_pages, page_records, read_warc, write_warc
from cinelake.sources.lake import new_location
from cinelake.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def source_mix_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes; no source repeats over twice."""
    return mix_sources(_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2.0)


def token_counts_query(spark: SparkSession, source_dir: str, cache: str | None = None) -> DataFrame:
    """Token counts of every document; with a cache folder, texts counted in earlier runs are not encoded again."""
    cache = cache or new_location(spark, "token_counts")
    return count_tokens(_table(spark, source_dir, "documents"), cache, context=1024)


def repeated_passages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    return remove_repeated_passages(_table(spark, source_dir, "documents"))


def page_archive_query(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Archive every page, store repeated payloads once, and list the records read back."""
    path = path or new_location(spark, "page_archive")
    write_warc(page_records(_table(spark, source_dir, "pages")), path)
    return archived_pages(read_warc(spark, path, types=("response", "revisit")))


def packed_sequences_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), capacity=1024)


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates for every document."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle=3, max_bits=2)


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secrets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest over the general kinds."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[F.size(_of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, source_dir, "documents"))


def nearest_vectors_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def token_alignment_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document, and how common the overlaps are."""
    found = align_tokens(
        _table(spark, source_dir, "documents"), tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(*[c for c in found.columns if c != "groups"], digest.alias("groups_sha256"))


def ranked_search_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    index = build_index(_table(spark, source_dir, "documents"))
    return ranked_search(index, _table(spark, source_dir, "benchmark"), k=10)


def encoding_round_trip_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    tokenizer = tokenizer_path(name="word_bpe_49k.json")
    decoded = decode_ids(encode_texts(_table(spark, source_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
