"""Each operator applied to a whole table of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import (
    collocations,
    exact_duplicates as exact,
    near_duplicates as near,
    packing,
    quality_rules as quality,
    repeated_passages as passages,
    secrets,
    segmentation,
    sharding,
    tokens,
    url_filters,
    whitening,
)

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 per cent."""
    return near.near_duplicates(spark, _table(spark, data_dir, "documents"), percent=85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.token_counts(_table(spark, data_dir, "documents"), tokens.ranks_path())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text."""
    return exact.exact_duplicates(spark, _table(spark, data_dir, "documents"))


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document, and whether the best one decodes to its text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.segmentations(docs, model).select(
        "doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "scores", "changes", F.crc32("decoded").alias("decoded_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.packed_documents(_table(spark, data_dir, "documents"), tokens.ranks_path())
    return _with_checksum(pieces)


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that near-duplicate one of an earlier document."""
    return passages.repeated_passages(spark, _table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    return quality.quality_rules(docs, quality.fit_quality(docs, _table(spark, data_dir, "labels")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked."""
    pages = _table(spark, data_dir, "pages")
    return url_filters.url_verdicts(pages, url_filters.fit_url_model(url_filters.labelled_by_terms(pages)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, and the one it has once a ninth shard is added."""
    docs = _table(spark, data_dir, "documents")
    return sharding.sharded(docs, sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two and three words that belong together most in each language."""
    return collocations.collocations(spark, _table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, uncorrelated and of unit variance, a row each."""
    rows = whitening.whitened(spark, _table(spark, data_dir, "embeddings"))
    each = "posexplode(arrays_zip(whitened, explained)) AS (place, part)"
    return rows.select("*", F.expr(each)).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "part.whitened", "part.explained", "identity_error",
    )


def published_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords and keys in every document, examples told apart from live ones by who publishes them."""
    return secrets.secret_scan(spark, _table(spark, data_dir, "documents"))
