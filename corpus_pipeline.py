"""From raw documents to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run`` writes the
result of every stage and gives it to the next one.  All stages but the last return
the columns of the documents they were given.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import tokens
from foldwise.llm.exact_duplicates import exact_duplicates
from foldwise.llm.near_duplicates import near_duplicates
from foldwise.llm.packing import packed_documents
from foldwise.llm.quality_rules import fit_quality, with_good_quality
from foldwise.llm.repeated_passages import repeated_passages, without_passages
from foldwise.session import Scratch


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those whose verdict is not to keep them."""
    dropped = verdicts.where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_good_quality(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text that is equal but for the case of A-Z.

    Rows are told apart by text and doc_id, so different texts under one doc_id all stay.
    A null text counts as empty; of texts that only rows without doc_id have, one stays.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    verdicts = exact_duplicates(spark, docs).groupBy(F.concat("text_sha256", doc_id).alias("__row"))
    verdicts = Scratch(spark, "distinct-texts").table(verdicts.agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "rows")
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.withColumn("__row", F.concat(F.sha2(lower, 256), doc_id))
    rest = rows.join(verdicts.where("NOT kept").select("__row").hint("shuffle_hash"), "__row", "left_anti")
    repeated = verdicts.where("kept AND n > 1").select("__row")
    if not repeated.isEmpty():
        once = rest.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
        rest = rest.join(repeated, "__row", "left_anti").unionByName(once)
    return rest.select(docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_duplicates(spark, docs))


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    rest = without_passages(docs, repeated_passages(spark, docs))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packed_documents(docs, tokens.ranks_path())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("substring dedup", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
