"""Exact deduplication as a stateful stream.

Arriving documents are reduced to a digest, a stable identifier and a content
locator.  A streaming aggregate keeps one state row per digest, in a store on the
executors' disks with snapshots in the shared checkpoint folder.  State never
expires, so a copy is found however late it arrives.  Copies are combined before
they are shuffled, so a text that makes up a third of all rows is no hot spot.

A digest that is hit more than once is confirmed on the full bytes: the texts
behind it are compared, and should two differ, their rows are grouped by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from foldwise.session import Scratch

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    # Many small stores would else reserve some MB of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@pandas_udf(T.StringType())
def text_sha256(texts: pd.Series) -> pd.Series:
    """Hex SHA-256 of the UTF-8 text after A-Z are lower-cased; null counts as empty."""
    return pd.Series([hashlib.sha256((t or "").encode("utf-8", "replace").lower()).hexdigest() for t in texts])


@pandas_udf(T.BinaryType())
def _normal_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([(t or "").encode("utf-8", "replace").lower() for t in texts])


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def update_state(spark: SparkSession, arrivals_path: str, state_path: str, schema: str) -> DataFrame:
    """Take in all files of ``arrivals_path`` that are new, and return the state.

    ``arrivals_path`` holds Parquet files of (doc_id, key, locator) and may grow
    between calls; ``state_path`` keeps the progress, so each file counts once.  The
    state has a row per key: keep_id and locator of the largest doc_id, and group_size.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_path}/updates/batch_id={batch_id}")

    newest = F.max(F.struct("doc_id", "locator"))
    groups = (
        spark.readStream.schema(schema)
        .parquet(arrivals_path)
        .groupBy("key")
        .agg(newest.alias("kept"), F.count(F.lit(1)).alias("group_size"))
    )
    with _settings(spark, DISK_STATE):
        groups.writeStream.outputMode("update").foreachBatch(publish).option(
            "checkpointLocation", f"{state_path}/progress"
        ).trigger(availableNow=True).start().awaitTermination()
    # Both values only grow, so the last update of a key is the largest.
    updates = spark.read.schema("key string, kept struct<doc_id: long, locator: string>, group_size long")
    return (
        updates.parquet(f"{state_path}/updates/*")
        .groupBy("key")
        .agg(F.max("kept").alias("kept"), F.max("group_size").alias("group_size"))
        .select("key", F.col("kept.doc_id").alias("keep_id"), "kept.locator", "group_size")
    )


def exact_duplicates(spark: SparkSession, docs: DataFrame, key: str = "text_sha256") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of equal texts.

    Texts are equal when identical after A-Z are lower-cased; a null text counts as
    empty.  Returns doc_id, keep_id (the largest doc_id of the group), group_size,
    kept (doc_id = keep_id) and text_sha256.  ``key`` is an SQL expression over
    text_sha256 that gives the state's key.

    Repeated rows of one document all count in group_size and share one ``kept``.
    A row without doc_id stays only if no row of its group has one.  An empty table
    gives an empty result; other columns are ignored.
    """
    scratch = Scratch(spark, "exact-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    arrivals_path = scratch.path("arrivals")
    arrivals = docs.select(
        "doc_id", text_sha256("text").alias("text_sha256"), F.input_file_name().alias("locator")
    ).select("doc_id", F.expr(key).alias("key"), "locator", "text_sha256")
    arrivals.write.parquet(arrivals_path)
    arrivals = spark.read.schema(arrivals.schema).parquet(arrivals_path)
    if arrivals.isEmpty():
        return arrivals.selectExpr(
            "doc_id", "doc_id AS keep_id", "doc_id AS group_size", "true AS kept", "text_sha256"
        )
    state = update_state(
        spark, arrivals_path, scratch.path("state"), "doc_id long, key string, locator string, text_sha256 string"
    )
    found = scratch.table(
        arrivals.join(state.drop("locator"), "key").select(
            "doc_id", "keep_id", "group_size", "text_sha256", "key"
        ),
        "found",
    )
    found = _confirmed(scratch, docs, found, key)
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _confirmed(scratch: Scratch, docs: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Compare the full texts behind every key that was hit more than once."""
    hits = found.where("group_size > 1").select("doc_id").distinct().hint("shuffle_hash")
    contents = (
        docs.alias("d")
        .join(hits.alias("h"), F.expr("d.doc_id <=> h.doc_id"), "left_semi")
        .select("doc_id", _normal_bytes("text").alias("content"), text_sha256("text").alias("text_sha256"))
        .withColumn("key", F.expr(key))
    )
    groups = contents.groupBy("key", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    clashes = scratch.table(groups.groupBy("key").count().where("count > 1").select("key"), "clashes")
    if clashes.isEmpty():
        return found
    apart = contents.join(clashes, "key", "left_semi").join(groups, ["key", "content"])
    return found.join(clashes, "key", "left_anti").unionByName(apart.select(found.columns))
