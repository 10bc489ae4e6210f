"""Near-duplicate documents: similarity sketches, banding, exact verification.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; a group is a connected component of these links.

1. Each document gets a *fast similarity sketch*.  In round i every shingle falls
   into one hashed bin with a hashed value, and the smallest value fills a bin that
   earlier rounds left open.  After T such rounds, T more put every shingle into one
   fixed bin each, so all T coordinates are always filled.  Two coordinates agree
   with a probability equal to the similarity.
2. Documents with equal shingle sets collapse into one node, so thousands of exact
   copies cost as much as one.
3. Coordinates are banded.  In every bucket all nodes are compared with the smallest
   one only, which keeps the pairs linear in the bucket.
4. Links found so far are joined into components, and looser likenesses into families.
   In a family that holds several components, the documents outside the largest one are
   compared with all others, block by block within tasks, which return links only.
5. Nodes of different families that share a bucket are compared pair by pair.  So no
   link between different texts that share a bucket is lost, and no group emits all
   its pairs.

Every link is confirmed on the full shingle sets.

With 30 bands of 5 coordinates a pair of similarity 0.85 shares no bucket with
probability 2e-8, and one of 0.8 with 7e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.words import WordList, mix, slices
from foldwise.session import Scratch

BANDS, ROWS = 30, 5
#: Similarity in per cent from which documents belong to one family.
FAMILY_PERCENT = 45
#: Documents on each side of a comparison of blocks.
BLOCK = 256

_OPEN = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; rows of empty sets stay open."""
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    out = np.full(len(sets) * size, _OPEN, np.uint64)
    items = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), lengths)
    for i in range(2 * size):
        if not len(items):
            break
        value = mix(items ^ mix(np.array([i + 1], np.uint64)))
        place = (value % np.uint64(size)).astype(np.int64) if i < size else i - size
        at = owner * size + place
        free = out[at] == _OPEN
        np.minimum.at(out, at[free], value[free])
        unfilled = (out.reshape(-1, size) == _OPEN).any(axis=1)[owner]
        items, owner = items[unfilled], owner[unfilled]
    return out.reshape(len(sets), size)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit bucket key per band."""
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketches), 1))
    parts = sketches.reshape(len(sketches), bands, rows)
    for i in range(rows):
        keys = mix(keys * np.uint64(31) + parts[:, :, i])
    return keys


def _features(frames: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for frame in slices(frames):
        sets = WordList(frame["text"]).shingle_sets()
        sketches = similarity_sketches(sets, bands * rows)
        bits = np.packbits((mix(sketches[:, :128]) & np.uint64(1)).astype(bool), axis=1)
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"].to_numpy(),
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": list(band_keys(sketches, bands, rows).view(np.int64)),
                "bits": list(np.ascontiguousarray(bits).view(np.int64)),
            }
        )


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames):
        sets = WordList(frame["text"]).shingle_sets()
        yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "shingles": [s.view(np.int64) for s in sets]})


def _close(a: str, b: str, percent: int, deviations: float = 6) -> F.Column:
    """Whether the 128 sketch bits allow a similarity of ``percent``, give or take some deviations."""
    share = (1 - percent / 100) / 2
    most = 128 * share + deviations * (128 * share * (1 - share)) ** 0.5
    return sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(2)) <= int(most) + 1


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their sets' intersection and union."""
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
        .withColumn("common", F.size(F.array_intersect("sa", "sb")))
    )
    return both.select("a", "b", "common", (F.size("sa") + F.size("sb") - F.col("common")).alias("either"))


def _links_of_blocks(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each node of the side "few" one link to every other component it reaches among "all"."""
    few, many = frame[frame["few"]], frame[~frame["few"]]
    links = []
    if len(few) and len(many):
        sizes = many["shingles"].str.len().to_numpy()
        values = np.concatenate(many["shingles"].to_list())
        order = np.argsort(values)
        values, owner = values[order], np.repeat(np.arange(len(many)), sizes)[order]
        nodes, components = many["node"].to_numpy(), many["component"].to_numpy()
        for node, component, own in zip(few["node"], few["component"], few["shingles"], strict=True):
            first = np.searchsorted(values, own)
            count = np.searchsorted(values, own, side="right") - first
            hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[hits], minlength=len(many))
            linked = (100 * common >= percent * (len(own) + sizes - common)) & (components != component)
            _, one = np.unique(components[linked], return_index=True)
            links += [(node, other) for other in nodes[linked][one]]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _family_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components of the same family; ``placed`` has node, family and component."""
    parts = placed.groupBy("family", "component").count()
    largest = (
        parts.groupBy("family")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
            F.max("count").alias("most"),
        )
        .where("most < size")
        .select(
            "family",
            "largest",
            F.ceil(F.col("size") / BLOCK).alias("blocks"),
            F.ceil((F.col("size") - F.col("most")) / BLOCK).alias("few_blocks"),
        )
    )
    members = placed.join(largest, "family").join(sets.withColumnRenamed("doc_id", "node"), "node")
    spread = F.xxhash64("node")

    def side(rows: DataFrame, few: bool, own: str, other: str) -> DataFrame:
        cells = F.explode(F.sequence(F.lit(0).cast("long"), F.col("few_blocks" if not few else "blocks") - 1))
        return rows.select(
            "family", F.pmod(spread, F.col("few_blocks" if few else "blocks")).alias(own), cells.alias(other),
            F.lit(few).alias("few"), "node", "component", "shingles",
        ).select("family", "i", "j", "few", "node", "component", "shingles")

    cells = side(members.where("component <> largest"), True, "i", "j").union(side(members, False, "j", "i"))
    return cells.groupBy("family", "i", "j").applyInPandas(
        lambda frame: _links_of_blocks(frame, percent), "a long, b long"
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of near-duplicates.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id
    reachable by links, itself included) and kept (doc_id = component_id).
    ``percent`` is the least similarity in per cent.

    A null or empty text, or one without words, has no shingles and is linked with
    nothing.  Rows that repeat a doc_id count as one document whose texts may all
    link.  A row without doc_id is linked with nothing, has no component and is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    scratch = Scratch(spark, "near-duplicates")
    alike = min(percent, FAMILY_PERCENT)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    features = scratch.table(
        docs.mapInPandas(
            lambda frames: _features(frames, bands, rows),
            "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>",
        ),
        "features",
    )
    nodes = (
        features.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits"))
    )
    buckets = scratch.table(nodes.select("node", "bits", F.explode("bands").alias("bucket")), "buckets")
    shared = (
        buckets.groupBy("bucket")
        .agg(F.min(F.struct("node", "bits")).alias("first"), F.max("node").alias("last"))
        .where("first.node < last")
        .select("bucket", F.col("first.node").alias("first"), F.col("first.bits").alias("first_bits"))
    )
    members = scratch.table(buckets.join(shared, "bucket"), "members")
    scratch.drop(buckets)

    wanted = members.select(F.col("node").alias("doc_id")).distinct().hint("shuffle_hash")
    sets = scratch.table(
        docs.join(wanted, "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, shingles array<long>").distinct(),
        "sets",
    )
    to_first = (
        members.where(F.col("node") != F.col("first"))
        .where(_close("bits", "first_bits", alike, deviations=3.5))
        .select(F.col("first").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    likeness = scratch.table(_compared(to_first, sets), "likeness")
    links = likeness.where(f"100 * common >= {percent} * either").select("a", "b")
    joined = connected_components(scratch, links)
    families = connected_components(scratch, likeness.where(f"100 * common >= {alike} * either"))
    placed = scratch.table(
        families.withColumnRenamed("component", "family")
        .join(joined, "node", "left")
        .select("node", "family", F.coalesce("component", "node").alias("component")),
        "placed",
    )
    inner = _family_links(placed, sets, percent)

    apart = members.join(placed, "node", "left").withColumn("family", F.coalesce("family", "node"))
    several = apart.groupBy("bucket").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    apart = apart.join(several.select("bucket"), "bucket").where(F.col("node") != F.col("first"))
    outer = (
        apart.alias("x")
        .join(apart.alias("y"), "bucket")
        .where("x.family < y.family")
        .where(_close("x.bits", "y.bits", percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    outer = _compared(outer, sets).where(f"100 * common >= {percent} * either").select("a", "b")
    more = scratch.table(inner.union(outer), "links")
    groups = joined if more.isEmpty() else connected_components(scratch, links.union(more))
    scratch.drop(members, placed, sets)

    named = (
        nodes.select("set_key", "node")
        .join(groups, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component_id"))
    )
    return (
        features.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
