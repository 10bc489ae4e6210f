"""Place rows in shards by a weighted hash tree.

A shard is a leaf under a region and a rack.  A row descends level by level: every
child draws a number from a hash of the row's key and the child's name, scaled by the
child's weight, and the smallest draw wins.  A child is chosen in proportion to its
weight, and a row changes its child only if a weight below the old or the new child
changes.  So new shards in a region of their own take rows only into themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.running import ordinal_within

#: Region, rack and shard number of a leaf.
Leaf = tuple[str, str, int]
#: Parts into which each shard is cut while its rows are numbered.
NUMBERING_PARTS = 4096


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> dict[Leaf, float]:
    """Shards 0 to ``shards`` - 1 of weight 1, filled up region by region."""
    return {
        (f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i): 1.0 for i in range(shards)
    }


def _drawn(key: Column, weights: Mapping[str, float]) -> Column:
    """The name that wins the weighted draw for ``key``."""
    draws = []
    for name, weight in sorted(weights.items()):
        # 53 hash bits give a number in (0, 1]; its logarithm over the weight is an exponential draw.
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(1)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(share) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["name"]


def shard_of(key: Column, tree: Mapping[Leaf, float]) -> Column:
    """The shard number of ``key`` in a tree of leaves and their weights, all above 0."""

    def descend(leaves: Mapping[tuple, float]) -> Column:
        below: dict[str, dict[tuple, float]] = defaultdict(dict)
        for (name, *rest), weight in leaves.items():
            below[str(name)][tuple(rest)] = weight
        winner = _drawn(key, {name: sum(part.values()) for name, part in below.items()})
        if not next(iter(leaves))[1:]:
            return winner.cast("int")
        choice = F.when(F.lit(False), F.lit(None).cast("int"))
        for name, part in below.items():
            choice = choice.when(winner == name, descend(part))
        return choice

    return descend(tree)


def sharded(docs: DataFrame, tree: Mapping[Leaf, float], grown: Mapping[Leaf, float]) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its place in ``tree`` and in the tree ``grown``.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32 (of the UTF-8
    text), law ("key": only doc_id and the tree decide), shard, slot (position in the
    shard, from 0 and without gaps) and grown_shard.

    A null text counts as empty.  Rows with equal doc_id, or without one, share a shard
    and get slots of their own.  An empty table gives an empty result; other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).select("*", F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_PARTS))
    numbered = ordinal_within(
        placed.withColumn("part", part), ["shard"], "part", ["doc_id", "text_crc32", "size"], "slot"
    )
    return numbered.select(
        *placed.columns, (F.col("slot") - 1).alias("slot"), shard_of(F.col("doc_id"), grown).alias("grown_shard")
    )
