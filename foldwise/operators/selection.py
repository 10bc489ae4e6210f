"""Choosing features that separate the classes, within the training folds only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_separation(folded: DataFrame, k: int) -> DataFrame:
    """``(k, j, u)``: how well feature ``j`` separates the classes without fold ``k``.

    Over all pairs of a label-1 and a label-0 row outside the fold, ``u`` is the number
    in which the label-1 row has the higher value less the number in which it has the
    lower.  Rows are first counted per value, so the work after one pass over ``folded``
    (label, x, fold) depends on the number of distinct values.  Zeros, most of all values
    in sparse tables, are not counted but derived.  Features that are zero everywhere are
    left out; their ``u`` is 0.
    """
    n = F.col("n")
    label = [F.coalesce(F.sum(F.when(F.col("label") == c, n)), F.lit(0)).alias(name) for c, name in ((1, "pos"), (0, "neg"))]
    held_out = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("k")

    def training(counts: DataFrame, *keys: str) -> DataFrame:
        return counts.select("*", held_out).where("fold != k").groupBy("k", *keys).agg(*label)

    rows = training(folded.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")))
    cells = folded.select("fold", "label", F.posexplode("x").alias("j", "v")).where("v != 0")
    values = training(cells.groupBy("fold", "label", "j", "v").agg(F.count(F.lit(1)).alias("n")), "j", "v")
    # One row per fold, so the join with the rows' totals is a broadcast of k rows.
    totals = F.broadcast(rows.withColumnsRenamed({"pos": "all_pos", "neg": "all_neg"}))
    zeros = (
        values.groupBy("k", "j").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).join(totals, "k")
        .selectExpr("k", "j", "0D AS v", "all_pos - pos AS pos", "all_neg - neg AS neg")
    )
    lower = F.coalesce(
        F.sum("neg").over(Window.partitionBy("k", "j").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        values.unionByName(zeros).withColumn("lower", lower).join(totals, "k")
        .groupBy("k", "j")
        .agg(F.sum(F.expr("pos * (2 * lower + neg - all_neg)")).alias("u"))
    )


def best_separating(separation: DataFrame, n_features: int) -> dict[int, list[int]]:
    """Per held-out fold all features by falling ``|u|``, then position (as many numbers as the schema has features)."""
    order = F.array_sort(F.collect_list(F.struct((-F.abs("u")).alias("key"), "j")))
    found = {r["k"]: r["order"] for r in separation.where("u != 0").groupBy("k").agg(F.transform(order, lambda x: x.j).alias("order")).collect()}
    return {k: order + sorted(set(range(n_features)) - set(order)) for k, order in found.items()}
