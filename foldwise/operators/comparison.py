"""Comparing classifiers beyond single numbers: where their curves differ, and whether they differ at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.exprs import student_t_p_value
from foldwise.operators import metrics as M

SIGNIFICANCE = 0.05
# Differences that vary less are equal but for rounding.
LEAST_VARIANCE = 1e-18


def classifier_significance(fold_values: DataFrame, best: DataFrame, k: int = 5) -> DataFrame:
    """Test, per run, feature count and metric, every pair of estimators for a difference.

    ``fold_values`` holds metrics per fold (long form) and ``best`` the parameter map of
    each estimator, metric and repeat.  The differences on shared folds are not
    independent, as training sets overlap; so the variance of their mean is corrected by
    the size of a validation fold relative to its training set, 1 / (k - 1).
    """
    keys, place = ["run_id", "n_features", "metric"], ["repeat", "fold"]
    chosen = best.select(*keys, "estimator", "repeat", "param_index")
    values = fold_values.join(chosen, chosen.columns).select(*keys, "estimator", *place, "value")
    names = chosen.select(*keys, "estimator").distinct()
    pairs = names.withColumnRenamed("estimator", "estimator_a").join(
        names.withColumnRenamed("estimator", "estimator_b"), keys
    ).where("estimator_a < estimator_b")
    a, b = (values.withColumnRenamed("estimator", f"estimator_{x}").withColumnRenamed("value", x) for x in "ab")
    difference = F.col("a") - F.col("b")
    tested = (
        pairs.join(a, [*keys, "estimator_a"])
        .join(b, [*keys, "estimator_b", *place], "left")
        .groupBy(*keys, "estimator_a", "estimator_b")
        .agg(F.count(difference).alias("n_pairs"), F.avg(difference).alias("mean_diff"), F.var_samp(difference).alias("v"))
    )
    usable = (F.col("n_pairs") >= 2) & (F.col("v") >= LEAST_VARIANCE)
    t = F.when(usable, F.col("mean_diff") / F.sqrt((1 / F.col("n_pairs") + F.lit(1 / (k - 1))) * F.col("v")))
    p_value = F.round(student_t_p_value(F.col("t"), F.col("n_pairs") - 1), 9)
    a_is_better = (F.col("mean_diff") > 0) != F.col("metric").isin(*M.SMALLER_IS_BETTER)
    return (
        tested.withColumn("t", t)
        .withColumn("p_value", F.when(F.col("t").isNotNull(), p_value))
        .withColumn("better", F.when(a_is_better, F.col("estimator_a")).otherwise(F.col("estimator_b")))
        .withColumn("better", F.when(F.col("p_value") < SIGNIFICANCE, F.col("better")))
        .select(*keys, "estimator_a", "estimator_b", "n_pairs", "mean_diff", "t", "p_value", "better")
    )


def mean_roc_curve(counts: DataFrame, steps: int = 100) -> DataFrame:
    """The ROC curve of every cross-validation in ``counts``, averaged over its folds.

    One row per group without its fold and false-positive rate i / ``steps``, as
    fpr_percent when ``steps`` is 100: the mean, lowest and highest true-positive rate of
    the folds there, and the number of folds.  A fold's curve is straight between the
    points of neighbouring scores; where it is vertical its highest point counts.  All
    three are null if a fold lacks either label.
    """
    ranked = M.ranked_scores(counts)
    totals = ranked.groupBy(*M.GROUP_KEYS).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    lacking = totals.where("p = 0 OR n = 0").select(
        *M.GROUP_KEYS, F.explode(F.sequence(F.lit(0), F.lit(steps)).cast("array<bigint>")).alias("i"), F.lit(None).cast("double").alias("height")
    )
    # The line of a score leads from the rows that score higher to those that score as high.
    # All comparisons of rates are made in whole numbers.
    lines = ranked.join(totals.where("p > 0 AND n > 0"), M.GROUP_KEYS).selectExpr(
        *M.GROUP_KEYS, "p", "n", "pos", "neg", "n - neg_before - neg AS fp", "p - pos_before - pos AS tp"
    )
    first, last = f"({steps} * fp + n - 1) div n", f"{steps} * (fp + neg) div n"
    heights = lines.selectExpr(
        *M.GROUP_KEYS, "p", "n", "pos", "neg", "fp", "tp", f"explode(CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END) AS i"
    ).selectExpr(
        *M.GROUP_KEYS, "i",
        f"(tp + CASE WHEN neg = 0 THEN pos ELSE pos * (i * n - {steps} * fp) / cast({steps} * neg AS double) END) / p AS height",
    )
    folds = heights.union(lacking).groupBy(*M.GROUP_KEYS, "i").agg(F.max("height").alias("height"))
    whole = F.count("height") == F.count(F.lit(1))
    return folds.groupBy(*M.RUN_KEYS, F.col("i").cast("int").alias("fpr_percent")).agg(
        F.when(whole, F.avg("height")).alias("tpr"),
        F.when(whole, F.min("height")).alias("tpr_min"),
        F.when(whole, F.max("height")).alias("tpr_max"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
    )
