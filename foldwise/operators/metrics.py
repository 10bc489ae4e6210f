"""Classification metrics per fold, their means over folds and the best map.

Every metric derives from one compact table of *score counts*:
``(group..., label, prediction, score, n)``, the number ``n`` of held-out rows
of a group that share a true label, a predicted label and a score.  It comes
from the logged held-out predictions (:func:`score_counts`), from the
predictions of a cross-validation run, or from the state of a stream, and is
already far smaller than the rows when scores tie.

* The confusion counts are its sums by ``(group, label, prediction)``; the
  count-based metrics are closed forms over them.
* The area under the ROC curve needs, for each distinct score, the number of
  negatives scored lower: a running sum within the group, computed with
  :func:`running_sums_before` so a hot group spreads over many tasks.

Definitions, for a group with ``N`` rows, ``n_c`` of true label ``c``, ``p_c``
predicted ``c`` and ``tp_c`` both:

=========================  ==================================================
accuracy                   (tp_0 + tp_1) / N
weightedRecall             sum over c with n_c > 0 of (n_c/N)(tp_c/n_c)
weightedPrecision          sum over c with n_c > 0 of (n_c/N)(tp_c/p_c),
                           a class never predicted adds 0
f1                         sum over c with n_c > 0 of (n_c/N) 2 tp_c/(n_c+p_c)
falsePositiveRateByLabel   (p_c - tp_c) / (N - n_c) for the metric label c
                           (0 by default); null when N = n_c
areaUnderROC               mean over (label-1, label-0) pairs of 1 when the
                           label-1 score is higher, 0.5 when equal; null when
                           a label is absent
=========================  ==================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.exprs import ratio
from foldwise.operators.running import running_sums_before

RUN_KEYS = ["run_id", "estimator", "n_features", "repeat", "param_index"]
GROUP_KEYS = RUN_KEYS + ["fold"]
SCORE_ROW_KEYS = ["run_id", "estimator", "n_features", "repeat", "param_index", "sample_id"]

AUC = "areaUnderROC"
FPR = "falsePositiveRateByLabel"
WEIGHTED_PRECISION = "weightedPrecision"
WEIGHTED_RECALL = "weightedRecall"
ACCURACY = "accuracy"
F1 = "f1"
SPECIFICITY = "specificity"

# The six metrics of a comparison, in report order.
METRICS = [AUC, FPR, WEIGHTED_PRECISION, WEIGHTED_RECALL, ACCURACY, F1]
# Metrics for which a lower value is better; all others are larger-is-better.
SMALLER_IS_BETTER = {FPR}
# Report names: the false-positive rate of label 0 is reported as specificity.
REPORT_METRICS = [AUC, SPECIFICITY, WEIGHTED_PRECISION, WEIGHTED_RECALL, ACCURACY, F1]

# Decimals to which fold means are compared when choosing the best map.
TIE_DECIMALS = 12

# Most bins the approximate ROC curve keeps.
DEFAULT_NUM_BINS = 1000

# Buckets of about equal size that the scores of all groups are cut into.
SCORE_BUCKETS = 1024


# ---------------------------------------------------------------- input rows


def scored_rows(scores: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Held-out rows that count: failed scorings (null prediction or raw
    score) left out, exact repeats counted once.

    Rows that agree on run, estimator, feature count, repeat, parameter map
    and sample are copies of one another, so deduplicating the narrow
    projection on those keys removes exactly the repeated exports.
    """
    cols = GROUP_KEYS + ["sample_id", "label", "prediction", "raw_score", *extra]
    ok = scores.where(F.col("prediction").isNotNull() & F.col("raw_score").isNotNull())
    return ok.select(*cols).dropDuplicates(SCORE_ROW_KEYS)


def score_counts(
    rows: DataFrame, group_cols: Sequence[str] = GROUP_KEYS, score_col: str = "raw_score"
) -> DataFrame:
    """``(group..., label, prediction, score, n)``: rows per label, prediction
    and score.  Partial aggregation collapses tied scores map-side."""
    return rows.groupBy(
        *group_cols, "label", "prediction", F.col(score_col).alias("score")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


# ---------------------------------------------------------------- confusion


def confusion_counts(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Rows per group, true label and predicted label."""
    return counts.groupBy(*group_cols, "label", "prediction").agg(F.sum("n").cast("bigint").alias("n"))


def class_stats(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """``N``, ``n_c``, ``p_c`` and ``tp_c`` for c in {0, 1}, one row per group,
    from score counts or confusion counts alike (both carry label,
    prediction and ``n``)."""
    n = F.col("n")
    lab, pred = F.col("label"), F.col("prediction")

    def s(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint").alias(name)

    return counts.groupBy(*group_cols).agg(
        F.sum(n).cast("bigint").alias("N"),
        s(lab == 0, "n0"),
        s(lab == 1, "n1"),
        s(pred == 0, "p0"),
        s(pred == 1, "p1"),
        s((lab == 0) & (pred == 0), "tp0"),
        s((lab == 1) & (pred == 1), "tp1"),
    )


def accuracy_col() -> Column:
    return ratio(F.col("tp0") + F.col("tp1"), F.col("N"))


def fpr_col(c: int = 0) -> Column:
    """False-positive rate with class ``c`` as the positive class."""
    return ratio(F.col(f"p{c}") - F.col(f"tp{c}"), F.col("N") - F.col(f"n{c}"))


def _weighted(term) -> Column:
    """Sum over classes present among the true labels of (n_c / N) * term(c)."""
    total = None
    for c in (0, 1):
        part = F.when(F.col(f"n{c}") > 0, ratio(F.col(f"n{c}"), F.col("N")) * term(c)).otherwise(F.lit(0.0))
        total = part if total is None else total + part
    return total


def weighted_precision_col() -> Column:
    return _weighted(lambda c: F.coalesce(ratio(F.col(f"tp{c}"), F.col(f"p{c}")), F.lit(0.0)))


def weighted_recall_col() -> Column:
    """sum over c with n_c > 0 of (n_c/N)(tp_c/n_c) = (tp_0 + tp_1) / N, since
    tp_c = 0 whenever n_c = 0.  Evaluated in that reduced form so it is
    bit-for-bit the accuracy, as the identity says."""
    return accuracy_col()


def f1_col() -> Column:
    return _weighted(
        lambda c: F.coalesce(ratio(F.lit(2) * F.col(f"tp{c}"), F.col(f"n{c}") + F.col(f"p{c}")), F.lit(0.0))
    )


# ---------------------------------------------------------------- ROC area


def _score_buckets(counts: DataFrame) -> DataFrame:
    """``counts`` with ``__b``, a bucket that never decreases as the score grows.

    Buckets are cut at quantiles of the scores themselves, so each holds about as many
    rows wherever the scores lie.  The quantiles may be rough: any cuts give the same sums.
    """
    shares = [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)]
    finite = counts.where(F.abs("score") < F.lit(float("inf"))).select((F.col("score") + 0.0).alias("score"))
    cuts = sorted(set(finite.approxQuantile("score", shares, 0.25 / SCORE_BUCKETS)))
    bounds = [-float("inf"), *cuts, float("inf")]
    # Rows without a finite score get the last bucket of all, as NaN sorts last.
    buckets = Bucketizer(splits=bounds, inputCol="score", outputCol="__b", handleInvalid="keep")
    # Adding 0.0 makes one zero of the two.
    return buckets.transform(counts.withColumn("score", F.col("score") + 0.0))


def ranked_scores(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """``(group..., score, pos, neg, pos_before, neg_before)``: per distinct score the
    rows of label 1 and 0 that have it, and those that score lower.

    The rows are hash-partitioned by (group, bucket) once, which serves the
    aggregate and the running sums, so a hot group spreads over many tasks.
    """
    n = F.col("n")
    by_score = (
        _score_buckets(counts)
        .repartition(*group_cols, "__b")
        .groupBy(*group_cols, "__b", "score")
        .agg(
            F.coalesce(F.sum(F.when(F.col("label") == 1, n)), F.lit(0)).cast("bigint").alias("pos"),
            F.coalesce(F.sum(F.when(F.col("label") == 0, n)), F.lit(0)).cast("bigint").alias("neg"),
        )
    )
    return running_sums_before(
        by_score, list(group_cols), "__b", ["score"], ["pos", "neg"], partitioned=True, null_keys=False
    ).drop("__b")


def _area(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum over rows of pos * (neg_before + neg / 2), divided by all pairs; null without both labels."""
    contrib = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2)
    per_group = ranked.groupBy(*group_cols).agg(
        F.sum(contrib).alias("__area"), F.sum("pos").alias("__pos"), F.sum("neg").alias("__neg")
    )
    pairs = F.col("__pos").cast("double") * F.col("__neg").cast("double")
    return per_group.select(*group_cols, F.try_divide("__area", pairs).alias("auc"))


def auc_exact(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Exact area under the ROC curve per group, label 1 positive.

    ``sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2)``,
    divided by ``n_1 * n_0``.  Ties count one half; no binning.  Depends only
    on the order of scores, so any strictly increasing transform of the score
    leaves it unchanged.
    """
    return _area(ranked_scores(counts, group_cols), group_cols)


def auc_binned(
    counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS, num_bins: int = DEFAULT_NUM_BINS
) -> DataFrame:
    """Area under a ROC curve reduced to at most ``num_bins`` points per group.

    With at most ``num_bins`` distinct scores every score is its own point and the value
    equals :func:`auc_exact`.  Otherwise bins are cut by the share of label-1 rows: a new
    one begins at every further 1/m of them, with m just under half of ``num_bins``, and a
    score that holds more than 1/m by itself is a bin of its own.  A bin of several scores
    then has less than 2/m of the label-1 rows, so the area is off by less than 1/m.
    """
    group_cols, shares = list(group_cols), (num_bins - 1) // 2
    ranked = ranked_scores(counts, group_cols)
    # One row per group, as every result of this module.
    sizes = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__d"), F.sum("pos").alias("__p"))
    alone = (F.col("__d") <= num_bins) | (F.col("pos") * shares > F.col("__p"))
    bins = (
        ranked.join(sizes, group_cols)
        .groupBy(
            *group_cols,
            F.floor(F.try_divide(F.col("pos_before") * shares, F.col("__p"))).alias("__share"),
            F.when(alone, F.col("score")).alias("__score"),
        )
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("neg_before").alias("neg_before"))
    )
    return _area(bins, group_cols)


# ---------------------------------------------------------------- per fold, long form


def count_metrics(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """The count-based metrics per group, one column each."""
    # Straight from the score counts: one aggregation, no confusion table.
    stats = class_stats(counts, group_cols)
    return stats.select(
        *group_cols,
        fpr_col(0).alias("fpr"),
        fpr_col(1).alias("fpr1"),
        weighted_precision_col().alias("weighted_precision"),
        weighted_recall_col().alias("weighted_recall"),
        accuracy_col().alias("accuracy"),
        f1_col().alias("f1"),
    )


def fpr_by_label(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """False-positive rate of each metric label (0 and 1) per group."""
    m = count_metrics(counts, group_cols)
    return m.select(
        *group_cols,
        F.expr("stack(2, 0, fpr, 1, fpr1) AS (metric_label, fpr)"),
    ).select(*group_cols, F.col("metric_label").cast("int").alias("metric_label"), "fpr")


def fold_metrics(counts: DataFrame, group_cols: Sequence[str] = GROUP_KEYS, metric_label: int = 0) -> DataFrame:
    """All six metrics per group, long form ``(group..., metric, value)``."""
    group_cols = list(group_cols)
    m = count_metrics(counts, group_cols)
    auc = auc_exact(counts, group_cols)
    wide = m.join(auc, group_cols, "left")
    fpr = "fpr" if metric_label == 0 else "fpr1"
    stack = (
        "stack(6, "
        f"'{AUC}', auc, '{FPR}', {fpr}, '{WEIGHTED_PRECISION}', weighted_precision, "
        f"'{WEIGHTED_RECALL}', weighted_recall, '{ACCURACY}', accuracy, '{F1}', f1"
        ") AS (metric, value)"
    )
    return wide.select(*group_cols, F.expr(stack)).select(
        *group_cols, "metric", F.col("value").cast("double").alias("value")
    )


# ---------------------------------------------------------------- over folds


def cv_mean_metrics(fold_values: DataFrame, run_cols: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Equal-weight mean of each metric over the folds; null if any fold is
    null.  ``n_folds`` counts the folds present."""
    all_present = F.count("value") == F.count(F.lit(1))
    return fold_values.groupBy(*run_cols, "metric").agg(
        F.when(all_present, F.avg("value")).alias("value"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
    )


def best_params(cv_means: DataFrame, select_cols: Sequence[str] = ("run_id", "estimator", "n_features", "repeat")) -> DataFrame:
    """The best parameter map per estimator and metric.

    Lowest value for the false-positive rate, highest for every other metric;
    nulls rank last and ties (equal to :data:`TIE_DECIMALS` decimals) go to
    the lowest ``param_index``.  A single
    grouped ``min`` over a sort-key struct, so no window and no sort.
    """
    select_cols = list(select_cols)
    smaller = F.col("metric").isin(*sorted(SMALLER_IS_BETTER))
    # Means that agree to 12 decimals are ties: summation order must not
    # decide between maps that score the same.
    rounded = F.round(F.col("value"), TIE_DECIMALS)
    key = F.when(smaller, rounded).otherwise(-rounded)
    best = cv_means.groupBy(*select_cols, "metric").agg(
        F.min(
            F.struct(
                F.col("value").isNull().alias("is_null"),
                key.alias("key"),
                F.col("param_index").alias("param_index"),
                F.col("value").alias("value"),
            )
        ).alias("b")
    )
    return best.select(
        *select_cols,
        "metric",
        F.col("b.param_index").cast("int").alias("param_index"),
        F.col("b.value").cast("double").alias("value"),
    )


def mark_best(cv_means: DataFrame, best: DataFrame, select_cols: Sequence[str]) -> DataFrame:
    """``cv_means`` with ``best BOOLEAN``: true on the winning map of each metric."""
    keys = list(select_cols) + ["metric"]
    winners = best.select(*keys, F.col("param_index").alias("__best_index"))
    joined = cv_means.join(winners, keys, "left")
    return joined.withColumn(
        "best", F.coalesce(F.col("param_index") == F.col("__best_index"), F.lit(False))
    ).drop("__best_index")


def report_metric(metric: Column, value: Column) -> tuple[Column, Column]:
    """Map (metric, value) to the report's name and value: the false-positive
    rate of label 0 becomes specificity, 1 minus it."""
    is_fpr = metric == F.lit(FPR)
    return (
        F.when(is_fpr, F.lit(SPECIFICITY)).otherwise(metric),
        F.when(is_fpr, F.lit(1.0) - value).otherwise(value),
    )


def repeat_value_lists(best: DataFrame, list_cols: Sequence[str] = ("run_id", "estimator", "n_features")) -> DataFrame:
    """Per estimator and report metric, the best value of every repeat in
    repeat order; specificity = 1 - false-positive rate.  Nulls stay null."""
    list_cols = list(list_cols)
    name, value = report_metric(F.col("metric"), F.col("value"))
    renamed = best.select(*list_cols, "repeat", name.alias("metric"), value.alias("value"))
    ordered = F.array_sort(F.collect_list(F.struct("repeat", "value")))
    return renamed.groupBy(*list_cols, "metric").agg(
        F.transform(ordered, lambda s: s["value"]).alias("values")
    )


def specificity(cv_means: DataFrame, run_cols: Sequence[str] = RUN_KEYS) -> DataFrame:
    """1 - fold-mean false-positive rate of label 0, per run key."""
    fpr = cv_means.where(F.col("metric") == F.lit(FPR))
    return fpr.select(
        *run_cols,
        (F.lit(1.0) - F.col("value")).alias("specificity"),
        F.col("n_folds").cast("int").alias("n_folds"),
    )
