"""Multinomial naive Bayes from grouped sufficient statistics.

A multinomial naive Bayes model is a closed form of per-class row counts
``n_c`` and per-class feature sums ``S_cj``.  With smoothing ``a``, ``d``
features, ``C`` classes and ``N`` rows::

    log_prior_c  = ln((n_c + a) / (N + C a))
    log_theta_cj = ln((S_cj + a) / (sum_j S_cj + d a))
    raw_c(x)     = log_prior_c + sum_j x_j log_theta_cj

so one aggregation grouped by ``(fold, label)`` gives the statistics of every
fold at once.  The training statistics of held-out fold ``k`` are the sums
over the other folds (at most ``K`` small rows each), the model on all rows
is the sum over every fold, and every smoothing value reuses the same sums.
Cross-validating naive Bayes over ``K`` folds and ``G`` smoothing values is
therefore a single pass over the data instead of ``K * G`` fits.  The feature
sums use MLlib's ``Summarizer``, a vectorised aggregate with map-side partial
sums, so a task ships one partial vector per class and fold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.prepare import DataValidationError
from foldwise.session import small_table

ALL_ROWS = -1  # pseudo fold number of the model fitted on every row
NUM_CLASSES = 2
# Largest model table (bytes) shipped whole to every task for scoring.
BROADCAST_MODEL_BYTES = 256 * 1024 * 1024

_ADD = "(acc, a) -> zip_with(acc, a, (p, q) -> p + q)"


def check_non_negative(folded: DataFrame, estimator: str = "NaiveBayes") -> None:
    """Multinomial naive Bayes rejects negative (and missing) features."""
    bad = folded.where(F.exists("x", lambda v: (v < 0) | v.isNull() | F.isnan(v))).limit(1).count()
    if bad:
        raise DataValidationError(f"{estimator} needs non-negative, non-missing features; found a row that has not")


def class_fold_sums(folded: DataFrame) -> DataFrame:
    """``(fold, label, n, sums ARRAY<DOUBLE>)``: rows and feature sums per fold and class."""
    summary = Summarizer.metrics("sum", "count").summary(array_to_vector(F.col("x")))
    agg = folded.groupBy("fold", "label").agg(summary.alias("s"))
    return agg.select(
        F.col("fold").cast("int").alias("fold"),
        F.col("label").cast("double").alias("label"),
        F.col("s.count").cast("bigint").alias("n"),
        vector_to_array(F.col("s.sum")).alias("sums"),
    )


def training_sums(stats: DataFrame, held_out: Sequence[int], d: int) -> DataFrame:
    """``(k, label, n, sums)`` for every fold ``k`` of ``held_out`` (training
    rows = the other folds); :data:`ALL_ROWS` holds out none."""
    targets = F.array(*[F.lit(i) for i in held_out])
    spread = stats.select("*", F.explode(targets).alias("k")).where(F.col("fold") != F.col("k"))
    return spread.groupBy("k", "label").agg(
        F.sum("n").cast("bigint").alias("n"),
        # At most K vectors per group: one per contributing fold.
        F.expr(f"aggregate(collect_list(sums), array_repeat(0D, {int(d)}), {_ADD})").alias("sums"),
        # The class total is an aggregate output, so the per-feature lambda
        # below reads it instead of re-summing the vector for every element.
        F.sum(F.aggregate("sums", F.lit(0.0), lambda acc, v: acc + v)).alias("total"),
    )


def models_from_sums(sums: DataFrame, smoothings: Sequence[float], d: int) -> DataFrame:
    """``(k, param_index, smoothing, label, log_prior, log_theta ARRAY<DOUBLE>)``
    from ``(k, label, n, sums, total)``."""
    grid = F.array(
        *[F.struct(F.lit(i).alias("param_index"), F.lit(float(a)).alias("smoothing")) for i, a in enumerate(smoothings)]
    )
    with_grid = sums.select("*", F.inline(grid))
    # At most (K + 1) * G * C rows: the window runs over models, not data.
    total_n = F.sum("n").over(Window.partitionBy("k", "param_index"))
    a = F.col("smoothing")
    denom = F.col("total") + F.lit(float(d)) * a
    return with_grid.select(
        F.col("k").cast("int").alias("k"),
        F.col("param_index").cast("int").alias("param_index"),
        "smoothing",
        "label",
        F.log((F.col("n") + a) / (total_n + F.lit(float(NUM_CLASSES)) * a)).alias("log_prior"),
        F.transform("sums", lambda s: F.log((s + a) / denom)).alias("log_theta"),
    )


def fit_fold_models(folded: DataFrame, held_out: Sequence[int], smoothings: Sequence[float], d: int) -> DataFrame:
    """The model without each fold of ``held_out``, for every smoothing, in one pass.

    Columns as in :func:`models_from_sums`.  The sums reach the driver, like any fitted
    model: two rows per fold, each as long as the schema is wide.
    """
    stats = class_fold_sums(folded if len(held_out) > 1 else folded.where(F.col("fold") != held_out[0])).collect()
    models = []
    for k in held_out:
        training = [r for r in stats if r["fold"] != k]
        labels = sorted({r["label"] for r in training})
        n = {c: sum(r["n"] for r in training if r["label"] == c) for c in labels}
        for c in labels:
            sums = np.sum([r["sums"] for r in training if r["label"] == c], axis=0)
            for i, a in enumerate(map(float, smoothings)):
                prior = float(np.log((n[c] + a) / (sum(n.values()) + NUM_CLASSES * a)))
                models.append((int(k), i, a, c, prior, np.log((sums + a) / (sums.sum() + d * a))))
    schema = "k int, param_index int, smoothing double, label double, log_prior double, log_theta array<double>"
    return small_table(folded.sparkSession, models, schema)


def _paired(models: DataFrame) -> DataFrame:
    """One row per (k, param_index) with both classes' parameters."""
    m0 = models.where(F.col("label") == 0).select(
        "k", "param_index", "smoothing", F.col("log_prior").alias("prior0"), F.col("log_theta").alias("theta0")
    )
    m1 = models.where(F.col("label") == 1).select(
        "k", "param_index", F.col("log_prior").alias("prior1"), F.col("log_theta").alias("theta1")
    )
    return m0.join(m1, ["k", "param_index"])


def _dot(x: str, theta: str) -> str:
    return f"aggregate(zip_with({x}, {theta}, (a, b) -> a * b), 0D, (acc, v) -> acc + v)"


def score_folds(folded: DataFrame, models: DataFrame, n_models: int, d: int, keep: Sequence[str] = ("row_id", "fold", "label")) -> DataFrame:
    """Score every row with the model fitted without its fold, for every
    smoothing: ``(keep..., param_index, prediction, raw_score, margin, probability)``.

    The model table holds ``n_models`` pairs of ``d``-vectors; when that is
    under :data:`BROADCAST_MODEL_BYTES` it is broadcast and each row's score
    is a dot product in its own task.  Past that bound the product runs as a
    join on feature index and a grouped sum, which scales with ``d``.
    """
    paired = _paired(models)
    model_bytes = n_models * 2 * d * 8
    keep = list(keep)
    if model_bytes <= BROADCAST_MODEL_BYTES:
        joined = folded.join(F.broadcast(paired), folded["fold"] == paired["k"])
        raw = joined.select(
            *[folded[c] for c in keep],
            "param_index",
            (F.col("prior0") + F.expr(_dot("x", "theta0"))).alias("raw0"),
            (F.col("prior1") + F.expr(_dot("x", "theta1"))).alias("raw1"),
        )
    else:
        cells = folded.select(*keep, F.posexplode("x").alias("j", "v"))
        coefs = paired.select(
            "k", "param_index", "prior0", "prior1",
            F.posexplode(F.arrays_zip("theta0", "theta1")).alias("j", "t"),
        )
        joined = cells.join(coefs, (cells["fold"] == coefs["k"]) & (cells["j"] == coefs["j"]))
        raw = joined.groupBy(*[cells[c] for c in keep], "param_index").agg(
            (F.first("prior0") + F.sum(F.col("v") * F.col("t.theta0"))).alias("raw0"),
            (F.first("prior1") + F.sum(F.col("v") * F.col("t.theta1"))).alias("raw1"),
        )
    return raw.select(
        *keep,
        F.col("param_index").cast("int").alias("param_index"),
        F.when(F.col("raw1") > F.col("raw0"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.col("raw1").alias("raw_score"),
        (F.col("raw1") - F.col("raw0")).alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("raw0") - F.col("raw1")))).alias("probability"),
    )


def model_table(models: DataFrame, features: DataFrame, k: int = ALL_ROWS) -> DataFrame:
    """Long form of fitted models: ``(param_index, label, feature, smoothing,
    log_prior, log_theta)``, one row per class and feature.

    ``features`` is ``(position, feature)``; it is as long as the schema is
    wide, so it is broadcast.
    """
    sel = models.where(F.col("k") == F.lit(k))
    cells = sel.select("param_index", "smoothing", "label", "log_prior", F.posexplode("log_theta").alias("position", "log_theta"))
    return cells.join(F.broadcast(features), "position").select(
        "param_index", "label", "feature", "smoothing", "log_prior", "log_theta"
    )
