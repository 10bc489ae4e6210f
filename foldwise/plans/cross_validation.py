"""Stratified cross-validation of several named estimators on shared folds.

The folded frame ``(row_id, label, x ARRAY<DOUBLE>, fold)`` is written once
and shared by every estimator.  Models, predictions and metrics are written tables
too: a plan that held the steps before it would grow with every fold, and the driver
keeps the plans of past queries.  Each estimator's held-out predictions are
stacked into one table laid out like the exported held-out scores
(``run_id, estimator, n_features, repeat, param_index, fold, sample_id,
label, prediction, raw_score, probability``) and with the score that ranks
the estimator's rows (``ranking``), so the metrics, means, best
maps and reports of a fresh run are computed by the very operators that
summarise logged runs.
"""

from __future__ import annotations

import math
import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators import metrics as M
from foldwise.operators import models as MD
from foldwise.operators import naive_bayes as NB
from foldwise.operators.prepare import DataValidationError
from foldwise.session import Scratch, collect_garbage

# Bytes of packed features per partition, at least, when reading the written frame.
TARGET_PARTITION_BYTES = 32 * 1024 * 1024
# Most rows whose folds (an id and a few numbers each) are sent to the tasks that hold the features.
BROADCAST_FOLD_ROWS = 1_000_000


@dataclass
class CVResult:
    """Tables of one cross-validation (one feature set, one repeat)."""

    predictions: DataFrame
    fold_metrics: DataFrame
    cv_means: DataFrame
    best: DataFrame
    timings: list[tuple[str, int, float]]  # (estimator, fold, seconds)
    refits: dict[str, dict[int, Model]] = field(default_factory=dict)  # by estimator and param_index
    refit_metrics: dict[str, dict[int, list[str]]] = field(default_factory=dict)
    n_fits: Counter[tuple[str, int]] = field(default_factory=Counter)  # fits made on all rows
    persisted: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()


def size_partitions(frame: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    """Join partitions of the written rows until each holds at least about
    :data:`TARGET_PARTITION_BYTES` of features; small inputs become one
    partition, which keeps iterative fits from paying per-task overhead."""
    return frame.coalesce(max(1, math.ceil(n_rows * max(n_features, 1) * 8 / TARGET_PARTITION_BYTES)))


def with_folds(rows: DataFrame, folds: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with their folds, joined by row id.

    Long rows are neither moved nor sorted unless there are more than
    :data:`BROADCAST_FOLD_ROWS` of them.
    """
    return rows.join(F.broadcast(folds) if n_rows <= BROADCAST_FOLD_ROWS else folds, "row_id")


def _with_run_keys(pred: DataFrame, spec: MD.EstimatorSpec, run_id: int, n_features: int, repeat: int) -> DataFrame:
    return pred.select(
        F.lit(int(run_id)).cast("bigint").alias("run_id"),
        F.lit(spec.name).alias("estimator"),
        F.lit(int(n_features)).cast("int").alias("n_features"),
        F.lit(int(repeat)).cast("int").alias("repeat"),
        F.col("param_index").cast("int").alias("param_index"),
        F.col("fold").cast("int").alias("fold"),
        F.col("row_id").cast("bigint").alias("sample_id"),
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("raw_score").cast("double").alias("raw_score"),
        F.col("probability").cast("double").alias("probability"),
        spec.ranking().cast("double").alias("ranking"),
    )


def cross_validate(
    folded: DataFrame,
    specs: Sequence[MD.EstimatorSpec],
    n_features: int,
    k: int = 5,
    run_id: int = 0,
    repeat: int = 0,
    refit: bool = True,
    metric_label: int = 0,
    n_rows: int | None = None,
    validated: bool = False,
    time_fits: bool = False,
    stored: bool = False,
) -> CVResult:
    """Cross-validate every estimator of ``specs`` on the folds of ``folded``.

    For each estimator and fold the whole grid is fitted on the other folds
    and scores the held-out fold; the six metrics are computed per fold,
    averaged over folds with equal weight, and the best map is chosen per
    metric.  With ``refit`` each distinct winning map is fitted once on every
    row, however many metrics it won.  ``validated`` says the rows were
    already checked for naive Bayes (no negative or missing feature), ``stored``
    that ``folded`` only reads a written table.

    Naive Bayes fits all folds in one pass, which has no seconds per fold, and the
    others fit theirs at the same time.  With ``time_fits`` all fit them one by one.
    """
    MD.check_unique_names(specs)
    collect_garbage(folded.sparkSession)
    persisted: list[DataFrame] = []
    scratch = Scratch(folded.sparkSession, "cross-validation")
    frame = folded.select("row_id", "label", "x", "fold")
    if not stored:
        frame = scratch.table(frame, "folded")
    if n_rows is None:
        n_rows = frame.count()
    frame = size_partitions(frame, n_rows, n_features)

    parts: list[DataFrame] = []
    timings: list[tuple[str, int, float]] = []
    nb_specs = [s for s in specs if s.kind == MD.NAIVE_BAYES]
    if nb_specs and not validated:
        NB.check_non_negative(frame, nb_specs[0].name)
    for spec in specs:
        if spec.kind == MD.NAIVE_BAYES:
            smoothing = [float(p.get("smoothing", 1.0)) for p in spec.grid]
            models = None
            for held_out in [[f] for f in range(k)] if time_fits else [range(k)]:
                start = time.perf_counter()
                fitted = NB.fit_fold_models(frame, held_out, smoothing, n_features)
                if time_fits:
                    timings.append((spec.name, held_out[0], time.perf_counter() - start))
                models = fitted if models is None else models.union(fitted)
            pred = NB.score_folds(frame, models.coalesce(1), k * len(smoothing), n_features)
        else:
            vectors = MD.vectorised(frame).persist(StorageLevel.MEMORY_AND_DISK)
            vectors.count()
            persisted.append(vectors)
            pred, seconds = MD.fit_mllib_folds(spec, vectors, k, n_features, parallelism=1 if time_fits else k)
            timings.extend((spec.name, f, s) for f, s in enumerate(seconds))
        parts.append(_with_run_keys(pred, spec, run_id, n_features, repeat))

    predictions = parts[0]
    for p in parts[1:]:
        predictions = predictions.unionByName(p)
    predictions = scratch.table(predictions, "predictions")

    # In one partition, rows are grouped and joined without a shuffle.
    scored = size_partitions(predictions, n_rows * sum(len(spec.grid) for spec in specs), len(predictions.columns))
    counts = size_partitions(scratch.table(M.score_counts(scored, score_col="ranking"), "score-counts"), n_rows, len(predictions.columns))
    # A few rows per fold, estimator and map.
    fold_values = scratch.table(M.fold_metrics(counts, metric_label=metric_label), "fold-metrics").coalesce(1)
    cv_means = M.cv_mean_metrics(fold_values)
    best = M.best_params(cv_means)
    result = CVResult(predictions, fold_values, cv_means, best, timings, persisted=persisted)

    if refit:
        _refit_winners(result, frame, specs, n_features)
    return result


def _refit_winners(result: CVResult, frame: DataFrame, specs: Sequence[MD.EstimatorSpec], n_features: int) -> None:
    """Fit each distinct winning map once on every row (the winners are at
    most one row per estimator and metric)."""
    vectors = MD.vectorised(frame)
    by_name = {spec.name: spec for spec in specs}
    for r in result.best.select("estimator", "metric", "param_index").orderBy("metric").collect():
        name, index = r["estimator"], int(r["param_index"])
        fitted = result.refits.setdefault(name, {})
        if index not in fitted:
            fitted[index] = MD.refit(by_name[name], vectors, n_features, index)
            result.n_fits[name, index] += 1
        result.refit_metrics.setdefault(name, {}).setdefault(index, []).append(r["metric"])


def choose_classifier(
    folded: DataFrame, specs: Sequence[MD.EstimatorSpec], n_features: int, k: int = 5, metric: str = M.AUC,
    validated: bool = False,
) -> tuple[MD.EstimatorSpec, Model, dict[str, float | None]]:
    """The estimator of ``specs`` with the best fold mean of ``metric``, fitted on all rows.

    Every estimator counts with its best map; of equal ones the first listed wins.
    Returns the winner, its model and the value of every estimator.  Only the winner is
    refitted, once.  Score new rows with :func:`foldwise.operators.models.score_model`.
    """
    result = cross_validate(folded, specs, n_features, k, refit=False, validated=validated)
    best = {r["estimator"]: r for r in result.best.where(F.col("metric") == metric).collect()}
    result.release()
    sign = -1 if metric in M.SMALLER_IS_BETTER else 1
    values = {spec.name: best[spec.name]["value"] for spec in specs}
    scored = [spec for spec in specs if values[spec.name] is not None]
    if not scored:
        raise DataValidationError(f"no estimator has a value of {metric}")
    winner = max(scored, key=lambda spec: sign * round(values[spec.name], M.TIE_DECIMALS))
    model = MD.refit(winner, MD.vectorised(folded), n_features, best[winner.name]["param_index"])
    return winner, model, values


def fold_table(labelled: DataFrame, k: int, seed: int, repeats: Sequence[int], stratified: bool = True) -> DataFrame:
    """``(row_id, fold_<r>...)``: the folds of every repeat, from the narrow
    ``(row_id, label)`` rows, so the wide features are joined only once."""
    from foldwise.operators.folds import check_fold_counts, random_folds, stratified_folds

    narrow = labelled.select("row_id", "label")
    if stratified:
        check_fold_counts(narrow, k)
    out = None
    for r in repeats:
        if stratified:
            f = stratified_folds(narrow, k, seed, r, check=False)
        else:
            f = random_folds(narrow, k, seed, r)
        f = f.select("row_id", F.col("fold").alias(f"fold_{r}"))
        out = f if out is None else out.join(f, "row_id")
    return out
