"""Estimators of a comparison, each under a caller-given name with its own grid.

Any classifier of Spark ML takes part: :func:`classifier` wraps one that the caller
made.  Four come ready-made.  Naive Bayes is fitted from grouped sufficient statistics
(:mod:`foldwise.operators.naive_bayes`): every fold and every smoothing in
one pass.  All others are fitted once per held-out fold on the other folds
with ``Estimator.fit(train, param_maps)``, which fits a whole grid per call.
A winner is refitted on all rows as a model of Spark ML, which can be saved
and scores new rows.

Scores follow MLlib's conventions: ``raw_score`` is the label-1 element of
the raw prediction (forest: votes out of the number of trees; SVM: the
margin; perceptron: the label-1 output before softmax; naive Bayes: the
label-1 log joint), ``margin`` that element less the label-0 one, and
``probability`` the label-1 probability, null for the SVM.  Each estimator
names the one that ranks rows for its ROC area.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import collect_garbage

NAIVE_BAYES = "naive_bayes"
RANDOM_FOREST = "random_forest"
LINEAR_SVC = "linear_svc"
MLP = "mlp"
CLASSIFIER = "classifier"

SCORES = ["raw_score", "margin", "probability"]
# Decimals to which margins rank rows: summation order must not order rows that score the same.
MARGIN_DECIMALS = 6


@dataclass(frozen=True)
class EstimatorSpec:
    """One estimator of a comparison.

    ``name`` keys every result, so two estimators of one class stay apart.
    ``grid`` lists parameter maps (dicts of MLlib parameter names); the list
    index is the ``param_index``.  ``fixed`` holds settings shared by the grid.
    ``rank_by``, one of :data:`SCORES`, ranks rows for the ROC area.
    """

    name: str
    kind: str
    grid: tuple[dict[str, Any], ...] = ({},)
    fixed: dict[str, Any] = field(default_factory=dict)
    rank_by: str = "raw_score"

    def ranking(self) -> Column:
        """The score that ranks rows, from the columns of :func:`score_model`."""
        score = F.col(self.rank_by)
        return F.round(score, MARGIN_DECIMALS) if self.rank_by == "margin" else score

    def params_text(self, index: int) -> str:
        """Readable parameters of one map, ``'-'`` for the empty map."""
        p = self.grid[index]
        if not p:
            return "-"
        return ", ".join(f"{k}={v}" for k, v in sorted(p.items()))


def naive_bayes(
    name: str = "NaiveBayes", smoothing: Sequence[float] | None = None, rank_by: str = "raw_score"
) -> EstimatorSpec:
    """Multinomial naive Bayes; one map per smoothing value (default: one
    empty map, smoothing 1)."""
    grid = ({},) if smoothing is None else tuple({"smoothing": float(a)} for a in smoothing)
    return EstimatorSpec(name, NAIVE_BAYES, grid, rank_by=rank_by)


def random_forest(name: str = "RandomForestClassifier", num_trees: int = 20, seed: int = 42,
                  grid: Sequence[dict] | None = None) -> EstimatorSpec:
    """Random forest: ``num_trees`` trees, depth 5, 32 bins, gini, bootstrap, seeded."""
    return EstimatorSpec(name, RANDOM_FOREST, tuple(grid) if grid else ({},), {"numTrees": num_trees, "seed": seed})


def linear_svc(name: str = "LinearSVC", grid: Sequence[dict] | None = None) -> EstimatorSpec:
    """Linear SVM with MLlib's defaults: hinge loss, 100 iterations, no
    regularisation, standardised features, intercept, threshold 0."""
    return EstimatorSpec(name, LINEAR_SVC, tuple(grid) if grid else ({},))


def mlp(name: str = "MultilayerPerceptronClassifier", hidden: Sequence[int] = (5, 4), max_iter: int = 100,
        block_size: int = 128, seed: int = 1234, grid: Sequence[dict] | None = None) -> EstimatorSpec:
    """Perceptron with layers ``[n_features, *hidden, 2]``, derived at fit time."""
    fixed = {"hidden": tuple(hidden), "maxIter": max_iter, "blockSize": block_size, "seed": seed}
    return EstimatorSpec(name, MLP, tuple(grid) if grid else ({},), fixed)


def classifier(name: str, estimator: Estimator, grid: Sequence[dict] | None = None, rank_by: str = "raw_score") -> EstimatorSpec:
    """Any classifier with features, label and raw prediction columns, as the caller set it up."""
    return EstimatorSpec(name, CLASSIFIER, tuple(grid) if grid else ({},), {"estimator": estimator}, rank_by)


def default_estimators() -> list[EstimatorSpec]:
    """The four classifiers of the comparison, each with one empty map."""
    return [naive_bayes(), random_forest(), linear_svc(), mlp()]


def check_unique_names(specs: Sequence[EstimatorSpec]) -> None:
    names = [s.name for s in specs]
    if len(set(names)) != len(names):
        raise ValueError(f"estimator names must be unique, got {names}")


def build_mllib(spec: EstimatorSpec, n_features: int, n_classes: int = 2):
    """The estimator of a spec, reading ``features`` and ``label``."""
    common = {"featuresCol": "features", "labelCol": "label"}
    if spec.kind == CLASSIFIER:
        given = spec.fixed["estimator"]
        return given.copy({given.getParam(name): column for name, column in common.items()})
    if spec.kind == NAIVE_BAYES:
        return NaiveBayes(**common)
    if spec.kind == RANDOM_FOREST:
        return RandomForestClassifier(**common, numTrees=spec.fixed["numTrees"], seed=spec.fixed["seed"])
    if spec.kind == LINEAR_SVC:
        return LinearSVC(**common)
    if spec.kind == MLP:
        layers = [int(n_features), *spec.fixed["hidden"], int(n_classes)]
        return MultilayerPerceptronClassifier(
            **common, layers=layers, maxIter=spec.fixed["maxIter"],
            blockSize=spec.fixed["blockSize"], seed=spec.fixed["seed"],
        )
    raise ValueError(f"unknown estimator kind {spec.kind!r}")


def param_maps(estimator, grid: Sequence[dict[str, Any]]) -> list[dict]:
    """MLlib ParamMaps of a grid of name -> value dicts."""
    return [{estimator.getParam(k): v for k, v in p.items()} for p in grid]


def vectorised(frame: DataFrame) -> DataFrame:
    """The packed rows with ``features``, an MLlib dense vector, in place of ``x``."""
    return frame.withColumn("features", array_to_vector(F.col("x"))).drop("x")


def score_model(model: Model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep``, prediction and :data:`SCORES` of ``rows`` (``features``) by a fitted model."""
    out = model.transform(rows)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))[1] if "probability" in out.columns else F.lit(None).cast("double")
    return out.select(
        *keep,
        F.col("prediction").cast("double").alias("prediction"),
        raw[1].alias("raw_score"),
        (raw[1] - raw[0]).alias("margin"),
        prob.alias("probability"),
    )


def fit_mllib_folds(spec: EstimatorSpec, vectors: DataFrame, k: int, n_features: int, parallelism: int = 1):
    """Fit the spec's whole grid once per held-out fold and score that fold.

    Returns ``(predictions, seconds)``: the union of held-out predictions and
    the wall time of each fold's grid fit (materialised data, so the timer
    covers fitting only).  An iterative fit is a long row of short jobs, so
    ``parallelism`` folds at a time fill the cluster; their seconds then overlap.
    Before each fit, or each set of them, the driver's garbage is collected.
    """
    estimator = build_mllib(spec, n_features)
    maps = param_maps(estimator, spec.grid)

    @inheritable_thread_target(vectors.sparkSession)
    def fit(fold: int) -> tuple[list[Model], float]:
        start = time.perf_counter()
        models = estimator.fit(vectors.where(F.col("fold") != F.lit(fold)), maps)
        return models, time.perf_counter() - start

    fitted: list[tuple[list[Model], float]] = []
    with ThreadPoolExecutor(parallelism) as pool:
        for first in range(0, k, parallelism):
            collect_garbage(vectors.sparkSession)
            fitted += pool.map(fit, range(first, min(first + parallelism, k)))
    parts, seconds = [], [s for _, s in fitted]
    for fold, (models, _) in enumerate(fitted):
        valid = vectors.where(F.col("fold") == F.lit(fold))
        for i, model in enumerate(models):
            scored = score_model(model, valid, ["row_id", "fold", "label"])
            parts.append(scored.withColumn("param_index", F.lit(i)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, seconds


def refit(spec: EstimatorSpec, vectors: DataFrame, n_features: int, param_index: int = 0) -> Model:
    """Fit one map of the grid on every row of ``vectors`` (``features``, ``label``)."""
    estimator = build_mllib(spec, n_features)
    maps = param_maps(estimator, [spec.grid[param_index]])
    return estimator.fit(vectors, maps[0])
