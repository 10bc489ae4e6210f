"""Cross-validation of named estimators on shared folds."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from foldwise.operators import folds as FO
from foldwise.operators import metrics as M
from foldwise.operators import models as MD
from foldwise.operators import naive_bayes as NB
from foldwise.plans import cross_validation as CV
from foldwise.plans.cross_validation import cross_validate
from foldwise.session import write_scratch


@pytest.fixture(scope="module")
def folded(spark):
    rng = random.Random(21)
    rows = []
    for i in range(150):
        label = float(rng.random() < 0.4)
        rows.append((i, label, [float(rng.randint(0, 6) + (4 if label and j < 3 else 0)) for j in range(6)]))
    df = spark.createDataFrame(rows, "row_id bigint, label double, x array<double>")
    return FO.stratified_folds(df, 5, 42, 0)


def test_matches_mllib_cross_validator(spark, folded):
    grid_values = [0.5, 1.0, 2.0]
    res = cross_validate(folded, [MD.naive_bayes("nb", grid_values)], 6, 5, refit=True)
    means = {(r["param_index"]): r["value"] for r in res.cv_means.where(F.col("metric") == M.ACCURACY).collect()}
    nb = NaiveBayes()
    grid = ParamGridBuilder().addGrid(nb.smoothing, grid_values).build()
    cv = CrossValidator(
        estimator=nb, estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), foldCol="fold", numFolds=5,
    )
    data = folded.select("label", array_to_vector("x").alias("features"), F.col("fold").cast("int"))
    model = cv.fit(data)
    for i, v in enumerate(model.avgMetrics):
        assert means[i] == pytest.approx(v, abs=1e-12)
    assert sum(res.n_fits.values()) == len(res.refit_metrics["nb"])
    res.release()


def test_two_estimators_of_one_class_stay_apart(spark, folded):
    specs = [MD.naive_bayes("nb", (0.5, 1.0, 2.0)), MD.naive_bayes("nb_one", (1.0,))]
    res = cross_validate(folded, specs, 6, 5, refit=False)
    rows = res.cv_means.collect()
    nb1 = {r["metric"]: r["value"] for r in rows if r["estimator"] == "nb" and r["param_index"] == 1}
    one = {r["metric"]: r["value"] for r in rows if r["estimator"] == "nb_one"}
    assert nb1.keys() == one.keys() and all(nb1[k] == pytest.approx(one[k], abs=1e-12) for k in one)
    weighted = {r["metric"]: r["value"] for r in rows if r["estimator"] == "nb_one"}
    assert weighted[M.WEIGHTED_RECALL] == pytest.approx(weighted[M.ACCURACY], abs=1e-12)
    res.release()


def test_duplicate_names_rejected(folded):
    with pytest.raises(ValueError):
        cross_validate(folded, [MD.naive_bayes("a"), MD.linear_svc("a")], 6, 5)


def test_results_do_not_carry_the_plans_of_the_steps_before(spark):
    rows = [(i, float(i % 2), [float(i % 7), float(i % 3)], i // 2 % 5) for i in range(40)]
    folded = spark.createDataFrame(rows, "row_id bigint, label double, x array<double>, fold int")
    res = cross_validate(folded, [MD.naive_bayes()], 2, 5, refit=False, time_fits=True)
    for table in (res.predictions, res.fold_metrics):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "InMemoryRelation" not in plan
    assert res.predictions.count() == 40
    res.release()


def test_folds_fitted_together_predict_like_folds_fitted_in_turn(spark):
    rows = [(i, float(i % 2), [float(i % 7 + 3 * (i % 2)), float(i % 3)], i // 2 % 5) for i in range(60)]
    vectors = MD.vectorised(spark.createDataFrame(rows, "row_id bigint, label double, x array<double>, fold int").coalesce(1))
    together, in_turn = (
        {r["row_id"]: r["raw_score"] for r in MD.fit_mllib_folds(MD.linear_svc(), vectors, 5, 2, parallelism=n)[0].collect()}
        for n in (5, 1)
    )
    assert together == pytest.approx(in_turn) and len(together) == 60


def test_features_stay_where_they_are_when_rows_get_their_folds(spark, folded):
    # Written tables, so that the plan has no exchange of its own; Spark itself would broadcast nothing.
    rows, folds = (write_scratch(spark, folded.select("row_id", c), "test") for c in ("x", "fold"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = CV.with_folds(rows, folds, 150)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert joined.count() == 150


def test_fitted_models_reach_spark_without_python_workers(spark, folded):
    models = NB.fit_fold_models(folded, range(5), [1.0], 6)
    assert "ExistingRDD" not in models._jdf.queryExecution().executedPlan().toString()
    assert models.count() == 10


@pytest.mark.parametrize("time_fits", [False, True])
def test_garbage_is_collected_before_fits(folded, monkeypatch, time_fits):
    collected = []
    for module in (CV, MD):
        monkeypatch.setattr(module, "collect_garbage", lambda _, name=module.__name__: collected.append(name))
    specs = [MD.naive_bayes(), MD.random_forest(num_trees=1)]
    cross_validate(folded, specs, 6, 5, refit=False, time_fits=time_fits).release()
    assert collected == [CV.__name__] + [MD.__name__] * (5 if time_fits else 1)
