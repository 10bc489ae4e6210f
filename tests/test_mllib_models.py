"""Forest, SVM and perceptron: held-out laws and better-than-chance ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from foldwise.operators import folds as FO
from foldwise.operators import metrics as M
from foldwise.operators import models as MD
from foldwise.plans.cross_validation import choose_classifier, cross_validate


@pytest.fixture(scope="module")
def folded(spark):
    # Made-up rows: the first two features carry the label.
    rng = random.Random(4)
    rows = []
    for i in range(90):
        label = float(rng.random() < 0.5)
        x = [rng.gauss(2.0 * label, 1.0), rng.gauss(-1.5 * label, 1.0)] + [rng.gauss(0, 1) for _ in range(3)]
        rows.append((i, label, x))
    df = spark.createDataFrame(rows, "row_id bigint, label double, x array<double>")
    return FO.stratified_folds(df, 5, 42, 0)


@pytest.mark.parametrize("spec", [MD.random_forest(), MD.linear_svc(), MD.mlp(max_iter=50)], ids=lambda s: s.kind)
def test_held_out_laws(spark, folded, spec):
    res = cross_validate(folded, [spec], 5, 5, refit=False)
    rows = res.predictions.collect()
    assert len(rows) == 90 and len({r["sample_id"] for r in rows}) == 90
    for r in rows:
        if spec.kind == MD.LINEAR_SVC:
            assert r["probability"] is None
            assert r["prediction"] == (1.0 if r["raw_score"] > 0 else 0.0)
        else:
            assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
        if spec.kind == MD.RANDOM_FOREST:
            assert r["raw_score"] == pytest.approx(20 * r["probability"], abs=1e-9)
    pooled = res.predictions.withColumn("fold", F.lit(0))
    auc = M.auc_exact(M.score_counts(pooled)).first()["auc"]
    assert auc > 0.5
    assert len(res.timings) == 5 and all(t[2] >= 0 for t in res.timings)
    res.release()


def test_winners_are_refitted_once_on_all_rows(spark, folded, monkeypatch):
    fits, refit = [], MD.refit
    monkeypatch.setattr(MD, "refit", lambda spec, rows, d, i: fits.append((spec.name, i, rows.count())) or refit(spec, rows, d, i))
    positive = folded.withColumn("x", F.transform("x", lambda v: v + 10))
    specs = [
        MD.random_forest(num_trees=3), MD.naive_bayes(smoothing=(0.5, 1.0, 1000.0)),
        MD.linear_svc("svc", grid=[{"maxIter": 2}, {"maxIter": 3}]),
    ]
    res = cross_validate(positive, specs, 5, 5, refit=True)
    winners = {(r["estimator"], r["param_index"], 90) for r in res.best.collect()}
    assert len(fits) == len(winners) and set(fits) == winners
    assert all(n == 1 for n in res.n_fits.values()) and len(res.n_fits) == len(winners)
    for spec in specs:
        assert sum(len(m) for m in res.refit_metrics[spec.name].values()) == 6
        assert all(model.numFeatures == 5 for model in res.refits[spec.name].values())
    res.release()


def test_any_classifier_can_win_and_score_new_rows(spark, folded):
    specs = [
        MD.linear_svc("constant", grid=[{"maxIter": 1, "regParam": 1e6}]),
        MD.classifier("logreg", LogisticRegression(regParam=0.1), rank_by="probability"),
        MD.classifier("the same", LogisticRegression(regParam=0.1, featuresCol="other"), rank_by="margin"),
    ]
    winner, model, values = choose_classifier(folded, specs, 5)
    assert winner.name == "logreg" and list(values) == ["constant", "logreg", "the same"]
    assert values["logreg"] == values["the same"] > 0.8
    new = spark.createDataFrame([(7, [9.0, -9.0, 0.0, 0.0, 0.0]), (8, [-9.0, 9.0, 0.0, 0.0, 0.0])], "id int, x array<double>")
    scored = MD.score_model(model, MD.vectorised(new), ["id"]).collect()
    assert [(r.id, r.prediction) for r in scored] == [(7, 1.0), (8, 0.0)]
