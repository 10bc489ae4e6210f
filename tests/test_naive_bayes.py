"""Naive Bayes from grouped statistics: closed form and parity with MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from foldwise.operators import naive_bayes as NB
from foldwise.operators.prepare import DataValidationError


def test_three_row_closed_form(spark):
    df = spark.createDataFrame(
        [(0, 0.0, [3.0, 0.0]), (1, 0.0, [2.0, 1.0]), (2, 1.0, [0.0, 4.0])], "row_id bigint, label double, x array<double>"
    ).withColumn("fold", F.lit(0))
    models = NB.models_from_sums(NB.training_sums(NB.class_fold_sums(df), [NB.ALL_ROWS], 2), [1.0], 2)
    got = {r["label"]: r for r in models.where(F.col("k") == NB.ALL_ROWS).collect()}
    assert math.exp(got[0.0]["log_prior"]) == pytest.approx(0.6)
    assert math.exp(got[1.0]["log_prior"]) == pytest.approx(0.4)
    assert [math.exp(v) for v in got[0.0]["log_theta"]] == pytest.approx([3 / 4, 1 / 4])
    assert [math.exp(v) for v in got[1.0]["log_theta"]] == pytest.approx([1 / 6, 5 / 6])


def _random_rows(spark, n=120, d=7, seed=3):
    import random

    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = float(rng.random() < 0.45)
        x = [float(rng.randint(0, 9) + (3 if label and j % 2 else 0)) for j in range(d)]
        rows.append((i, label, x, i % 4))
    return spark.createDataFrame(rows, "row_id bigint, label double, x array<double>, fold int")


@pytest.mark.parametrize("smoothing", [0.1, 1.0, 10.0])
def test_fold_models_match_mllib(spark, smoothing):
    df = _random_rows(spark)
    models = NB.fit_fold_models(df, range(4), [smoothing], 7)
    scored = NB.score_folds(df, models, 4, 7).orderBy("row_id").collect()
    for k in range(4):
        train = df.where(F.col("fold") != k).select("label", array_to_vector("x").alias("features"))
        model = NaiveBayes(smoothing=smoothing).fit(train)
        valid = df.where(F.col("fold") == k).select("row_id", array_to_vector("x").alias("features"))
        ref = model.transform(valid).select(
            "row_id", "prediction", vector_to_array("rawPrediction")[1].alias("raw"),
            vector_to_array("probability")[1].alias("p"),
        ).collect()
        mine = {r["row_id"]: r for r in scored if r["fold"] == k}
        for r in ref:
            m = mine[r["row_id"]]
            assert m["prediction"] == r["prediction"]
            assert m["raw_score"] == pytest.approx(r["raw"], rel=1e-12)
            assert m["probability"] == pytest.approx(r["p"], abs=1e-12)


def test_negative_feature_is_rejected_by_name(spark):
    df = spark.createDataFrame([(0, 0.0, [-1.0, 2.0], 0)], "row_id bigint, label double, x array<double>, fold int")
    with pytest.raises(DataValidationError, match="NaiveBayes"):
        NB.check_non_negative(df, "NaiveBayes")
