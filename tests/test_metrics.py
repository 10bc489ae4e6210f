"""Metrics: known values, a brute-force check of the ROC area, invariances."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from foldwise.functions.exprs import student_t_p_value
from foldwise.operators import metrics as M

ROWS = [(1, 1, .9), (1, 1, .8), (1, 1, .6), (1, 0, .4), (0, 1, .8), (0, 1, .6),
        (0, 0, .4), (0, 0, .3), (0, 0, .2), (0, 0, .1)]
SCHEMA = ("run_id bigint, estimator string, n_features int, repeat int, param_index int, fold int, "
          "sample_id bigint, label double, prediction double, raw_score double")


def _frame(spark, rows, fold=0):
    return spark.createDataFrame(
        [(1, "e", 1, 0, 0, fold, i, float(l), float(p), float(s)) for i, (l, p, s) in enumerate(rows)], SCHEMA
    )


def _values(spark, rows):
    fm = M.fold_metrics(M.score_counts(_frame(spark, rows)))
    return {r["metric"]: r["value"] for r in fm.collect()}


def test_known_values(spark):
    v = _values(spark, ROWS)
    assert v[M.AUC] == pytest.approx(0.8125)
    assert v[M.ACCURACY] == pytest.approx(0.7)
    assert v[M.WEIGHTED_RECALL] == pytest.approx(0.7)
    assert v[M.WEIGHTED_PRECISION] == pytest.approx(0.72)
    assert v[M.F1] == pytest.approx(0.703030303)
    assert v[M.FPR] == pytest.approx(0.25)
    fpr = {r["metric_label"]: r["fpr"] for r in M.fpr_by_label(M.score_counts(_frame(spark, ROWS))).collect()}
    assert fpr[1] == pytest.approx(1 / 3)


def test_all_predicted_zero(spark):
    v = _values(spark, [(l, 0, s) for l, _, s in ROWS])
    assert v[M.WEIGHTED_PRECISION] == pytest.approx(0.36)
    assert v[M.F1] == pytest.approx(0.45)


def test_degenerate_fold_gives_nulls(spark):
    v = _values(spark, [(1, 1, .3), (1, 0, .2)])
    assert v[M.AUC] is None and v[M.FPR] == pytest.approx(0.5)
    v = _values(spark, [(0, 1, .3), (0, 0, .2)])
    assert v[M.AUC] is None and v[M.FPR] is None


def _brute_auc(rows):
    pos = [s for l, _, s in rows if l == 1]
    neg = [s for l, _, s in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties_and_odd_scores(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        label = rng.random() < 0.4
        score = rng.choice([round(rng.gauss(label, 1), 1), -350.25, 0.0, -0.0, 1e-300, 7.5e12])
        rows.append((int(label), 0, score))
    got = M.auc_exact(M.score_counts(_frame(spark, rows))).first()["auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_auc_of_dense_scores_far_from_zero(spark):
    """Made-up scores that lie close together, as log-likelihoods of long texts or wide rows do."""
    rng = random.Random(2)
    for centre in (-4e5, -1e7, 3e9):
        rows = [(label, 0, round(centre + rng.gauss(0.6 * label, 1), 3)) for label in rng.choices((0, 1), k=900)]
        counts = M.score_counts(_frame(spark, rows))
        assert M.auc_exact(counts).first()["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
        assert M._score_buckets(counts).select("__b").distinct().count() > 100


def test_auc_with_scores_that_are_not_finite(spark):
    rows = [(1, 0, float("inf")), (0, 0, 2.0), (1, 0, float("-inf")), (0, 0, float("-inf")), (1, 0, 2.0)]
    assert M.auc_exact(M.score_counts(_frame(spark, rows))).first()["auc"] == pytest.approx(_brute_auc(rows))


def test_auc_unchanged_by_increasing_transform(spark):
    rng = random.Random(9)
    rows = [(int(rng.random() < 0.5), 0, rng.random()) for _ in range(300)]
    a = M.auc_exact(M.score_counts(_frame(spark, rows))).first()["auc"]
    b = M.auc_exact(M.score_counts(_frame(spark, [(l, p, s ** 3 * 1000 - 5) for l, p, s in rows]))).first()["auc"]
    assert a == pytest.approx(b, abs=1e-12)


def test_binned_auc_exact_when_few_scores_and_close_otherwise(spark):
    rng = random.Random(11)
    few = [(int(rng.random() < 0.5), 0, rng.randint(0, 20) * 0.05) for _ in range(500)]
    c = M.score_counts(_frame(spark, few))
    assert M.auc_binned(c).first()["auc"] == pytest.approx(M.auc_exact(c).first()["auc"], abs=1e-12)
    many = [(int(l), 0, rng.gauss(l, 1)) for l in (rng.random() < 0.3 for _ in range(5000))]
    c = M.score_counts(_frame(spark, many))
    exact = M.auc_exact(c).first()["auc"]
    binned = M.auc_binned(c).first()["auc"]
    assert abs(binned - exact) <= 0.005


def test_binned_auc_with_heavy_neighbouring_scores(spark):
    """Two neighbouring scores hold nearly all rows, among 1,001 distinct ones."""
    rows = [(0, 0, 500.0)] * 3000 + [(1, 0, 501.0)] * 3000 + [(i % 2, 0, float(i)) for i in range(1001)]
    counts = M.score_counts(_frame(spark, rows))
    assert M.auc_binned(counts).first()["auc"] == pytest.approx(M.auc_exact(counts).first()["auc"], abs=0.002)


def test_student_t_p_values(spark):
    """Against tabulated quantiles: t that is exceeded, on either side, with the given probability."""
    table = [(12.7062047362, 1, 0.05), (4.3026527297, 2, 0.05), (3.1824463053, 3, 0.05), (4.6040948714, 4, 0.01),
             (2.5705818356, 5, 0.05), (2.2621571628, 9, 0.05), (3.2498355416, 9, 0.01), (2.0422724563, 30, 0.05), (0.0, 7, 1.0)]
    df = spark.createDataFrame(table, "t double, df int, p double").withColumn("got", student_t_p_value(F.col("t"), F.col("df")))
    for r in df.collect():
        assert r["got"] == pytest.approx(r["p"], abs=1e-9)


def test_best_params_ordering(spark):
    rows = []
    for metric in (M.ACCURACY, M.FPR):
        for i, v in enumerate([0.7, 0.9, 0.9]):
            rows.append((1, "e", 1, 0, i, metric, v, 5))
    rows.append((1, "e", 1, 0, 0, M.AUC, None, 5))
    rows.append((1, "e", 1, 0, 1, M.AUC, 0.2, 5))
    cv = spark.createDataFrame(
        rows, "run_id bigint, estimator string, n_features int, repeat int, param_index int, metric string, value double, n_folds int"
    )
    best = {r["metric"]: (r["param_index"], r["value"]) for r in M.best_params(cv).collect()}
    assert best[M.ACCURACY] == (1, 0.9)
    assert best[M.FPR] == (0, 0.7)
    assert best[M.AUC] == (1, 0.2)


def test_mean_over_folds_is_null_when_a_fold_is(spark):
    rows = [(1, 1, .9), (0, 0, .1)]
    one_class = [(1, 1, .9), (1, 0, .1)]
    df = _frame(spark, rows, 0).unionByName(_frame(spark, one_class, 1))
    means = {r["metric"]: r for r in M.cv_mean_metrics(M.fold_metrics(M.score_counts(df))).collect()}
    assert means[M.AUC]["value"] is None and means[M.AUC]["n_folds"] == 2
    assert means[M.ACCURACY]["value"] == pytest.approx(0.75)
