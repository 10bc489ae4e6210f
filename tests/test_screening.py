"""Screening spectra: choice of features and classifiers, on small made-up specimens."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from foldwise.operators import folds as FO
from foldwise.operators import selection as SL

D, COUNTS = 24, (3, 10)
NAMES = tuple(f"mz_{j:05d}" for j in range(D))


@pytest.fixture(scope="module")
def folded(spark):
    rng = random.Random(12)
    rows = []
    for i in range(70):
        label = float(i % 9 < 4)
        x = [float(max(0, rng.randint(-6, 4) + (2 if label and j % 5 == 0 else 0))) for j in range(D - 1)]
        rows.append((i, label, [*x, 0.0]))
    df = spark.createDataFrame(rows, "row_id bigint, label double, x array<double>")
    return FO.stratified_folds(df, 5, 42, 0).cache()


def _separation(rows, k, j):
    one, zero = ([r.x[j] for r in rows if r.fold != k and r.label == c] for c in (1, 0))
    return sum((a > b) - (a < b) for a in one for b in zero)


def test_separation_ignores_the_validation_fold(spark, folded):
    rows = folded.collect()
    found = {(r.k, r.j): r.u for r in SL.class_separation(folded, 5).collect()}
    for k in range(5):
        assert [found.get((k, j), 0) for j in range(D)] == [_separation(rows, k, j) for j in range(D)]
    # Other values in fold 0 change the choice of every fold but fold 0.
    other = folded.withColumn("x", F.when(F.col("fold") == 0, F.transform("x", lambda v: 9 - v)).otherwise(F.col("x")))
    before, after = (SL.best_separating(SL.class_separation(df, 5), D) for df in (folded, other))
    assert before[0] == after[0] and all(before[k] != after[k] for k in range(1, 5))


def _margins(rows, k, chosen):
    """Log odds of the held-out rows by naive Bayes with smoothing 1 on some features."""
    train, prior, theta = [r for r in rows if r.fold != k], [], []
    for c in (0, 1):
        own = [r for r in train if r.label == c]
        sums = [sum(r.x[j] for r in own) + 1 for j in chosen]
        prior.append(math.log((len(own) + 1) / (len(train) + 2)))
        theta.append([math.log(s / sum(sums)) for s in sums])
    weights = [b - a for a, b in zip(*theta, strict=True)]
    return [(r.label, prior[1] - prior[0] + sum(r.x[j] * w for j, w in zip(chosen, weights, strict=True)))
            for r in rows if r.fold == k]
