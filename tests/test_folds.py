"""Fold assignment: exact values, properties and errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foldwise.operators import folds as FO
from foldwise.operators.prepare import DataValidationError


def _rows(spark, n=25, first_one=15):
    return spark.createDataFrame(
        [(i, 1.0 if i >= first_one else 0.0) for i in range(n)], "row_id bigint, label double"
    )


def _groups(df):
    out = {}
    for r in df.collect():
        out.setdefault((r["fold"], r["label"]), []).append(r["row_id"])
    return {k: sorted(v) for k, v in out.items()}


def test_stratified_folds_known_assignment(spark):
    got = _groups(FO.stratified_folds(_rows(spark), 5, 42, 0))
    expected = {
        (0, 0.0): [1, 4, 7], (0, 1.0): [15, 20],
        (1, 0.0): [0, 10, 13], (1, 1.0): [21, 24],
        (2, 0.0): [3, 6, 14], (2, 1.0): [17, 23],
        (3, 0.0): [2, 5, 8], (3, 1.0): [16, 18],
        (4, 0.0): [9, 11, 12], (4, 1.0): [19, 22],
    }
    assert got == expected


def test_stratified_folds_balanced_and_partition_independent(spark):
    df = _rows(spark, 203, 140)
    a = FO.stratified_folds(df, 5, 7, 1)
    b = FO.stratified_folds(df.repartition(7).orderBy(F.rand(3)), 5, 7, 1)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.groupBy("label", "fold").count().collect()
    for label in (0.0, 1.0):
        counts = [r["count"] for r in sizes if r["label"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert a.count() == 203 and a.select("row_id").distinct().count() == 203


def test_repeats_change_folds(spark):
    df = _rows(spark, 100, 50)
    r0 = {r["row_id"]: r["fold"] for r in FO.stratified_folds(df, 5, 42, 0).collect()}
    r1 = {r["row_id"]: r["fold"] for r in FO.stratified_folds(df, 5, 42, 1).collect()}
    assert r0 != r1


def test_fold_errors(spark):
    with pytest.raises(DataValidationError):
        FO.stratified_folds(_rows(spark, 25, 22), 5)
    with pytest.raises(DataValidationError):
        FO.stratified_folds(_rows(spark), 1)


def test_random_folds_are_seeded_hash(spark):
    import hashlib

    df = _rows(spark, 40, 20)
    got = {r["row_id"]: r["fold"] for r in FO.random_folds(df, 5, 42, 0).collect()}
    for rid, fold in got.items():
        h = hashlib.md5(f"42:0:{rid}".encode()).hexdigest()
        assert fold == int(h[:8], 16) % 5


def test_train_validation_split(spark):
    folded = FO.stratified_folds(_rows(spark), 5, 42, 0)
    split = FO.train_validation_split(folded, 5).collect()
    assert len(split) == 125
    validation = [(r["k"], r["row_id"]) for r in split if r["role"] == "validation"]
    assert len(validation) == 25 and len({rid for _, rid in validation}) == 25
