"""Label encoding, validation, feature subsets and manifests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foldwise.operators import prepare as P


def test_first_seen_class_is_zero(spark):
    df = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a")], "id bigint, c string")
    enc, label_map = P.fit_label_encoding(df, "id", "c")
    assert (enc.zero, enc.one) == ("b", "a")
    got = {r["raw_label"]: (r["label"], r["first_row"], r["n_rows"]) for r in label_map.collect()}
    assert got == {"b": (0.0, 1, 2), "a": (1.0, 3, 1)}
    enc2, _ = P.fit_label_encoding(df, "id", "c", positive="b")
    assert (enc2.zero, enc2.one) == ("a", "b")


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "a"), (2, "a")],
        [(1, "a"), (2, "b"), (3, "c")],
        [(1, "a"), (2, "b"), (3, None)],
    ],
)
def test_label_errors_give_counts(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, c string")
    with pytest.raises(P.DataValidationError, match="counts"):
        P.fit_label_encoding(df, "id", "c")


def test_subset_draw_is_seeded_and_ordered(spark):
    names = [f"f{i}" for i in range(8)]
    sub = P.feature_subsets(spark, names, [3], 42)
    drawn = [r["feature"] for r in sub.orderBy("position").collect()]
    assert drawn == ["f6", "f1", "f5"]
    text = P.feature_manifest(sub).first()["features"]
    assert text == "(3) f6, f1, f5"
    with pytest.raises(P.DataValidationError):
        P.feature_subsets(spark, names, [9], 42)


def test_validation_rejects_bad_rows(spark):
    base = [(1, 0.0, [1.0, 2.0]), (2, 1.0, [0.0, 3.0])]
    ok = spark.createDataFrame(base, "row_id bigint, label double, x array<double>")
    P.validate_packed(ok, require_non_negative=True)
    bad_rows = [
        base + [(2, 1.0, [1.0, 1.0])],
        base + [(None, 1.0, [1.0, 1.0])],
        base + [(3, None, [1.0, 1.0])],
        base + [(3, 1.0, [float("nan"), 1.0])],
        base + [(3, 1.0, [None, 1.0])],
    ]
    for rows in bad_rows:
        df = spark.createDataFrame(rows, "row_id bigint, label double, x array<double>")
        with pytest.raises(P.DataValidationError):
            P.validate_packed(df)
    neg = spark.createDataFrame(base + [(3, 1.0, [-1.0, 1.0])], "row_id bigint, label double, x array<double>")
    P.validate_packed(neg)
    with pytest.raises(P.DataValidationError, match="NaiveBayes"):
        P.validate_packed(neg, require_non_negative=True)


def test_wide_table_with_dotted_names(spark):
    # Made-up wide rows: names with dots, a string class column.
    cols = [f"m.{i}" for i in range(300)]
    rows = [(i, "x" if i % 3 else "y", *[float(i + j) for j in range(300)]) for i in range(6)]
    schema = "id bigint, Class string, " + ", ".join(f"`{c}` double" for c in cols)
    df = spark.createDataFrame(rows, schema)
    table = P.WideTable.from_frame(df, "id", "Class")
    enc, _ = P.fit_label_encoding(df, "id", "Class")
    packed = P.pack(table, enc)
    first = packed.orderBy("row_id").first()
    assert first["x"][:3] == [0.0, 1.0, 2.0] and len(first["x"]) == 300
    sub = P.project_subset(packed, [299, 0, 5]).orderBy("row_id").first()
    assert sub["x"] == [299.0, 0.0, 5.0]


def test_profile_counts_missing_cells(spark):
    rows = [(1, "a", 1.0, float("nan")), (2, None, None, 2.0), (3, "b", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id bigint, c string, f1 double, f2 double")
    r = P.dataset_profile(spark, P.WideTable.from_frame(df, "id", "c")).first()
    assert (r["n_rows"], r["n_columns"], r["n_features"], r["n_classes"]) == (3, 4, 2, 2)
    assert (r["n_missing_cells"], r["rows_with_missing"], r["any_missing"]) == (3, 2, True)
