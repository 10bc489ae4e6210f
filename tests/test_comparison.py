"""Mean ROC curves, tests of differences and growth of training time, against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from fractions import Fraction

import pytest

from foldwise.operators import comparison as CP
from foldwise.operators import metrics as M

SCHEMA = ("run_id bigint, estimator string, n_features int, repeat int, param_index int, fold int, "
          "sample_id bigint, label double, prediction double, raw_score double")


def _height(rows, i):
    """Highest point of a fold's curve at i per cent, walking its corners."""
    p, n = sum(label for label, _ in rows), sum(1 - label for label, _ in rows)
    corners = [(Fraction(0), Fraction(0))]
    for s in sorted({s for _, s in rows}, reverse=True):
        above = [label for label, score in rows if score >= s]
        corners.append((Fraction(len(above) - sum(above), n), Fraction(sum(above), p)))
    x, best = Fraction(i, 100), Fraction(0)
    for (x0, y0), (x1, y1) in itertools.pairwise(corners):
        if x0 <= x <= x1:
            best = max(best, y1 if x0 == x1 else y0 + (y1 - y0) * (x - x0) / (x1 - x0))
    return float(best)


def test_mean_roc_curve(spark):
    rng = random.Random(6)
    folds = {
        0: [(int(rng.random() < 0.4), round(rng.gauss(0, 1), 1)) for _ in range(60)],
        1: [(1, 5.0), (1, 4.0), (0, 3.0), (0, 3.0), (1, 3.0), (0, 1.0), (1, 0.5), (0, 0.5), (0, 0.1)],
        2: [(1, 1.0), (0, 2.0)],
    }
    rows = [("whole", f, label, s) for f, own in folds.items() for label, s in own]
    rows += [("lacking", 0, 1, 0.3), ("lacking", 1, 1, 0.3), ("lacking", 1, 0, 0.2)]
    table = [(1, e, 1, 0, 0, f, i, float(label), 0.0, s) for i, (e, f, label, s) in enumerate(rows)]
    found = CP.mean_roc_curve(M.score_counts(spark.createDataFrame(table, SCHEMA))).collect()
    assert len(found) == 2 * 101
    for r in found:
        if r["estimator"] == "lacking":
            assert (r["tpr"], r["tpr_min"], r["tpr_max"], r["n_folds"]) == (None, None, None, 2)
        else:
            heights = [_height(own, r["fpr_percent"]) for own in folds.values()]
            want = (statistics.fmean(heights), min(heights), max(heights))
            assert (r["tpr"], r["tpr_min"], r["tpr_max"]) == pytest.approx(want, abs=1e-12) and r["n_folds"] == 3


def test_classifier_significance(spark):
    """Made-up fold values; each estimator's own best map counts, missing folds and values don't."""
    rng = random.Random(3)
    values, best = {}, []
    for e, r in itertools.product("abc", range(3)):
        best.append((1, e, 10, r, M.ACCURACY, r % 2))
        for f, i in itertools.product(range(5), range(2)):
            values[e, r, f, i] = None if (e, f) == ("b", 3) else round(rng.gauss(0.6 + 0.2 * (e == "a"), 0.05), 6)
    best.append((1, "d", 10, 0, M.ACCURACY, 0))
    values["d", 0, 0, 0] = 0.5
    rows = [(1, e, 10, r, i, f, M.ACCURACY, v) for (e, r, f, i), v in values.items()]
    keys = "run_id bigint, estimator string, n_features int, repeat int"
    found = CP.classifier_significance(
        spark.createDataFrame(rows, f"{keys}, param_index int, fold int, metric string, value double"),
        spark.createDataFrame(best, f"{keys}, metric string, param_index int"),
    ).collect()
    assert {(r["estimator_a"], r["estimator_b"]) for r in found} == set(itertools.combinations("abcd", 2))
    for r in found:
        places = [(x, f, x % 2) for x in range(3) for f in range(5)]
        pairs = [(values.get((r["estimator_a"], *p)), values.get((r["estimator_b"], *p))) for p in places]
        d = [a - b for a, b in pairs if a is not None and b is not None]
        assert r["n_pairs"] == len(d) and r["mean_diff"] == pytest.approx(statistics.fmean(d))
        if len(d) < 2:
            assert r["t"] is r["p_value"] is r["better"] is None
            continue
        assert r["t"] == pytest.approx(statistics.fmean(d) / math.sqrt((1 / len(d) + 1 / 4) * statistics.variance(d)))
        assert r["better"] == ("a" if r["estimator_a"] == "a" else None)
