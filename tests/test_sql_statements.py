"""Each job with a SQL statement of its result returns what the SQL states (run with DuckDB)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from foldwise.operators.prepare import DataValidationError
from foldwise.plans import jobs
from foldwise.plans import sql as statements

TABLES = ["spectra", "holdout_scores", "fit_times", "profiles", "outcomes"]
# Jobs that fit naive Bayes on the wide table.
FITS = {"naive_bayes", "param_grid"}
# Jobs that validate the wide rows before returning them.
VALIDATED = {"assemble_features"}
# Jobs whose folds need at least five rows per class: only the larger scales have them.
NEEDS_FOLDS = {"stratified_folds", "train_validation_split", "out_of_fold_predictions", "naive_bayes_smoothing_grid", "refit_best"}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "is_finite"):
        return float(v)
    return v


def _sort_key(row):
    """Order rows by their exact fields first, then by coarsely rounded numbers."""
    exact = tuple(repr(v) for v in row if not isinstance(v, (float, tuple)))
    rough = tuple(repr(round(v, 3)) if isinstance(v, float) else repr(v) for v in row if isinstance(v, (float, tuple)))
    return exact + rough


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _rows_equal(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _same(x, y), (x, y)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", statements.names())
def test_job_matches_its_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if scale != "sf0.1" and name in NEEDS_FOLDS:
        # One class has fewer rows than folds at the smaller scales (and the
        # odd tables hold missing features): an error either way.
        with pytest.raises(DataValidationError):
            getattr(jobs, name)(spark, data_dir).collect()
        return
    if scale == "odd" and name in FITS:
        # The odd tables hold missing features, which naive Bayes must refuse.
        with pytest.raises(DataValidationError, match="NaiveBayes"):
            getattr(jobs, name)(spark, data_dir)
        return
    if scale == "odd" and name in VALIDATED:
        # Missing features are refused before any fitting.
        with pytest.raises(DataValidationError, match="cannot fit"):
            getattr(jobs, name)(spark, data_dir)
        return
    got = getattr(jobs, name)(spark, data_dir)
    cols = got.columns
    duck = _duck(data_dir).execute(statements.load(name)).fetchall()
    con_cols = len(duck[0]) if duck else len(cols)
    assert con_cols == len(cols)
    _rows_equal([tuple(r) for r in got.collect()], duck)
