"""Streams over growing folders equal the batch result, across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from foldwise.operators import metrics as M
from foldwise.session import scratch_dir
from foldwise.sources.tables import read_table
from foldwise.streaming import incremental as S


def _write_chunk(df, folder, i):
    """Several files, in each of which old and new rows mix."""
    df.repartition(4).write.mode("overwrite").parquet(os.path.join(folder, f"chunk={i:03d}"))


def _chunks(df, col, n):
    bounds = df.select(F.col(col).cast("double").alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    t = F.col(col).cast("double")
    return [df.where((t > edges[i]) & (t <= edges[i + 1])) for i in range(n)]


def _sorted(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_fold_metrics_stream_equals_batch(spark, sf001):
    scores = read_table(spark, sf001, "holdout_scores")
    src, state = scratch_dir(spark, "src"), scratch_dir(spark, "state")
    parts = _chunks(scores, "exported_at", 4)
    for i in range(2):
        _write_chunk(parts[i], src, i)
    S.start_fold_metrics_stream(spark, src, state).awaitTermination()
    for i in range(2, 4):
        _write_chunk(parts[i], src, i)
    _write_chunk(parts[0], src, 4)  # late repeats of rows that have long been counted
    S.start_fold_metrics_stream(spark, src, state).awaitTermination()
    got = S.current_fold_metrics(spark, state)
    expected = M.fold_metrics(M.score_counts(M.scored_rows(scores)))
    assert _sorted(got) == _sorted(expected)


def test_timing_stream_keeps_no_state_between_batches(spark):
    """A retry and a repeat of an earlier record arrive in later batches; records made up for the test."""
    src, state = scratch_dir(spark, "src"), scratch_dir(spark, "state")
    columns = "run_id long, estimator string, n_features int, repeat int, fold int, stage string, attempt int, seconds double"
    for i, (attempt, seconds) in enumerate([(1, 9.0), (3, 4.0), (2, None), (1, 9.0)]):
        rows = [(1, "nb", 10, 0, 0, "fit", attempt, seconds), (1, "nb", 10, 0, i + 1, "fit", 1, 2.0)]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(os.path.join(src, f"chunk={i:03d}"))
        S.start_timing_stream(spark, src, state).awaitTermination()
    assert [(r["t4"], r["n_folds"]) for r in S.current_timing_mean(spark, state).collect()] == [(2.4, 5)]
    assert not os.path.exists(os.path.join(state, "fold_fits_checkpoint", "state"))
