"""Fold metrics and timing summaries maintained while the logs keep arriving.

Both jobs are Structured Streaming queries over a folder of Parquet files
that grows as records are exported.  Each publishes a sufficient statistic of
every micro-batch and needs no streaming state, whose commits would cost far more
than the records of a batch:

* Fold metrics keep the few columns of each held-out row that metrics need.
  Rows count however late they arrive, and repeated exports are told by their
  key when the table is read.  Failed scorings are left out.
* Timing summaries keep, per fold of a fit, the highest attempt of the batch that
  has seconds.  The maximum over all batches is unchanged by repeats, and a retry
  arriving after its failed attempt simply replaces it.

``foreachBatch`` writes these rows under their micro-batch id with
overwrite, so a batch replayed after a failure rewrites the same files
instead of adding to them; the checkpoint records which files were consumed,
so a stop and restart neither loses nor double-counts records.  The final
metrics are computed from the published tables by the batch operators.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators import logs as L
from foldwise.operators import metrics as M
from foldwise.sources.tables import FIT_TIMES_SCHEMA, HOLDOUT_SCORES_SCHEMA

FOLD_KEYS = ["run_id", "estimator", "n_features", "repeat", "fold"]


def _publisher(table_dir: str, summary: Callable[[DataFrame], DataFrame]):
    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            summary(batch).write.mode("overwrite")
            .parquet(os.path.join(table_dir, f"batch_id={int(batch_id)}"))
        )

    return publish


def _run(
    query_df: DataFrame, state_dir: str, table: str, available_now: bool,
    summary: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    writer = (
        query_df.writeStream.outputMode("update")
        .foreachBatch(_publisher(os.path.join(state_dir, table), summary))
        .option("checkpointLocation", os.path.join(state_dir, f"{table}_checkpoint"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- fold metrics


def start_fold_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start taking in the held-out predictions that arrive in ``source_dir``."""
    reader = spark.readStream.schema(HOLDOUT_SCORES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(source_dir)
    ok = rows.where(F.col("prediction").isNotNull() & F.col("raw_score").isNotNull())
    narrow = ok.select(*M.GROUP_KEYS, "sample_id", "label", "prediction", "raw_score")
    return _run(narrow, state_dir, "scored_rows", available_now)


def current_score_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The score counts as of the last completed micro-batch."""
    rows = spark.read.parquet(os.path.join(state_dir, "scored_rows"))
    return M.score_counts(M.scored_rows(rows))


def current_fold_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Fold metrics of everything that has arrived so far."""
    return M.fold_metrics(current_score_counts(spark, state_dir))


# ---------------------------------------------------------------- timings


def _best_attempts(fits: DataFrame) -> DataFrame:
    """Per fold of a fit its highest attempt that has seconds; both are null if none has."""
    success = F.when(F.col("seconds").isNotNull(), F.struct("attempt", "seconds"))
    return fits.groupBy(*FOLD_KEYS).agg(F.max(success).alias("best")).select(*FOLD_KEYS, "best.attempt", "best.seconds")


def start_timing_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the best successful attempt of every fold fit."""
    reader = spark.readStream.schema(FIT_TIMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fits = reader.parquet(source_dir).where(F.col("stage") == F.lit("fit"))
    return _run(fits.select(*FOLD_KEYS, "attempt", "seconds"), state_dir, "fold_fits", available_now, _best_attempts)


def current_timing_mean(spark: SparkSession, state_dir: str) -> DataFrame:
    """T4 of everything that has arrived so far."""
    folds = _best_attempts(spark.read.parquet(os.path.join(state_dir, "fold_fits")))
    return L.timing_mean(folds.withColumn("stage", F.lit("fit")))
