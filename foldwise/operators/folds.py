"""Fold assignment for cross-validation.

Folds are a column, never a list of frames.  Every assignment is a function of
a seed, the repeat number and the row key, so it is reproducible and does not
depend on how the input is partitioned or ordered.

Stratified folds follow one rule: within each class, order rows by
``h = md5('<seed>:<repeat>:<row_id>')`` then ``row_id``; the i-th row (from 1)
gets fold ``(i - 1) mod K``.  Fold sizes within a class then differ by at most
one.  A class has only two values, so a window per class would run in two
tasks; instead the rank is computed with :func:`ordinal_within`, bucketed on
the first hex digits of ``h`` (uniform, since md5 is), which spreads each
class over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.exprs import fold_hash, hash_prefix_int
from foldwise.operators.prepare import DataValidationError
from foldwise.operators.running import ordinal_within

# Hex digits of the fold hash used as the rank bucket: 16**4 = 65,536 buckets
# per class, so each class spreads over that many window partitions.
RANK_BUCKET_DIGITS = 4


def check_fold_counts(labelled: DataFrame, k: int, label_col: str = "label") -> None:
    """Fail unless ``k >= 2`` and every class has at least ``k`` rows."""
    if k < 2:
        raise DataValidationError(f"number of folds must be at least 2, got {k}")
    counts = labelled.groupBy(label_col).count().collect()
    small = {r[label_col]: r["count"] for r in counts if r["count"] < k}
    if small:
        raise DataValidationError(
            f"every class needs at least {k} rows for {k} folds; too small: {small}"
        )


def stratified_folds(
    labelled: DataFrame,
    k: int = 5,
    seed: int = 42,
    repeat: int = 0,
    row_id: str = "row_id",
    label_col: str = "label",
    check: bool = True,
) -> DataFrame:
    """Add ``fold INT``: exact stratified folds (sizes within a class differ by
    at most one), reproducible from ``seed`` and ``repeat``."""
    if check:
        check_fold_counts(labelled, k, label_col)
    cols = labelled.columns
    hashed = labelled.withColumn("__h", fold_hash(seed, repeat, row_id)).withColumn(
        "__b", hash_prefix_int(F.col("__h"), RANK_BUCKET_DIGITS)
    )
    ranked = ordinal_within(hashed, [label_col], "__b", ["__h", row_id], name="__rank")
    return ranked.select(*cols, ((F.col("__rank") - 1) % F.lit(k)).cast("int").alias("fold"))


def random_folds(
    labelled: DataFrame,
    k: int = 5,
    seed: int = 42,
    repeat: int = 0,
    row_id: str = "row_id",
) -> DataFrame:
    """Add ``fold INT`` = first 8 hex digits of the fold hash, modulo ``k``.

    Shuffle-free: equal weights per fold only on average, and a fold may lack a
    class; every class is split the same way, so fold ``i`` is the union of
    split ``i`` of each class.
    """
    if k < 2:
        raise DataValidationError(f"number of folds must be at least 2, got {k}")
    h = fold_hash(seed, repeat, row_id)
    return labelled.withColumn("fold", F.pmod(hash_prefix_int(h, 8), F.lit(k)).cast("int"))


def train_validation_split(folded: DataFrame, k: int = 5, row_id: str = "row_id") -> DataFrame:
    """``(k INT, row_id, role STRING)``: for every held-out fold ``k`` each row
    is ``'validation'`` when it lies in fold ``k`` and ``'train'`` otherwise.

    A generator over the fold numbers; no join and no shuffle.
    """
    ks = folded.select(
        F.col(row_id),
        F.col("fold"),
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("k"),
    )
    return ks.select(
        F.col("k").cast("int").alias("k"),
        F.col(row_id).alias(row_id),
        F.when(F.col("fold") == F.col("k"), F.lit("validation")).otherwise(F.lit("train")).alias("role"),
    )


def training_rows(folded: DataFrame, k: int) -> DataFrame:
    """Rows of every fold but ``k``: the bag union of the other folds."""
    return folded.where(F.col("fold") != F.lit(k))


def validation_rows(folded: DataFrame, k: int) -> DataFrame:
    """Rows of fold ``k``."""
    return folded.where(F.col("fold") == F.lit(k))


def logged_fold_sizes(scores: DataFrame, k: int = 5) -> DataFrame:
    """Per logged run, repeat, fold and label: distinct samples, the spread of
    those counts over the ``k`` folds (a missing fold counts 0), and how many
    samples of the run and repeat appear under more than one fold.
    """
    base = scores.select("run_id", "repeat", "fold", "label", "sample_id").dropDuplicates()
    sizes = base.groupBy("run_id", "repeat", "fold", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_samples")
    )
    spread = sizes.groupBy("run_id", "repeat", "label").agg(
        (
            F.max("n_samples")
            - F.when(F.count(F.lit(1)) >= F.lit(k), F.min("n_samples")).otherwise(F.lit(0))
        ).cast("bigint").alias("spread")
    )
    per_sample = base.groupBy("run_id", "repeat", "sample_id").agg(F.count_distinct("fold").alias("n_folds"))
    conflicts = per_sample.groupBy("run_id", "repeat").agg(
        F.count_if(F.col("n_folds") > 1).cast("bigint").alias("conflicts")
    )
    return (
        sizes.join(spread, ["run_id", "repeat", "label"])
        .join(conflicts, ["run_id", "repeat"])
        .select("run_id", "repeat", "fold", "label", "n_samples", "spread", "conflicts")
    )
