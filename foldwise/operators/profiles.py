"""Array-form expression profiles and their separately recorded outcomes.

Profiles carry their features as one array per row; outcomes arrive in
another table as entries and corrections.  These operators deduplicate both,
validate the arrays, merge the outcome entries into the current outcome and
attach it by key, giving the labelled rows the classifiers train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.prepare import DataValidationError, LabelEncoding

EXPECTED_LENGTH = 1000


def duplicate_ids(profiles: DataFrame, id_col: str = "profile_id") -> DataFrame:
    """Ids that occur in more than one row: how many rows, and how many
    distinct rows among them (every column and array element compared; NaN
    equals NaN and null equals null, as in Spark's grouping).

    The ids are counted on the narrow key column first; only rows of repeated
    ids, a small share, are then compared in full.
    """
    repeated = (
        profiles.groupBy(id_col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    rows = profiles.join(repeated.select(id_col), id_col, "left_semi")
    distinct = rows.dropDuplicates().groupBy(id_col).agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"))
    return repeated.join(distinct, id_col).select(id_col, "n_rows", "n_distinct_rows")


def validation_columns(x: str = "x", expected: int = EXPECTED_LENGTH):
    """Length, null elements, NaN elements and validity of an array column."""
    n_values = F.size(F.col(x)).cast("int")
    n_null = F.size(F.filter(F.col(x), lambda v: v.isNull())).cast("int")
    n_nan = F.size(F.filter(F.col(x), lambda v: F.isnan(v))).cast("int")
    valid = (n_values == F.lit(expected)) & (n_null == 0) & (n_nan == 0)
    return n_values, n_null, n_nan, valid


def profiles_validation(profiles: DataFrame, expected: int = EXPECTED_LENGTH, id_col: str = "profile_id") -> DataFrame:
    """One row per distinct profile: array length, null and NaN elements, and
    whether it can be fitted.

    Rows that share a profile id are exact copies, so the checks are computed
    per row (a map-side projection) and deduplicated on the narrow result.
    """
    n_values, n_null, n_nan, valid = validation_columns("x", expected)
    checked = profiles.select(
        F.col(id_col).alias("profile_id"),
        n_values.alias("n_values"),
        n_null.alias("n_null"),
        n_nan.alias("n_nan"),
        valid.alias("valid"),
    )
    return checked.dropDuplicates(["profile_id"])


def invalid_reason(expected: int = EXPECTED_LENGTH, x: str = "x"):
    """Why a profile cannot be fitted, or null when it can."""
    n_values, n_null, n_nan, _ = validation_columns(x, expected)
    return (
        F.when(n_values != F.lit(expected), F.format_string("length %d, expected %d", n_values, F.lit(expected)))
        .when(n_null > 0, F.format_string("%d null values", n_null))
        .when(n_nan > 0, F.format_string("%d NaN values", n_nan))
    )


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The current outcome per profile: the entry with the latest
    ``recorded_at`` wins, even a pending (null) one.  ``n_entries`` counts the
    profile's distinct entries.

    Entries of a profile with the same ``recorded_at`` are copies, so the
    narrow projection is deduplicated on that pair; the long free-text note is
    never shuffled.
    """
    narrow = outcomes.select("profile_id", "outcome", "recorded_at", "source").dropDuplicates(
        ["profile_id", "recorded_at"]
    )
    latest = F.max(F.struct("recorded_at", "outcome", "source"))
    agg = narrow.groupBy("profile_id").agg(latest.alias("cur"), F.count(F.lit(1)).cast("bigint").alias("n_entries"))
    return agg.select(
        "profile_id",
        F.col("cur.outcome").alias("outcome"),
        F.col("cur.recorded_at").alias("recorded_at"),
        F.col("cur.source").alias("source"),
        "n_entries",
    )


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """One row per profile id; rows sharing an id are exact copies."""
    return profiles.dropDuplicates(["profile_id"])


def attach_outcomes(profiles: DataFrame, current: DataFrame) -> DataFrame:
    """Inner join of distinct profiles with their current, non-null outcome:
    ``(row_id, raw_label, x ARRAY<DOUBLE>)``; nulls and NaN are kept."""
    labelled = current.where(F.col("outcome").isNotNull()).select("profile_id", "outcome")
    joined = distinct_profiles(profiles).join(labelled, "profile_id", "inner")
    return joined.select(
        F.col("profile_id").cast("bigint").alias("row_id"),
        F.col("outcome").alias("raw_label"),
        F.col("x").cast("array<double>").alias("x"),
    )


def encode_attached(attached: DataFrame) -> tuple[LabelEncoding, DataFrame]:
    """Encode the attached outcomes 0/1 (class of the lowest row id is 0);
    fail with the class counts unless exactly two classes remain."""
    stats = attached.groupBy("raw_label").agg(F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n_rows"))
    rows = stats.orderBy(F.col("first_row").asc_nulls_last()).limit(3).collect()
    if len(rows) != 2:
        shown = ", ".join(f"{r['raw_label']!r}: {r['n_rows']}" for r in stats.orderBy(F.col("first_row").asc_nulls_last()).collect())
        raise DataValidationError(f"attached outcomes must hold exactly two classes; found {{{shown}}}")
    enc = LabelEncoding(zero=rows[0]["raw_label"], one=rows[1]["raw_label"])
    out = attached.select(
        "row_id", "raw_label", enc.column(F.col("raw_label")).cast("double").alias("label"), "x"
    )
    return enc, out
