"""Preparing a wide labelled table for cross-validation.

A *wide table* has one row per specimen: a unique row key, a raw two-valued
label, and every other column a numeric feature.  The operators here name the
label, encode it as 0/1, profile and validate the table, draw seeded feature
subsets and pack the chosen features into one ``array<double>`` column, the
frame the models train on.  Features stay on the row they belong to, so no
step ever needs to re-align labels and features by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.exprs import quote_ident, wide_array_expr
from foldwise.session import small_table

DEFAULT_COUNTS = (10, 50, 100, 500, 1000, 5000, 10000)


class DataValidationError(ValueError):
    """The input cannot be used for fitting; the message says why."""


@dataclass(frozen=True)
class WideTable:
    """A wide labelled table: row key, raw label and feature columns in table order."""

    df: DataFrame
    id_col: str
    label_col: str
    features: tuple[str, ...]

    @classmethod
    def from_frame(cls, df: DataFrame, id_col: str, label_col: str) -> "WideTable":
        names = [c for c in df.columns if c not in (id_col, label_col)]
        return cls(df, id_col, label_col, tuple(names))


@dataclass(frozen=True)
class PackedTable:
    """Labelled rows ``(row_id, label, x ARRAY)`` and the names of the features in ``x``."""

    df: DataFrame
    features: tuple[str, ...]


@dataclass(frozen=True)
class LabelEncoding:
    """Which raw class is 0.0 and which is 1.0."""

    zero: str
    one: str

    def column(self, raw: Column) -> Column:
        """0.0 / 1.0 for the two classes, null for anything else."""
        return F.when(raw == F.lit(self.one), F.lit(1.0)).when(raw == F.lit(self.zero), F.lit(0.0))


# ---------------------------------------------------------------- label split


def label_feature_split(
    spark: SparkSession, table: WideTable, new_label: str = "class"
) -> tuple[DataFrame, DataFrame]:
    """Rename the label column and list the features in table order.

    Returns ``(renamed, features)``: the table with its label column renamed to
    ``new_label``, and one row per feature ``(position INT, feature STRING)``.
    """
    renamed = table.df.withColumnRenamed(table.label_col, new_label)
    return renamed, feature_names_frame(spark, table.features)


def feature_names_frame(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """``(position INT, feature STRING)``, one row per feature name.

    Names are schema metadata, known on the driver; the frame is as long as
    the schema is wide, whatever the row count.
    """
    rows = [(i, name) for i, name in enumerate(features)]
    schema = T.StructType(
        [T.StructField("position", T.IntegerType(), False), T.StructField("feature", T.StringType(), False)]
    )
    return small_table(spark, rows, schema)


# ---------------------------------------------------------------- classes


def class_counts(df: DataFrame, label_col: str) -> DataFrame:
    """Rows per distinct raw class (null is its own value) and the number of
    non-null classes, repeated on every row."""
    per_class = df.groupBy(F.col(label_col).alias("raw_label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per class: the window runs over the class list, not the data.
    n_classes = F.count("raw_label").over(Window.partitionBy())
    return per_class.select(
        F.col("raw_label").cast("string").alias("raw_label"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        n_classes.cast("bigint").alias("n_classes"),
    )


def _class_stats(df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    return df.groupBy(F.col(label_col).alias("raw_label")).agg(
        F.min(id_col).alias("first_row"), F.count(F.lit(1)).alias("n_rows")
    )


def _describe_counts(rows) -> str:
    parts = [f"{r['raw_label']!r}: {r['n_rows']}" for r in rows]
    return ", ".join(parts)


def fit_label_encoding(
    df: DataFrame, id_col: str, label_col: str, positive: str | None = None
) -> tuple[LabelEncoding, DataFrame]:
    """Check that the label has exactly two non-null classes and encode them.

    The class of the row with the lowest key becomes 0.0 and the other 1.0,
    unless ``positive`` names the class that gets 1.0.  Returns the encoding
    and the label map ``(raw_label, label, first_row, n_rows)``.  Only
    per-class counts reach the driver: of three classes at most, or of all of
    them for the error that names every count.
    """
    stats = _class_stats(df, id_col, label_col)
    rows = stats.orderBy(F.col("first_row").asc_nulls_last()).limit(3).collect()
    non_null = [r for r in rows if r["raw_label"] is not None]
    if len(rows) != 2 or len(non_null) != 2:
        shown = _describe_counts(stats.orderBy(F.col("first_row").asc_nulls_last()).collect())
        raise DataValidationError(
            f"label column {label_col!r} must hold exactly two non-null classes; "
            f"found counts {{{shown}}}"
        )
    if positive is None:
        zero, one = non_null[0]["raw_label"], non_null[1]["raw_label"]
    else:
        names = [r["raw_label"] for r in non_null]
        if positive not in names:
            raise DataValidationError(f"positive class {positive!r} is not one of {names!r}")
        one = positive
        zero = names[0] if names[1] == positive else names[1]
    enc = LabelEncoding(zero=str(zero), one=str(one))
    label_map = stats.select(
        F.col("raw_label").cast("string").alias("raw_label"),
        enc.column(F.col("raw_label")).cast("double").alias("label"),
        F.col("first_row").cast("bigint").alias("first_row"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
    return enc, label_map


def class_filter(labelled: DataFrame, c: float = 1.0) -> DataFrame:
    """Rows of one encoded class; a plain predicate, pushed down where possible."""
    return labelled.where(F.col("label") == F.lit(float(c)))


# ---------------------------------------------------------------- profile & checks


# SQL counting the null or NaN cells of a row's packed features.
_MISSING_CELLS = "size(filter(__x, v -> v IS NULL OR isnan(v)))"


def dataset_profile(spark: SparkSession, table: WideTable) -> DataFrame:
    """Shape, missing cells and class count of a wide table, in one pass.

    Missing cells are null or NaN features plus null labels.
    """
    packed = packed_table(spark, table).selectExpr("raw_label AS __label", "x AS __x")
    per_row = packed.selectExpr(
        "__label",
        f"{_MISSING_CELLS} + IF(__label IS NULL, 1, 0) AS __miss",
    )
    n_columns = len(table.df.columns)
    return per_row.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.lit(len(table.features)).cast("int").alias("n_features"),
        F.count_distinct("__label").cast("bigint").alias("n_classes"),
        F.coalesce(F.sum("__miss"), F.lit(0)).cast("bigint").alias("n_missing_cells"),
        F.count_if(F.col("__miss") > 0).cast("bigint").alias("rows_with_missing"),
        (F.coalesce(F.sum("__miss"), F.lit(0)) > 0).alias("any_missing"),
    )


def feature_value_check(spark: SparkSession, table: WideTable) -> DataFrame:
    """Per feature: missing (null or NaN), negative and zero cells, range, and
    whether multinomial naive Bayes can use it.

    The features are packed and exploded by position; the per-position
    aggregate is combined map-side, so each task ships one partial row per
    feature, whatever the row count.
    """
    packed = packed_table(spark, table)
    cells = packed.select(F.posexplode("x").alias("pos", "v"))
    missing = F.col("v").isNull() | F.isnan("v")
    present = F.when(~missing, F.col("v"))
    stats = cells.groupBy("pos").agg(
        F.count_if(missing).cast("bigint").alias("n_missing"),
        F.count_if(F.col("v") < 0).cast("bigint").alias("n_negative"),
        F.count_if(F.col("v") == 0).cast("bigint").alias("n_zero"),
        F.min(present).cast("double").alias("min_value"),
        F.max(present).cast("double").alias("max_value"),
    )
    names = feature_names_frame(spark, table.features)
    # The name list has one row per feature: bounded by the schema, not the data.
    out = F.broadcast(names).join(stats, names["position"] == stats["pos"], "left")
    return out.select(
        "feature",
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"),
        F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
        "min_value",
        "max_value",
        ((F.coalesce("n_missing", F.lit(0)) == 0) & (F.coalesce("n_negative", F.lit(0)) == 0)).alias("nb_ready"),
    )


def head_rows(table: WideTable, n: int = 25) -> DataFrame:
    """The ``n`` rows with the lowest key, features packed in table order.

    ``orderBy`` + ``limit`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps only its ``n`` best rows.
    """
    top = table.df.orderBy(F.col(table.id_col).asc_nulls_last()).limit(n)
    return top.selectExpr(
        quote_ident(table.id_col),
        quote_ident(table.label_col),
        wide_array_expr(table.features, "x"),
    )


# ---------------------------------------------------------------- assembly


def assemble_features(
    table: WideTable, encoding: LabelEncoding, features: Sequence[str] | None = None
) -> DataFrame:
    """``(row_id BIGINT, label DOUBLE, x ARRAY<DOUBLE>)`` with the features in
    the given order (table order by default), each widened exactly to double.

    A plain projection of the scan: only the listed feature columns are read.
    """
    feats = list(table.features if features is None else features)
    return table.df.select(
        F.col(table.id_col).cast("bigint").alias("row_id"),
        encoding.column(F.col(table.label_col)).cast("double").alias("label"),
        F.expr(wide_array_expr(feats, "x")),
    )


def pack(table: WideTable, encoding: LabelEncoding | None = None, features: Sequence[str] | None = None) -> DataFrame:
    """``(row_id, raw_label[, label], x ARRAY<DOUBLE>)``: the wide row packed.

    Materialise the result (:func:`materialize`) before aggregating over it:
    a projection of thousands of columns fused into a downstream operator's
    generated code is far more expensive to compile than the scan itself.
    """
    feats = list(table.features if features is None else features)
    cols = [
        F.col(table.id_col).cast("bigint").alias("row_id"),
        F.col(table.label_col).cast("string").alias("raw_label"),
    ]
    if encoding is not None:
        cols.append(encoding.column(F.col(table.label_col)).cast("double").alias("label"))
    return table.df.select(*cols, F.expr(wide_array_expr(feats, "x")))


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Compute ``df`` once and keep it for the steps that follow.

    ``reliable`` writes it to the checkpoint folder (lineage cut, survives
    the loss of executors without rereading the source); otherwise it is
    persisted in memory, spilling to disk.
    """
    from pyspark import StorageLevel

    if reliable:
        from foldwise.session import write_scratch

        return write_scratch(df.sparkSession, df, "materialized")
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


# Packed tables written in this application, by source signature.
_PACKED: dict[tuple, str] = {}


def _source_signature(df: DataFrame) -> tuple | None:
    """Paths, sizes and modification times of a local file source, or None
    when the source is not a set of local files (then nothing is reused)."""
    import os

    sig = []
    for f in sorted(df.inputFiles()):
        path = f[len("file:"):] if f.startswith("file:") else f
        if "://" in path or not os.path.exists(path):
            return None
        st = os.stat(path)
        sig.append((path, st.st_size, st.st_mtime_ns))
    return tuple(sig) or None


def packed_table(spark: SparkSession, table: WideTable, encoding: LabelEncoding | None = None) -> DataFrame:
    """:func:`pack` every feature, written once as Parquet under the
    checkpoint folder and read back, so later plans start from a scan of a
    few columns instead of the projection of thousands;
    with an ``encoding``, the 0/1 ``label`` is derived from the stored raw label.

    Within one application, a second request for the same unchanged local
    source and features reads the table already written instead of scanning
    the wide source again.
    """
    import os

    sig = _source_signature(table.df)
    key = None
    base = None
    if sig is not None:
        key = (spark.sparkContext.applicationId, sig, table.id_col, table.label_col, hash(table.features))
        path = _PACKED.get(key)
        if path and os.path.isdir(path):
            base = spark.read.parquet(path)
    if base is None:
        from foldwise.session import write_scratch

        base = write_scratch(spark, pack(table), "packed")
        if key is not None:
            _PACKED[key] = os.path.dirname(base.inputFiles()[0]).removeprefix("file://")
    if encoding is None:
        return base
    return base.select("row_id", "raw_label", encoding.column(F.col("raw_label")).cast("double").alias("label"), "x")


def validate_packed(
    packed: DataFrame, require_non_negative: bool = False, estimator_name: str = "NaiveBayes"
) -> None:
    """Fail before any fitting on null labels, null or repeated row ids, null
    or NaN features, and (for naive Bayes) negative features.

    One aggregate over the packed rows plus one narrow aggregate of the ids;
    only counts reach the driver.
    """
    label = "label" if "label" in packed.columns else "raw_label"
    flags = packed.select(
        F.col("row_id"),
        F.col(label).alias("__label"),
        F.exists("x", lambda v: v.isNull() | F.isnan(v)).alias("__missing"),
        F.exists("x", lambda v: v < 0).alias("__negative"),
    )
    r = flags.agg(
        F.count_if(F.col("row_id").isNull()).alias("null_ids"),
        F.count_if(F.col("__label").isNull()).alias("null_labels"),
        F.count_if("__missing").alias("rows_missing"),
        F.count_if("__negative").alias("rows_negative"),
    ).first()
    problems = []
    if r["null_ids"]:
        problems.append(f"{r['null_ids']} rows with a null row id")
    if r["null_labels"]:
        problems.append(f"{r['null_labels']} rows with a null or unknown label")
    if r["rows_missing"]:
        problems.append(f"{r['rows_missing']} rows with a null or NaN feature")
    dup = (
        packed.select("row_id").where(F.col("row_id").isNotNull())
        .groupBy("row_id").count().where("count > 1").count()
    )
    if dup:
        problems.append(f"{dup} repeated row ids")
    if problems:
        who = f"{estimator_name} cannot fit" if require_non_negative else "cannot fit"
        raise DataValidationError(f"{who}: " + "; ".join(problems))
    if require_non_negative and r["rows_negative"]:
        raise DataValidationError(
            f"{estimator_name} needs non-negative features; {r['rows_negative']} rows hold a negative value"
        )


def project_subset(packed: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Replace ``x`` by its elements at ``indices`` (0-based), in that order.

    One compact higher-order expression whatever the subset size; the index
    list is a literal folded into the plan.
    """
    idx = "array(" + ",".join(str(int(i)) for i in indices) + ")"
    return packed.withColumn("x", F.expr(f"transform({idx}, i -> x[i])"))


# ---------------------------------------------------------------- subsets


def feature_subsets(
    spark: SparkSession,
    features: Sequence[str],
    counts: Sequence[int] = DEFAULT_COUNTS,
    seed: int = 42,
) -> DataFrame:
    """Seeded subsets of ``n`` features without replacement, for every count.

    For count ``n`` the names are ordered by the lower-case hex md5 of
    ``'<seed>:<n>:<name>'``, ties by name, and the first ``n`` are taken, so
    subsets of different sizes are independent draws.  Returns
    ``(n_features INT, position INT, feature_index INT, feature STRING)``.
    """
    too_big = [n for n in counts if n > len(features)]
    if too_big:
        raise DataValidationError(
            f"feature counts {too_big} exceed the {len(features)} available features"
        )
    bad = [n for n in counts if n < 1]
    if bad:
        raise DataValidationError(f"feature counts must be positive, got {bad}")
    names = feature_names_frame(spark, features)
    expanded = names.select(
        F.col("position").alias("feature_index"),
        "feature",
        F.explode(F.array(*[F.lit(int(n)) for n in counts])).alias("n_features"),
    )
    h = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("n_features").cast("string"), F.lit(":"), F.col("feature")))
    # One partition per count, each as long as the feature list.
    w = Window.partitionBy("n_features").orderBy(h, F.col("feature"))
    ranked = expanded.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    return ranked.where(F.col("position") < F.col("n_features")).select(
        F.col("n_features").cast("int").alias("n_features"),
        "position",
        F.col("feature_index").cast("int").alias("feature_index"),
        "feature",
    )


def feature_manifest(subsets: DataFrame) -> DataFrame:
    """The report's feature text ``'(n) a, b, c'`` per count, names in drawn order."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "feature")))
    return subsets.groupBy("n_features").agg(
        F.format_string(
            "(%d) %s",
            F.col("n_features"),
            F.array_join(F.transform(ordered, lambda s: s["feature"]), ", "),
        ).alias("features")
    )


def subset_indices(subsets: DataFrame) -> dict[int, tuple[list[int], list[str]]]:
    """Drawn table positions and names per count, in drawn order (schema
    metadata: at most one entry per feature and count)."""
    out: dict[int, tuple[list[int], list[str]]] = {}
    for r in subsets.orderBy("n_features", "position").collect():
        idx, names = out.setdefault(int(r["n_features"]), ([], []))
        idx.append(int(r["feature_index"]))
        names.append(r["feature"])
    return out


def subset_names(subsets: DataFrame) -> dict[int, list[str]]:
    """Drawn names per count, in drawn order.

    The names are schema metadata (at most one per feature and count), so they
    may be held on the driver to build projections.
    """
    out: dict[int, list[str]] = {}
    for r in subsets.orderBy("n_features", "position").collect():
        out.setdefault(int(r["n_features"]), []).append(r["feature"])
    return out
