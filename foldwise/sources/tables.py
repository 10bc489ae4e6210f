"""Reading the wide labelled table and the logged experiment tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schemas of the logged experiment tables, as they are exported.
HOLDOUT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("estimator", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("repeat", T.IntegerType()),
        T.StructField("param_index", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("raw_score", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

FIT_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("estimator", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("repeat", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet keeps pushdown and pruning."""
    return spark.read.parquet(table_path(data_dir, name))


def read_wide_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    max_columns: int = 100_000,
) -> DataFrame:
    """Scan a wide CSV with a header row.

    With a ``schema`` (a ``StructType`` or DDL string) nothing is inferred and
    the file is read in one pass; without one, column types are inferred,
    which reads the file twice.  ``maxColumns`` is raised above Spark's default
    so tables of tens of thousands of features load.
    """
    reader = spark.read.option("header", True).option("maxColumns", max_columns)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
