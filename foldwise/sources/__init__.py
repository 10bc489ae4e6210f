"""Sources and sinks: Parquet tables, wide CSV input, the CSV comparison report."""

from foldwise.sources.tables import (
    FIT_TIMES_SCHEMA,
    HOLDOUT_SCORES_SCHEMA,
    read_table,
    read_wide_csv,
    table_path,
)

__all__ = [
    "FIT_TIMES_SCHEMA",
    "HOLDOUT_SCORES_SCHEMA",
    "read_table",
    "read_wide_csv",
    "table_path",
]
