"""Scratch tables of long arrays are written from few decoded rows at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from foldwise.session import ARRAY_ROW_GROUP, BATCH_KEY, write_scratch


def test_rows_with_arrays_are_decoded_in_small_batches(spark, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    before = spark.conf.get(BATCH_KEY)

    def parquet(self, *args, **options):
        seen.append(int(spark.conf.get(BATCH_KEY)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    rows = spark.range(3).selectExpr("id", "array(id, id + 1) AS x")
    assert write_scratch(spark, rows, "small").count() == 3
    assert seen == [ARRAY_ROW_GROUP] and spark.conf.get(BATCH_KEY) == before

    with pytest.raises(Exception, match="made to fail"):
        write_scratch(spark, rows.selectExpr("array(raise_error('made to fail')) AS x"), "failing")
    assert spark.conf.get(BATCH_KEY) == before
