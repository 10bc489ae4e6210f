"""Session-level helpers: scratch storage that survives executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Rows per Parquet row group of tables with arrays, and rows decoded at once while one is
# written.  Spark decodes up to 4,096 rows: of 12,000 features each, those are 400 MB per task.
ARRAY_ROW_GROUP = 256
BATCH_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and streaming progress.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder of its own, which is
    then registered as the context's checkpoint folder so later calls share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return str(root)
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster needs a shared folder for "
                "checkpoints and written tables"
            )
        root = tempfile.mkdtemp(prefix="foldwise-")
    sc.setCheckpointDir(root)
    return str(sc.getCheckpointDir() or root)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A few rows of the driver as a table.

    They go by Arrow.  ``createDataFrame(rows)`` would start a Python worker for each core
    of every executor to unpack them, and those keep their memory.
    """
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    columns = zip(*rows, strict=True)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=fields.names), fields)


def collect_garbage(spark: SparkSession) -> None:
    """Free what finished steps left on the driver and the executors.

    Spark drops broadcasts, shuffle files and generated code only when the driver's JVM
    collects its old objects.  A long row of small jobs rarely makes it do so; its heap grows instead.
    """
    spark.sparkContext._jvm.java.lang.System.gc()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within decode few rows of a Parquet file at once, however long its row groups are."""
    before = spark.conf.get(BATCH_KEY)
    spark.conf.set(BATCH_KEY, str(min(int(before), ARRAY_ROW_GROUP)))
    try:
        yield
    finally:
        spark.conf.set(BATCH_KEY, before)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the frame that reads it back."""
    writer = df.write.mode("overwrite")
    if any(isinstance(field.dataType, T.ArrayType) for field in df.schema):
        with small_batches(df.sparkSession):
            writer.option("parquet.block.row.count.limit", ARRAY_ROW_GROUP).parquet(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch(spark: SparkSession, df, purpose: str):
    """Write ``df`` as Parquet to a new folder under the checkpoint root and
    read it back.

    One job, columnar storage, and a plan that starts from the written files:
    the lineage is cut, and losing executors later costs no recomputation.
    (An eager ``checkpoint()`` would compute its input twice: once for the
    action, once more to write the checkpoint.)
    """
    return _write(df, scratch_dir(spark, purpose))


class Scratch:
    """The written tables of one job, in a folder of their own under the checkpoint root.

    A written table cuts the lineage, so a lost executor costs no recomputation.
    ``drop`` removes tables that no later step reads; only tables that this
    object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self._count = 0
        self._paths: dict[int, str] = {}

    def path(self, name: str) -> str:
        """A new path in the job's folder."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the frame that reads it back."""
        path = self.path(name)
        out = _write(df, path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables that ``table`` returned."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
