"""Running sums and ordinals within groups that may be very large.

A window partitioned by the group alone runs each group in one task; a group
holding a third of all rows would then hold a third of the job.  Here the
ordering key is first cut into buckets by a monotone bucket column.  Bucket
totals (one row per group and bucket, far fewer than the rows) get their
running offsets from a window over the group; rows get their position inside
their bucket from a window partitioned by group *and* bucket, which spreads a
hot group over many tasks.  Offset plus position is the same value the plain
window would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _on(left: DataFrame, right: DataFrame, cols: Sequence[str], null_keys: bool) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c]) if null_keys else left[c] == right[c]
        cond = term if cond is None else cond & term
    return cond


def running_sums_before(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
    suffix: str = "_before",
    partitioned: bool = False,
    null_keys: bool = True,
) -> DataFrame:
    """Add, per value column ``v``, ``v<suffix>``: the sum of ``v`` over rows of
    the same group that come strictly before the row in ``(bucket, *order)``
    order.

    ``bucket_col`` must not decrease along the order (rows of a lower bucket
    always come first).  Rows that tie on every ordering column are ordered
    arbitrarily, so callers order by a key that is unique within the group.

    The rows are hash-partitioned by ``(group, bucket)`` once; the bucket
    totals and the within-bucket window both run on that partitioning, so
    only the small offset table moves again.  ``partitioned`` says the
    caller's frame is already partitioned that way.  Without ``null_keys`` rows
    with a null in their keys are left out, and the last join keeps the
    partitioning too.
    """
    group_cols = list(group_cols)
    keys = group_cols + [bucket_col]
    if not partitioned:
        df = df.repartition(*keys)
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"__bt_{v}") for v in value_cols])
    w_bucket = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"__bt_{v}").over(w_bucket), F.lit(0)).alias(f"__bo_{v}") for v in value_cols],
    )
    w_row = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = df.select(
        "*",
        *[F.coalesce(F.sum(v).over(w_row), F.lit(0)).alias(f"__bi_{v}") for v in value_cols],
    )
    # offsets has one row per (group, bucket): never more rows than inner.
    # Adaptive execution turns this into a broadcast join when it is small.
    joined = inner.alias("r").join(
        offsets.alias("o"), _on(inner.alias("r"), offsets.alias("o"), keys, null_keys), "inner"
    )
    out_cols = [F.col(f"r.{c}") for c in df.columns]
    return joined.select(
        *out_cols,
        *[(F.col(f"o.__bo_{v}") + F.col(f"r.__bi_{v}")).alias(f"{v}{suffix}") for v in value_cols],
    )


def ordinal_within(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str | Column],
    name: str = "ordinal",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in
    ``(bucket, *order)`` order, equal to ``row_number()`` over a window
    partitioned by the group alone."""
    ones = df.withColumn("__one", F.lit(1).cast("bigint"))
    out = running_sums_before(ones, group_cols, bucket_col, order_cols, ["__one"])
    return out.withColumn(name, F.col("__one_before") + F.lit(1)).drop("__one", "__one_before")
