"""Column expressions shared by the operators.

All of them are built-in Spark SQL functions, so they stay inside the JVM and
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_ident(name: str) -> str:
    """Back-quote a column name for use inside a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def wide_array_expr(names: Sequence[str], alias: str = "x") -> str:
    """One SQL expression packing many numeric columns into ``array<double>``.

    Very wide tables (thousands of columns) are packed with a single expression
    string and a single cast of the whole array: building one ``Column`` object
    per name costs a round trip to the JVM each, and casting every element
    separately makes the generated projection far larger.
    """
    if not names:
        return f"cast(array() as array<double>) AS {quote_ident(alias)}"
    body = ",".join(quote_ident(n) for n in names)
    return f"cast(array({body}) as array<double>) AS {quote_ident(alias)}"


def fold_hash(seed: int, repeat: int | Column, row_id: str | Column) -> Column:
    """Lower-case hex md5 of the UTF-8 text ``'<seed>:<repeat>:<row_id>'``.

    ``row_id`` is rendered in plain decimal.  The hash decides fold order, so
    fold assignment depends only on the seed, the repeat and the row's key:
    never on partitioning or row order.
    """
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    rep = repeat if isinstance(repeat, Column) else F.lit(int(repeat))
    return F.md5(
        F.concat(F.lit(f"{int(seed)}:"), rep.cast("string"), F.lit(":"), rid.cast("string"))
    )


def hash_prefix_int(h: Column, n_hex: int) -> Column:
    """The first ``n_hex`` hex digits of a hash, read as an unsigned integer."""
    return F.conv(F.substring(h, 1, n_hex), 16, 10).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def student_t_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t distribution with ``df`` degrees of
    freedom, a whole number from 1.

    For whole ``df`` the distribution function is a finite series in the cosine c of
    atan(t / sqrt(df)): every term is the one before times c squared and a ratio of
    neighbouring whole numbers.
    """
    angle = F.atan(F.abs(t) / F.sqrt(df))
    odd = df % 2
    start = F.when(odd == 1, F.when(df > 1, F.cos(angle)).otherwise(0.0)).otherwise(1.0)
    steps = F.when(df > 3, F.sequence(F.lit(1), F.floor((df - 2) / 2).cast("int"))).otherwise(F.array().cast("array<int>"))
    series = F.aggregate(
        steps,
        F.struct(start.alias("term"), start.alias("total")),
        lambda acc, i: F.struct(
            (acc.term * F.cos(angle) * F.cos(angle) * (2 * i - 1 + odd) / (2 * i + odd)).alias("term"),
            (acc.total + acc.term * F.cos(angle) * F.cos(angle) * (2 * i - 1 + odd) / (2 * i + odd)).alias("total"),
        ),
        lambda acc: acc.total * F.sin(angle),
    )
    return 1 - F.when(odd == 1, (angle + series) * 2 / F.pi()).otherwise(series)


def t5_text(mean: Column, std: Column) -> Column:
    """The report's timing text ``'<mean> (± <std>)'`` with six decimals each."""
    return F.when(
        mean.isNotNull() & std.isNotNull(),
        F.format_string("%.6f (± %.6f)", mean, std),
    )
