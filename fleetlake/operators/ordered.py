"""Ordered scans per key that never put a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(time)`` sorts every row of a key
in one task, so one busy device or journey becomes one huge task. These
scans split each key into time buckets instead:

1. inside each ``(key, bucket)`` a window computes the local result;
2. a per-``(key, bucket)`` aggregate summarises each bucket (its last row,
   its total), a reduction that is combined map-side;
3. a window over those few summaries per key gives each bucket its
   carry-in from earlier buckets;
4. an equi-join on ``(key, bucket)`` adds the carry-in to the local result.

The bucket must follow the order: it is the time bucket of the first order
column, so every row of an earlier bucket sorts before every row of a later
one. The per-key window in step 3 sees one row per non-empty bucket, not one
per reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.functions.timeparts import time_bucket

#: Default bucket width for ordered scans over event time.
DEFAULT_BUCKET_SECONDS = 3600

def bucket_column(bucket_seconds: int) -> str:
    """Name of the helper column holding ``bucket_seconds``-wide time buckets."""
    return f"_bucket_{bucket_seconds}"


def with_time_bucket(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    """Add the bucket column used by the scans, unless it is already there."""
    name = bucket_column(bucket_seconds)
    if name in df.columns:
        return df
    return df.withColumn(name, time_bucket(F.col(time_col), bucket_seconds))


def ordered_scan(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    time_col: str,
    previous: dict[str, Column] | None = None,
    running_sums: dict[str, Column] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_bucket: bool = False,
    carry_with: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add per-key ``previous`` values and inclusive running sums in ``order``.

    ``previous`` maps an output name to an expression; the output holds the
    expression's value on the row just before (null on a key's first row).
    ``running_sums`` maps an output name to a numeric expression; the output
    is its sum over the key's rows up to and including this one. Rows must
    have non-null ``by`` and ``time_col`` values. ``order`` lists value
    expressions sorted ascending (nulls first), starting with ``time_col``;
    express a descending or nulls-last key as a value, such as ``-x`` or
    ``x.isNull()`` before ``x``. Exact ties in ``order`` take an arbitrary
    order.
    """
    previous = previous or {}
    running_sums = running_sums or {}
    rows = with_time_bucket(df, time_col, bucket_seconds)
    for name, expr in previous.items():
        rows = rows.withColumn(f"_v_{name}", F.struct(expr.alias("v")))
    for name, expr in running_sums.items():
        rows = rows.withColumn(f"_s_{name}", expr)

    parts = [*by, bucket_column(bucket_seconds)]
    local = Window.partitionBy(*parts).orderBy(*order)
    local_running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in previous:
        rows = rows.withColumn(f"_lp_{name}", F.lag(f"_v_{name}").over(local))
    for name in running_sums:
        rows = rows.withColumn(f"_ls_{name}", F.sum(f"_s_{name}").over(local_running))

    order_key = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    summaries = rows.groupBy(*parts).agg(
        *[F.max_by(f"_v_{n}", order_key).alias(f"_last_{n}") for n in previous],
        *[F.sum(f"_s_{n}").alias(f"_tot_{n}") for n in running_sums],
    )
    across = Window.partitionBy(*by).orderBy(bucket_column(bucket_seconds))
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(
        *parts,
        *[F.lag(f"_last_{n}").over(across).alias(f"_cp_{n}") for n in previous],
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_cs_{n}") for n in running_sums],
    )
    if carry_with is not None:
        carry = carry_with(carry)
    out = rows.join(carry, parts, "inner")
    for name in previous:
        out = out.withColumn(name, F.coalesce(F.col(f"_lp_{name}"), F.col(f"_cp_{name}"))["v"])
    for name in running_sums:
        out = out.withColumn(name, F.col(f"_ls_{name}") + F.col(f"_cs_{name}"))
    helpers = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    if keep_bucket:
        helpers = [c for c in helpers if c != bucket_column(bucket_seconds)]
    return out.drop(*helpers)
