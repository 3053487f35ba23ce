"""Numbering runs: rows of a key that follow one another closely enough.

One pass per key and time bucket, as in :mod:`fleetlake.operators.ordered`: rows are
shuffled once, and each bucket's first row, last row and number of breaks tell the next
buckets where their numbers start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.timeparts import MICROS_PER_SECOND
from fleetlake.operators.ordered import DEFAULT_BUCKET_SECONDS, bucket_column, with_time_bucket


def within_gap(time_col: str, gap_seconds: float) -> Callable[[Column, Column], Column]:
    """A rule for :func:`number_runs`: a row continues the run if it comes at most ``gap_seconds`` after the last."""
    gap = F.lit(int(gap_seconds * MICROS_PER_SECOND))
    return lambda last, row: F.unix_micros(row[time_col]) - F.unix_micros(last[time_col]) <= gap


def number_runs(
    rows: DataFrame,
    by: list[str],
    time_col: str,
    continues: Callable[[Column, Column], Column],
    columns: list[str] | None = None,
    previous: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    run: str = "run",
) -> DataFrame:
    """Add ``run``, the number from 1 of the run each row of a key belongs to, in the order of ``time_col``.

    ``continues(last, row)`` compares two neighbouring rows by their fields ``time_col`` and
    ``columns`` (not null: whether the run goes on). Rows of the same time are ordered by ``columns``. With
    ``previous``, the row before is added under that name (null on a key's first row).
    ``by`` and ``time_col`` must not be null.
    """
    bucket = bucket_column(bucket_seconds)
    parts = [*by, bucket]
    row = F.struct(time_col, *(columns or []))
    local = Window.partitionBy(*parts).orderBy("_row")
    breaks = F.when(F.col("_last").isNotNull() & ~continues(F.col("_last"), F.col("_row")), 1).otherwise(0)
    placed = with_time_bucket(rows, time_col, bucket_seconds).withColumn("_row", row).withColumn("_last", F.lag("_row").over(local))
    placed = placed.withColumn("_breaks", F.sum(breaks.cast("long")).over(local.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = placed.groupBy(*parts).agg(F.min("_row").alias("_first"), F.max("_row").alias("_end"), F.max("_breaks").alias("_inside"))
    across = Window.partitionBy(*by).orderBy(bucket)
    buckets = buckets.withColumn("_before", F.lag("_end").over(across))
    opens = F.when(F.col("_before").isNotNull() & continues(F.col("_before"), F.col("_first")), 0).otherwise(1)
    start = F.sum(F.col("_opens") + F.col("_inside")).over(across.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_inside")
    buckets = buckets.withColumn("_opens", opens.cast("long")).withColumn("_start", start).select(*parts, "_before", "_start")
    numbered = placed.join(buckets, parts).withColumn(run, F.col("_start") + F.col("_breaks"))
    if previous:
        numbered = numbered.withColumn(previous, F.coalesce("_last", "_before"))
    return numbered.select(*rows.columns, run, *([previous] if previous else []))
