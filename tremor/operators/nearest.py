"""Pairing rows with the row of another table that is nearest in time.

A window over a whole series would send it to one task. Both tables are cut
into buckets of time instead, and only one bucket is sorted at a time. What a
bucket needs from outside are the last row before it and the first one after
it. Both come from a table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.readings import HOUR_MS

_CELL = ["__by", "__bucket"]


def nearest_in_time(
    left: DataFrame,
    right: DataFrame,
    t: str,
    tie: str,
    keep: Sequence[str],
    by: Sequence[str] = (),
    width: int = HOUR_MS,
) -> DataFrame:
    """Add ``nearest`` to every row of ``left``: the row of ``right`` whose ``t`` differs least from its own.

    ``nearest`` is a struct of ``right``'s columns ``t`` and ``keep``, or null
    if ``right`` has no row. Among equally near rows the earlier wins, then the
    one with the smaller ``tie``. ``t`` is an integral column and not null.
    Only rows with equal values in the columns ``by`` are paired, where null
    equals null. ``width`` is that of a bucket in units of ``t``: choose one
    that holds as many rows as a task can sort.

    Rows of ``right`` with equal times collapse to the first by ``tie`` before
    anything is sorted. ``left`` keeps all its rows and columns.
    """

    def bucketed(df: DataFrame, *columns: Column) -> DataFrame:
        # A struct is never null, even around a null, so keys join as they are.
        group = F.struct(F.lit(0), *(F.col(c) for c in by)).alias("__by")
        at = F.col(t).cast("long")
        return df.select(group, F.floor(at / width).alias("__bucket"), at.alias("__t"), *columns)

    rows = bucketed(left, F.struct(*left.columns).alias("__left"))
    row = F.struct(t, *(c for c in keep if c != t))
    instants = (
        bucketed(right, F.struct(F.col(tie).alias("tie"), row.alias("row")).alias("__right"))
        .groupBy(*_CELL, "__t")
        .agg(F.min("__right").alias("__right"))
        .select(*_CELL, "__t", F.col("__right.row").alias("__right"))
    )
    carried = _carried(rows.select(*_CELL).distinct(), instants)

    both = instants.withColumn("__side", F.lit(0)).unionByName(rows.withColumn("__side", F.lit(1)), allowMissingColumns=True)
    inside = Window.partitionBy(*_CELL)
    before = F.last("__right", True).over(inside.orderBy("__t", "__side"))
    after = F.last("__right", True).over(inside.orderBy(F.desc("__t"), "__side"))
    placed = both.withColumn("__before", before).withColumn("__after", after).where("__side = 1").join(carried, _CELL)
    before, after = F.coalesce("__before", "__earlier"), F.coalesce("__after", "__later")
    nearer_after = after.isNotNull() & (before.isNull() | (after[t] - F.col("__t") < F.col("__t") - before[t]))
    return placed.select("__left.*", F.when(nearer_after, after).otherwise(before).alias("nearest"))


def _carried(asked: DataFrame, instants: DataFrame) -> DataFrame:
    """For every bucket that is asked for, the last row of earlier buckets and the first of later ones."""
    ends = instants.groupBy(*_CELL).agg(F.min_by("__right", "__t").alias("opens"), F.max_by("__right", "__t").alias("closes"))
    series = Window.partitionBy("__by").rowsBetween(Window.unboundedPreceding, -1)
    return asked.join(ends, _CELL, "full").select(
        *_CELL,
        F.last("closes", True).over(series.orderBy("__bucket")).alias("__earlier"),
        F.last("opens", True).over(series.orderBy(F.desc("__bucket"))).alias("__later"),
    )
