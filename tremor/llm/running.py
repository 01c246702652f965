"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame, group: str, cell: Column, order: list[str], value: str | Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its ``group``.

    Rows are ordered by ``cell`` and then ``order``. Only the rows of one
    cell are sorted together; what earlier cells add up to comes from a
    table with one row per cell, so choose cells that stay small. ``df`` is
    read twice and must give the same rows each time.
    """
    value = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("__cell", cell).withColumn("__value", value)
    before = Window.partitionBy(group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        rows.groupBy(group, "__cell")
        .agg(F.sum("__value").alias("__sum"))
        .select(F.col(group).alias("__group"), F.col("__cell").alias("__at"), F.sum("__sum").over(before).alias("__before"))
    )
    within = Window.partitionBy(group, "__cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (
        rows.withColumn("__within", F.sum("__value").over(within))
        .join(cells, F.col(group).eqNullSafe(F.col("__group")) & F.col("__cell").eqNullSafe(F.col("__at")))
        .withColumn(name, F.coalesce("__before", zero) + F.coalesce("__within", zero))
        .drop("__cell", "__value", "__within", "__group", "__at", "__before")
    )
