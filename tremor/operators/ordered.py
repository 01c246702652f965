"""Positional operators that stay parallel when one key holds most rows.

A window partitioned by the key alone sends a whole key to one task, so a
participant holding a third of all readings would be ranked by a single
core. These operators cut each key's series into buckets of the order
column, rank or scan rows within each (key, bucket) group, and carry the
state from earlier buckets in through a small per-bucket table. Each
group is bounded by the bucket width, whatever the key's size, and the
per-bucket table has at most one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.readings import finite_or_null
from tremor.sources.workspace import materialize

# Width of an order-column bucket. The order column is unique within a
# key, so no (key, bucket) group holds more rows than this.
DEFAULT_WIDTH = 1 << 20

_B = "__bucket"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def bucket_of(order: str, width: int) -> Column:
    """Monotone bucket number of an integral order column: ``order div width`` in integer arithmetic."""
    return F.expr(f"CAST(`{order}` AS BIGINT) div {int(width)}")


def with_position(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    name: str = "pos",
    width: int = DEFAULT_WIDTH,
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based, gap-free rank of each row by ``order`` within ``key``.

    ``order`` must be an integral column that is unique and not null within
    a key (a file position such as ``seq``). The result equals
    ``row_number() OVER (PARTITION BY key ORDER BY order) - 1`` and is a
    BIGINT, so no key is too large to number.

    Only rows ranked ``start`` (kept) to ``stop`` (excluded, or the end when
    None) are returned. Buckets without any of them are dropped before their
    rows are sorted.
    """
    keys = _keys(key)
    b = df.withColumn(_B, bucket_of(order, width))
    counts = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    if start > 0:
        offsets = offsets.where(F.col("__off") + F.col("__n") > start)
    if stop is not None:
        offsets = offsets.where(F.col("__off") < stop)
    in_bucket = F.row_number().over(Window.partitionBy(*keys, _B).orderBy(order))
    ranked = b.join(offsets.drop("__n"), [*keys, _B]).withColumn("__rank", in_bucket)
    if stop is not None:
        # Stated on the rank itself, this lets Spark drop most rows before it shuffles them.
        ranked = ranked.where(F.col("__rank") <= stop)
    placed = ranked.select(*df.columns, (F.col("__off") + F.col("__rank") - 1).cast("bigint").alias(name))
    if start > 0:
        placed = placed.where(F.col(name) >= start)
    return placed if stop is None else placed.where(F.col(name) < stop)


def with_prior_max(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    name: str = "prior_max",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` among earlier rows of the same key.

    Earlier means a smaller ``order`` (unique within a key); null when no
    earlier row has a value. Equals a running ``max`` over the frame
    ``UNBOUNDED PRECEDING .. 1 PRECEDING``, computed bucket by bucket.
    """
    keys = _keys(key)
    b = df.withColumn(_B, bucket_of(order, width))
    within = b.withColumn(
        "__lmax",
        F.max(value).over(
            Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    per_bucket = b.groupBy(*keys, _B).agg(F.max(value).alias("__bmax"))
    carried = per_bucket.select(
        *keys,
        _B,
        F.max("__bmax")
        .over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__cmax"),
    )
    return (
        within.join(carried, [*keys, _B])
        .select(*df.columns, F.greatest("__lmax", "__cmax").alias(name))
    )


def value_bucket(v: str | Column, bits: int = 20) -> Column:
    """Monotone bucket of a non-negative double: its binary exponent and top mantissa bits.

    Equal values share a bucket and a larger value never gets a smaller
    bucket, so per-bucket counts can be accumulated in value order. Zero
    gets the lowest bucket.
    """
    c = F.col(v) if isinstance(v, str) else v
    e0 = F.floor(F.log2(c))
    m0 = c / F.pow(F.lit(2.0), e0)
    e = e0 + F.when(m0 >= 2, 1).otherwise(0) - F.when(m0 < 1, 1).otherwise(0)
    m = c / F.pow(F.lit(2.0), e)
    scale = 1 << bits
    bucket = e.cast("bigint") * F.lit(scale) + F.floor((m - 1) * F.lit(scale)).cast("bigint")
    return F.when(c == 0, F.lit(-(1 << 62))).otherwise(bucket)


def value_histogram(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """(key, value, multiplicity): equal values collapse map-side, before the shuffle."""
    return df.groupBy(*_keys(key), value).agg(F.count(F.lit(1)).alias("__m"))


def nth_smallest(
    hist: DataFrame,
    key: str | Sequence[str],
    value: str,
    targets: DataFrame,
    rank: str = "rank",
    name: str = "value",
) -> DataFrame:
    """For each key in ``targets``, the ``value`` at 1-based ascending rank ``rank``.

    ``hist`` is a ``value_histogram`` of finite, non-negative values; equal
    values take consecutive ranks. ``targets`` holds (key, rank). Keys whose
    rank is null or outside 1..n give no row. Multiplicities are summed per
    value bucket and accumulated in bucket order (a table of at most one row
    per key and bucket), so only the one bucket holding the wanted rank is
    ever sorted, never a whole key.
    """
    keys = _keys(key)
    hist = hist.withColumn(_B, value_bucket(value))
    per_bucket = hist.groupBy(*keys, _B).agg(F.sum("__m").alias("__bm"))
    cum = per_bucket.withColumn(
        "__before",
        F.coalesce(
            F.sum("__bm").over(
                Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    chosen = cum.join(targets.select(*keys, F.col(rank).alias("__r")), keys).where(
        (F.col("__before") < F.col("__r")) & (F.col("__r") <= F.col("__before") + F.col("__bm"))
    )
    inside = hist.join(chosen.select(*keys, _B, "__before", "__r"), [*keys, _B]).withColumn(
        "__upto",
        F.col("__before")
        + F.sum("__m").over(
            Window.partitionBy(*keys, _B)
            .orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return inside.where(
        (F.col("__upto") - F.col("__m") < F.col("__r")) & (F.col("__r") <= F.col("__upto"))
    ).select(*keys, F.col(value).alias(name))


def gap_sessions(
    df: DataFrame,
    key: str | Sequence[str],
    t: str,
    gap: int,
    width: int = DEFAULT_WIDTH,
    value: str | None = None,
) -> DataFrame:
    """Split each key's rows, ordered by the integral column ``t``, wherever ``t`` jumps by more than ``gap``.

    Returns one row per session: key, session_no (from 0 in time order),
    start and end (first and last ``t``) and n rows. Rows with equal ``t``
    collapse to one row first. Each (key, ``t`` bucket) is then reduced to the
    sessions within it, and only those are put in order over a whole key,
    where sessions that go on in the next bucket become one. With ``value``,
    each session also gets n_value, the count of its finite values, and their
    mean_value and max_value.
    """
    keys = _keys(key)
    values = {"__c": F.sum}
    aggs = [F.count(F.lit(1)).alias("__c")]
    if value:
        fin = finite_or_null(value)
        aggs += [F.count(fin).alias("__vn"), F.sum(fin).alias("__vs"), F.max(fin).alias("__vx")]
        values |= {"__vn": F.sum, "__vs": F.sum, "__vx": F.max}
    merged = [f(c).alias(c) for c, f in values.items()]

    def numbered(rows: DataFrame, within: list[str], first: str, last: str) -> DataFrame:
        w = Window.partitionBy(*within).orderBy(first)
        begins = F.coalesce(F.col(first) - F.lag(last).over(w) > gap, F.lit(True))
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("__begins", begins.cast("bigint")).withColumn("session_no", F.sum("__begins").over(upto) - 1)

    times = df.groupBy(*keys, t).agg(*aggs).withColumn(_B, bucket_of(t, width))
    parts = (
        numbered(times, [*keys, _B], t, t)
        .groupBy(*keys, _B, "session_no")
        .agg(F.min(t).alias("__from"), F.max(t).alias("__to"), *merged)
        .drop("session_no")
    )
    sessions = (
        numbered(parts, keys, "__from", "__to")
        .groupBy(*keys, "session_no")
        .agg(F.min("__from").alias("start"), F.max("__to").alias("end"), *merged)
    )
    out = [*keys, "session_no", "start", "end", F.col("__c").alias("n")]
    if value:
        mean = F.col("__vs") / F.when(F.col("__vn") > 0, F.col("__vn"))
        out += [F.col("__vn").alias("n_value"), mean.alias("mean_value"), F.col("__vx").alias("max_value")]
    return sessions.select(*out)
