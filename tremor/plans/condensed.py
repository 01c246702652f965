"""Small stand-ins for long series of readings: curves to plot, and quantiles of any time range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import MINUTE_MS, floor_to, ms_to_timestamp, usable_magnitudes
from tremor.sources.tables import readings
from tremor.sources.workspace import fresh_dir

# Values that a sketch keeps in its lowest level. Ranks are then off by about 0.2 % of all values, rarely by twice that.
SKETCH_VALUES = 2000

# Number, first minute and the minute after the last, in UTC; null leaves a side open.
RANGES = (
    (0, None, None),
    (1, "2026-04-17 21:00:00", "2026-04-17 21:30:00"),
    (2, "2026-04-17 22:47:00", "2026-04-18 03:08:00"),
)


def plot_series(spark: SparkSession, folder: str, columns: int = 250) -> DataFrame:
    """Readings that draw the same curve as all of a participant's magnitudes, at most four for each plot column.

    A participant's time is divided evenly into ``columns``. Of each column
    the first and the last reading are kept, and those with the lowest and the
    highest magnitude: a line through them looks like one through all.
    """
    usable = usable_magnitudes(readings(spark, folder)).where("pid is not null").select("pid", "seq", "t", "mag")
    span = usable.groupBy("pid").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    column = F.expr(f"(t - first) * {int(columns)} div (last - first + 1)")
    kept = [F.struct(order.alias("order"), "seq", "t", "mag") for order in (F.col("t"), -F.col("t"), F.col("mag"), -F.col("mag"))]
    corners = usable.join(span, "pid").groupBy("pid", column.alias("column")).agg(*(F.min(k).alias(f"k{i}") for i, k in enumerate(kept)))
    rows = F.array_distinct(F.array(*(F.struct(f"k{i}.seq", f"k{i}.t", f"k{i}.mag") for i in range(len(kept)))))
    return corners.select("pid", F.inline(rows)).select("seq", "pid", ms_to_timestamp("t").alias("read_at"), "mag")


def write_magnitude_sketches(df: DataFrame, path: str) -> None:
    """Store a mergeable summary of the magnitudes of every participant and minute at ``path``, ordered by minute."""
    usable = usable_magnitudes(df).where("pid is not null")
    (
        usable.groupBy("pid", ms_to_timestamp(floor_to("t", MINUTE_MS)).alias("minute_start"))
        .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("mag", SKETCH_VALUES).alias("sketch"))
        .repartitionByRange("minute_start", "pid")
        .sortWithinPartitions("minute_start", "pid")
        .write.parquet(path)
    )


def quantiles_of_ranges(sketches: DataFrame, ranges: Sequence[tuple[int, str | None, str | None]]) -> DataFrame:
    """Median, 90th and 99th percentile of each participant's magnitudes in each range of whole minutes.

    Every value is that of a reading whose rank is off by far less than 1 % of
    all. ``n_mag`` is exact. Ranges may overlap; each has a number, its first
    minute and the minute after its last.
    """
    if not ranges:
        raise ValueError("name at least one range")
    minute = F.col("minute_start")
    inside = [
        F.when((minute >= F.lit(start).cast("timestamp") if start else F.lit(True)) & (minute < F.lit(end).cast("timestamp") if end else F.lit(True)), number)
        for number, start, end in ranges
    ]
    merged = (
        sketches.select("pid", "n", "sketch", F.explode(F.array_compact(F.array(*inside))).alias("range_no"))
        .groupBy("range_no", "pid")
        .agg(F.sum("n").alias("n_mag"), F.kll_merge_agg_double("sketch", SKETCH_VALUES).alias("sketch"))
    )
    quantile = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"q{q}") for q in (50, 90, 99)]
    return merged.select("range_no", "pid", "n_mag", *quantile)


def magnitude_quantiles_any_range(spark: SparkSession, folder: str, ranges: Sequence[tuple] = RANGES) -> DataFrame:
    """Quantiles of time ranges answered from stored summaries per participant and minute, not from the readings."""
    path = f"{fresh_dir(spark, 'sketches')}/minutes"
    write_magnitude_sketches(readings(spark, folder), path)
    return quantiles_of_ranges(spark.read.parquet(path), ranges)


PLOT_SERIES_SQL = r"""
WITH r AS (
  SELECT seq, pid, CAST(time AS BIGINT) AS t, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS mag
  FROM accel_readings WHERE pid IS NOT NULL AND regexp_full_match(time, '[0-9]{1,15}')
), f AS (SELECT *, min(t) OVER (PARTITION BY pid) AS a, max(t) OVER (PARTITION BY pid) AS b FROM r WHERE isfinite(mag)),
c AS (SELECT *, (t - a) * 250 // (b - a + 1) AS col FROM f)
SELECT seq, pid, make_timestamp(t * 1000) AS read_at, mag FROM c
QUALIFY 1 IN (
  row_number() OVER (PARTITION BY pid, col ORDER BY t, seq), row_number() OVER (PARTITION BY pid, col ORDER BY t DESC, seq),
  row_number() OVER (PARTITION BY pid, col ORDER BY mag, seq), row_number() OVER (PARTITION BY pid, col ORDER BY mag DESC, seq)
)
"""
