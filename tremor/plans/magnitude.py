"""Per-reading magnitude jobs and per-participant magnitude profiles.

The magnitude of a reading is sqrt(x*x + y*y + z*z) with every axis
widened to DOUBLE first, so values near the FLOAT maximum do not overflow
and float inputs give the same result as any double-precision engine.
Profiles use only finite magnitudes (not null, NaN or infinite) unless
stated otherwise; every aggregate is a partial (map-side) aggregate, so a
participant holding most readings never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.readings import (
    HOUR_MS,
    MINUTE_MS,
    axis_square,
    finite_or_null,
    floor_to,
    magnitude,
    ms_to_timestamp,
    sum_of_squares,
    time_ms,
)
from tremor.operators.chunks import select_keys
from tremor.operators.ordered import nth_smallest, value_bucket, value_histogram
from tremor.sources.tables import readings
from tremor.sources.workspace import materialize

DEFAULT_KEY = "AK4729"

# Magnitude and finite magnitude in SQL, as used by the statements below.
MAG_SQL = "sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z)"
FMAG_SQL = f"CASE WHEN isfinite({MAG_SQL}) THEN {MAG_SQL} END"
TIME_MS_SQL = "CASE WHEN regexp_full_match(time, '[0-9]{1,15}') THEN CAST(time AS BIGINT) END"


def with_magnitude(df: DataFrame, name: str = "mag", method: str = "sqrt") -> DataFrame:
    """All columns unchanged plus the magnitude of x, y and z."""
    return df.withColumn(name, magnitude("x", "y", "z", method=method))


def filter_key(spark: SparkSession, folder: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Readings of one participant, by exact pid text; a null pid matches nothing."""
    return select_keys(readings(spark, folder), [key])


FILTER_KEY_SQL = "SELECT * FROM accel_readings WHERE pid = 'AK4729'"


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its magnitude appended."""
    return with_magnitude(readings(spark, folder))


DERIVE_COLUMN_SQL = f"SELECT *, {MAG_SQL} AS mag FROM accel_readings"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Readings reduced to time, pid and magnitude, in that order."""
    return derive_column(spark, folder).select("time", "pid", "mag")


PROJECT_COLUMNS_SQL = f"SELECT time, pid, {MAG_SQL} AS mag FROM accel_readings"


def squared_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Square of each axis in double precision."""
    return readings(spark, folder).select(
        "seq", axis_square("x").alias("x2"), axis_square("y").alias("y2"), axis_square("z").alias("z2")
    )


AXIS_SQUARE_SQL = """
SELECT seq, CAST(x AS DOUBLE) * x AS x2, CAST(y AS DOUBLE) * y AS y2, CAST(z AS DOUBLE) * z AS z2
FROM accel_readings
"""


def squared_sums(spark: SparkSession, folder: str) -> DataFrame:
    """(x*x + y*y) + z*z in double precision."""
    return readings(spark, folder).select("seq", sum_of_squares("x", "y", "z").alias("ss"))


SUM_OF_SQUARES_SQL = """
SELECT seq, CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z AS ss
FROM accel_readings
"""


def magnitude_sqrt(spark: SparkSession, folder: str) -> DataFrame:
    """Magnitude as the square root of the sum of squares."""
    return readings(spark, folder).select("seq", magnitude(method="sqrt").alias("mag"))


MAGNITUDE_SQRT_SQL = f"SELECT seq, {MAG_SQL} AS mag FROM accel_readings"


def magnitude_power(spark: SparkSession, folder: str) -> DataFrame:
    """Magnitude as the sum of squares raised to the power one half."""
    return readings(spark, folder).select("seq", magnitude(method="power").alias("mag"))


MAGNITUDE_POWER_SQL = f"""
SELECT seq, pow(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z, 0.5) AS mag
FROM accel_readings
"""


def _keyed_mags(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).where(F.col("pid").isNotNull()).select(
        "seq", "time", "pid", magnitude().alias("mag")
    )


def magnitude_stats_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per pid: rows, finite magnitudes, their min, max, mean and sample standard deviation."""
    fin = finite_or_null("mag")
    return _keyed_mags(spark, folder).groupBy("pid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(fin).alias("n_mag"),
        F.min(fin).alias("min_mag"),
        F.max(fin).alias("max_mag"),
        F.avg(fin).alias("mean_mag"),
        F.stddev_samp(fin).alias("sd_mag"),
    )


MAGNITUDE_STATS_PER_KEY_SQL = f"""
SELECT pid, count(*) AS n, count({FMAG_SQL}) AS n_mag, min({FMAG_SQL}) AS min_mag,
       max({FMAG_SQL}) AS max_mag, avg({FMAG_SQL}) AS mean_mag, stddev_samp({FMAG_SQL}) AS sd_mag
FROM accel_readings WHERE pid IS NOT NULL GROUP BY pid
"""


def magnitude_median_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median finite magnitude per pid: the value at ascending rank ceil(n_mag / 2).

    Magnitudes are first counted in narrow bands, which shuffles only a small
    table. That tells which band holds the median and at which rank, and only
    readings of that band are then shuffled and put in order.
    """
    mags = _keyed_mags(spark, folder).select("pid", finite_or_null("mag").alias("mag")).withColumn("band", value_bucket("mag", 12))
    bands = materialize(mags.groupBy("pid", "band").agg(F.count("mag").alias("n")))
    counts = bands.groupBy("pid").agg(F.sum("n").alias("n_mag"))
    earlier = Window.partitionBy("pid").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.ceil(F.col("n_mag") / 2) - F.coalesce("before", F.lit(0))
    middle = (
        bands.withColumn("before", F.sum("n").over(earlier))
        .join(counts, "pid")
        .select("pid", "band", "n", rank.alias("rank"))
        .where("rank > 0 AND rank <= n")
    )
    near = mags.join(middle.select("pid", "band"), ["pid", "band"], "left_semi")
    medians = nth_smallest(value_histogram(near, "pid", "mag"), "pid", "mag", middle.select("pid", "rank"), name="median_mag")
    return counts.join(medians, "pid", "left").select("pid", "n_mag", "median_mag")


MAGNITUDE_MEDIAN_PER_KEY_SQL = f"""
WITH m AS (SELECT pid, {FMAG_SQL} AS mag FROM accel_readings WHERE pid IS NOT NULL),
r AS (SELECT pid, mag, row_number() OVER (PARTITION BY pid ORDER BY mag) AS rk,
             count(mag) OVER (PARTITION BY pid) AS n FROM m WHERE mag IS NOT NULL),
c AS (SELECT pid, count(mag) AS n_mag FROM m GROUP BY pid)
SELECT c.pid, c.n_mag, r.mag AS median_mag
FROM c LEFT JOIN r ON r.pid = c.pid AND r.rk = CAST(ceil(r.n / 2) AS BIGINT)
"""


def magnitude_quantiles_approx(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of each pid's finite magnitudes.

    A mergeable quantile sketch per pid: rank error at most n / ``accuracy``.
    """
    fin = finite_or_null("mag")
    q = F.percentile_approx(fin, [0.5, 0.9, 0.99], accuracy)
    return (
        _keyed_mags(spark, folder)
        .groupBy("pid")
        .agg(F.count(fin).alias("n_mag"), q.alias("__q"))
        .select(
            "pid",
            "n_mag",
            F.col("__q")[0].alias("q50"),
            F.col("__q")[1].alias("q90"),
            F.col("__q")[2].alias("q99"),
        )
    )


def magnitude_histogram(
    spark: SparkSession, folder: str, width: float = 0.25, last_band: int = 40
) -> DataFrame:
    """Per pid, readings per magnitude band of ``width``; the last band takes all larger values."""
    fin = finite_or_null("mag")
    band = F.least(F.floor(fin / F.lit(width)), F.lit(last_band)).cast("int")
    return (
        _keyed_mags(spark, folder)
        .where(fin.isNotNull())
        .groupBy("pid", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


MAGNITUDE_HISTOGRAM_SQL = f"""
SELECT pid, CAST(least(floor({FMAG_SQL} / 0.25), 40) AS INTEGER) AS band, count(*) AS n
FROM accel_readings WHERE pid IS NOT NULL AND {FMAG_SQL} IS NOT NULL GROUP BY ALL
"""


def top_magnitudes_per_key(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest magnitudes of each pid, ties broken by smaller seq; Infinity ranks highest.

    ``row_number() <= k`` lets Spark keep only k rows per pid in each map
    task before the shuffle, so a large participant sends k rows, not all.
    """
    w = Window.partitionBy("pid").orderBy(F.col("mag").desc(), F.col("seq").asc())
    cands = _keyed_mags(spark, folder).where(F.col("mag").isNotNull() & ~F.isnan("mag"))
    return (
        cands.select("pid", "seq", "mag", F.row_number().over(w).alias("rnk"))
        .where(F.col("rnk") <= k)
        .select("pid", "rnk", "seq", "mag")
    )


TOP_MAGNITUDES_PER_KEY_SQL = f"""
SELECT pid, CAST(rnk AS INTEGER) AS rnk, seq, mag FROM (
  SELECT pid, seq, mag, row_number() OVER (PARTITION BY pid ORDER BY mag DESC, seq) AS rnk
  FROM (SELECT pid, seq, {MAG_SQL} AS mag FROM accel_readings WHERE pid IS NOT NULL)
  WHERE mag IS NOT NULL AND NOT isnan(mag)
) WHERE rnk <= 10
"""


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return (
        readings(spark, folder)
        .select("pid", time_ms("time").alias("t"), magnitude().alias("mag"))
        .where(F.col("pid").isNotNull() & F.col("t").isNotNull())
    )


def per_minute(timed: DataFrame) -> DataFrame:
    """(pid, minute) partials: rows, finite magnitudes and their sum; merged into any coarser window."""
    fin = finite_or_null("mag")
    return timed.groupBy("pid", floor_to("t", MINUTE_MS).alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("n"), F.count(fin).alias("n_mag"), F.sum(fin).alias("sum_mag")
    )


def minute_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per pid and UTC minute of device time: rows and mean finite magnitude."""
    fin = finite_or_null("mag")
    return (
        _timed(spark, folder)
        .groupBy("pid", floor_to("t", MINUTE_MS).alias("minute_ms"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(fin).alias("n_mag"), F.avg(fin).alias("mean_mag"))
        .select("pid", ms_to_timestamp("minute_ms").alias("minute_start"), "n", "n_mag", "mean_mag")
    )


MINUTE_MAGNITUDE_SQL = f"""
SELECT pid, make_timestamp(({TIME_MS_SQL} // 60000) * 60000 * 1000) AS minute_start,
       count(*) AS n, count({FMAG_SQL}) AS n_mag, avg({FMAG_SQL}) AS mean_mag
FROM accel_readings WHERE pid IS NOT NULL AND {TIME_MS_SQL} IS NOT NULL GROUP BY ALL
"""


def sliding_window_magnitude(
    spark: SparkSession, folder: str, length_min: int = 5, slide_min: int = 1
) -> DataFrame:
    """Per pid, rows and mean finite magnitude over windows of ``length_min`` minutes every ``slide_min``.

    Readings are first reduced to per-minute partials; each partial then
    joins the windows covering its minute, so the row fan-out is paid on
    minutes, not on readings.
    """
    if length_min % slide_min:
        raise ValueError("window length must be a multiple of the slide")
    slide_ms = slide_min * MINUTE_MS
    k = F.explode(F.sequence(F.lit(0), F.lit(length_min // slide_min - 1))).alias("k")
    parts = per_minute(_timed(spark, folder)).select(
        "pid", (floor_to("minute_ms", slide_ms)).alias("slot"), "n", "n_mag", "sum_mag", k
    )
    return (
        parts.groupBy("pid", (F.col("slot") - F.col("k") * slide_ms).alias("w"))
        .agg(F.sum("n").alias("n"), F.sum("n_mag").alias("n_mag"), F.sum("sum_mag").alias("s"))
        .select(
            "pid",
            ms_to_timestamp("w").alias("window_start"),
            "n",
            "n_mag",
            (F.col("s") / F.when(F.col("n_mag") > 0, F.col("n_mag"))).alias("mean_mag"),
        )
    )


SLIDING_WINDOW_MAGNITUDE_SQL = f"""
WITH r AS (SELECT pid, ({TIME_MS_SQL} // 60000) * 60000 AS m, {FMAG_SQL} AS fmag
           FROM accel_readings WHERE pid IS NOT NULL AND {TIME_MS_SQL} IS NOT NULL)
SELECT pid, make_timestamp((m - k * 60000) * 1000) AS window_start, count(*) AS n,
       count(fmag) AS n_mag, avg(fmag) AS mean_mag
FROM r, range(0, 5) t(k) GROUP BY pid, m - k * 60000
"""


def distinct_participants_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pid texts per UTC hour of device time (HyperLogLog++ sketch per hour)."""
    return (
        _timed(spark, folder)
        .groupBy(floor_to("t", HOUR_MS).alias("h"))
        .agg(F.approx_count_distinct("pid", rsd).alias("n_pids"))
        .select(ms_to_timestamp("h").alias("hour_start"), "n_pids")
    )


def regular_magnitude_series(
    spark: SparkSession, folder: str, step_ms: int = 10_000, bridge_ms: int = 60_000
) -> DataFrame:
    """Mean finite magnitude per pid on one time grid for all, with short gaps bridged by a straight line.

    A slot without readings has n = 0, and a row only if the slots with
    readings around it start at most ``bridge_ms`` apart. Readings are reduced
    to slots first, so only slots are put in order over a whole pid.
    """
    slots = (
        readings(spark, folder)
        .select("pid", F.floor(time_ms("time") / step_ms).alias("slot"), finite_or_null(magnitude()).alias("m"))
        .where("pid is not null and slot is not null and m is not null")
        .groupBy("pid", "slot")
        .agg(F.count("*").alias("found"), F.avg("m").alias("m"))
    )
    in_order = Window.partitionBy("pid").orderBy("slot")
    ahead = F.lead("slot").over(in_order) - F.col("slot")
    share = F.col("i") / F.col("steps")
    return (
        slots.withColumn("steps", F.when(ahead * step_ms <= bridge_ms, ahead).otherwise(F.lit(1)).cast("bigint"))
        .withColumn("next", F.lead("m").over(in_order))
        .withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("steps") - 1)))
        .select(
            "pid",
            F.timestamp_millis((F.col("slot") + F.col("i")) * step_ms).alias("slot_start"),
            F.when(F.col("i") == 0, F.col("found")).otherwise(F.lit(0)).cast("bigint").alias("n"),
            F.when(F.col("i") == 0, F.col("m")).otherwise(F.col("m") * (1 - share) + F.col("next") * share).alias("mag"),
        )
    )


REGULAR_MAGNITUDE_SERIES_SQL = f"""
WITH s AS (
  SELECT pid, time_ms // 10000 AS slot, count(*) AS n, avg(m) AS m
  FROM (SELECT pid, {TIME_MS_SQL} AS time_ms, {FMAG_SQL} AS m FROM accel_readings)
  WHERE pid IS NOT NULL AND time_ms IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
t AS (SELECT *, lead(slot) OVER w - slot AS ahead, lead(m) OVER w AS m2 FROM s WINDOW w AS (PARTITION BY pid ORDER BY slot)),
u AS (SELECT *, unnest(range(0, CASE WHEN ahead <= 6 THEN ahead ELSE 1 END)) AS i FROM t)
SELECT pid, epoch_ms((slot + i) * 10000) AS slot_start, CASE WHEN i = 0 THEN n ELSE 0 END AS n,
       CASE WHEN i = 0 THEN m ELSE m * (1 - i / ahead) + m2 * (i / ahead) END AS mag
FROM u
"""
