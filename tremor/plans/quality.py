"""Data-quality jobs: repeated readings, late readings and wear sessions.

Two readings are copies when time, pid, x, y and z are all equal, null
equal to null, NaN to NaN and -0.0 to 0.0. Spark's grouping and join keys
already treat floats that way, so copies are found by aggregation: the
first seq of every group is computed with a partial aggregate, which
collapses even a group holding a third of all rows before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.readings import is_finite, magnitude, time_ms
from tremor.operators.ordered import gap_sessions, with_prior_max
from tremor.plans.magnitude import MAG_SQL, TIME_MS_SQL
from tremor.sources.csv import EXPORT_SCHEMA, read_csv
from tremor.sources.tables import readings

COPY_KEY = ("time", "pid", "x", "y", "z")


def first_copies(df: DataFrame) -> DataFrame:
    """One row per group of copies: the copy key and the smallest seq, with the group size."""
    return df.groupBy(*COPY_KEY).agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every extra copy of a reading sent more than once, pointing to the first copy's seq.

    Only groups with more than one copy take part in the join back to the
    rows; adaptive execution splits a group that dominates its partition.
    """
    rows = readings(spark, folder).alias("r")
    groups = first_copies(readings(spark, folder)).where(F.col("copies") > 1).alias("g")
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in COPY_KEY])
    return (
        rows.join(groups, same)
        .where(F.col("r.seq") != F.col("g.first_seq"))
        .select(F.col("r.seq").alias("seq"), F.col("g.first_seq").alias("first_seq"))
    )


_COPY_PARTITION = "PARTITION BY time, pid, x, y, z"

DUPLICATE_READINGS_SQL = f"""
SELECT seq, first_seq FROM (
  SELECT seq, min(seq) OVER ({_COPY_PARTITION}) AS first_seq FROM accel_readings
) WHERE seq <> first_seq
"""


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of copies: the first copy's seq, time, pid and magnitude."""
    return first_copies(readings(spark, folder)).select(
        F.col("first_seq").alias("seq"), "time", "pid", magnitude().alias("mag")
    )


DEDUP_READINGS_SQL = f"""
SELECT seq, time, pid, {MAG_SQL} AS mag FROM (
  SELECT *, min(seq) OVER ({_COPY_PARTITION}) AS first_seq FROM accel_readings
) WHERE seq = first_seq
"""


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return (
        readings(spark, folder)
        .select("seq", "pid", time_ms("time").alias("time_ms"))
        .where(F.col("pid").isNotNull() & F.col("time_ms").isNotNull())
    )


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose time lies before a time the same pid sent earlier in file order, and by how much."""
    prior = with_prior_max(_timed(spark, folder), "pid", "seq", "time_ms", "prior_ms")
    return prior.where(F.col("time_ms") < F.col("prior_ms")).select(
        "seq", "pid", "time_ms", (F.col("prior_ms") - F.col("time_ms")).alias("lag_ms")
    )


LATE_READINGS_SQL = f"""
SELECT seq, pid, time_ms, prior - time_ms AS lag_ms FROM (
  SELECT seq, pid, time_ms, max(time_ms) OVER (PARTITION BY pid ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM (SELECT seq, pid, {TIME_MS_SQL} AS time_ms FROM accel_readings)
  WHERE pid IS NOT NULL AND time_ms IS NOT NULL
) WHERE time_ms < prior
"""


def time_gap_sessions(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    """Wear sessions per pid: a new session starts wherever device time jumps by more than ``gap_ms``."""
    return gap_sessions(_timed(spark, folder), "pid", "time_ms", gap_ms).select(
        "pid", "session_no", F.col("start").alias("start_ms"), F.col("end").alias("end_ms"), "n"
    )


def session_magnitude_summary(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    """Per wear session (as in ``time_gap_sessions``): rows, finite magnitudes, their mean and peak."""
    timed = (
        readings(spark, folder)
        .select("pid", time_ms("time").alias("time_ms"), magnitude().alias("mag"))
        .where(F.col("pid").isNotNull() & F.col("time_ms").isNotNull())
    )
    return gap_sessions(timed, "pid", "time_ms", gap_ms, value="mag").select(
        "pid",
        "session_no",
        F.col("start").alias("start_ms"),
        F.col("end").alias("end_ms"),
        "n",
        F.col("n_value").alias("n_mag"),
        F.col("mean_value").alias("mean_mag"),
        F.col("max_value").alias("max_mag"),
    )


TIME_GAP_SESSIONS_SQL = f"""
WITH t AS (SELECT pid, {TIME_MS_SQL} AS time_ms, seq FROM accel_readings),
s AS (SELECT pid, time_ms, seq, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY pid ORDER BY time_ms, seq)
        > 60000 OR lag(time_ms) OVER (PARTITION BY pid ORDER BY time_ms, seq) IS NULL THEN 1 ELSE 0 END AS st
      FROM t WHERE pid IS NOT NULL AND time_ms IS NOT NULL),
n AS (SELECT pid, time_ms, sum(st) OVER (PARTITION BY pid ORDER BY time_ms, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS session_no FROM s)
SELECT pid, session_no, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n
FROM n GROUP BY pid, session_no
"""


def wear_time_per_key(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    """Per pid: its wear sessions, the minutes they cover and the longest gap between two (null for one session)."""
    before = F.lag("end_ms").over(Window.partitionBy("pid").orderBy("session_no"))
    return (
        time_gap_sessions(spark, folder, gap_ms)
        .withColumn("gap", F.col("start_ms") - before)
        .groupBy("pid")
        .agg(
            F.count("*").alias("n_sessions"),
            (F.sum(F.col("end_ms") - F.col("start_ms")) / 60_000).alias("worn_minutes"),
            (F.max("gap") / 60_000).alias("longest_gap_minutes"),
        )
    )


WEAR_TIME_PER_KEY_SQL = f"""
SELECT pid, count(*) AS n_sessions, sum(end_ms - start_ms) / 60000 AS worn_minutes,
       max(start_ms - before) / 60000 AS longest_gap_minutes
FROM (SELECT *, lag(end_ms) OVER (PARTITION BY pid ORDER BY session_no) AS before FROM ({TIME_GAP_SESSIONS_SQL}))
GROUP BY pid
"""


# An id as registered: two ASCII capital letters, then four ASCII digits.
PID_FORM = r"^[A-Z]{2}[0-9]{4}\z"


def with_validation(df: DataFrame) -> DataFrame:
    """Add ``reason``, the first check a reading fails, and ``valid`` (no check failed).

    Checks in order: 'pid' (the registered id form, no trimming or case
    folding), 'time' (1 to 15 ASCII digits), 'axis' (x, y and z finite).
    """
    pid_ok = F.coalesce(F.col("pid").rlike(PID_FORM), F.lit(False))
    axes_ok = is_finite("x") & is_finite("y") & is_finite("z")
    reason = (
        F.when(~pid_ok, "pid").when(time_ms("time").isNull(), "time").when(~axes_ok, "axis")
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def load_validated(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Load a readings CSV export with its declared schema and split it in one pass.

    Valid rows go to ``<out>/status=valid``, the others with their reason to
    ``<out>/status=quarantine``. Returns seq, valid and reason of every row,
    read back from the two tables.
    """
    flagged = with_validation(read_csv(spark, csv_path, EXPORT_SCHEMA))
    status = F.when(F.col("valid"), "valid").otherwise("quarantine")
    flagged.withColumn("status", status).write.partitionBy("status").mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("seq", "valid", "reason")


VALIDATION_SQL = f"""
SELECT seq, reason IS NULL AS valid, reason FROM (
  SELECT seq, CASE
    WHEN pid IS NULL OR NOT regexp_full_match(pid, '[A-Z]{{2}}[0-9]{{4}}') THEN 'pid'
    WHEN {TIME_MS_SQL} IS NULL THEN 'time'
    WHEN NOT (coalesce(isfinite(x), false) AND coalesce(isfinite(y), false) AND coalesce(isfinite(z), false))
      THEN 'axis'
  END AS reason FROM accel_readings)
"""


SESSION_MAGNITUDE_SUMMARY_SQL = f"""
WITH t AS (SELECT pid, {TIME_MS_SQL} AS time_ms, seq,
                  CASE WHEN isfinite({MAG_SQL}) THEN {MAG_SQL} END AS fmag FROM accel_readings),
s AS (SELECT pid, time_ms, seq, fmag, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY pid ORDER BY time_ms, seq)
        > 60000 OR lag(time_ms) OVER (PARTITION BY pid ORDER BY time_ms, seq) IS NULL THEN 1 ELSE 0 END AS st
      FROM t WHERE pid IS NOT NULL AND time_ms IS NOT NULL),
n AS (SELECT pid, time_ms, fmag, sum(st) OVER (PARTITION BY pid ORDER BY time_ms, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS session_no FROM s)
SELECT pid, session_no, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n,
       count(fmag) AS n_mag, avg(fmag) AS mean_mag, max(fmag) AS max_mag
FROM n GROUP BY pid, session_no
"""
