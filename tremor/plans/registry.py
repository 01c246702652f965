"""Jobs that check the readings against the participant registry.

Readings are reduced to one row per distinct pid text before any join, so
the joins involve the (small) set of ids, never the readings themselves.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tremor.functions.readings import finite_or_null, magnitude, time_ms
from tremor.plans.magnitude import FMAG_SQL, TIME_MS_SQL
from tremor.sources.tables import participants, readings


def _pid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (
        readings(spark, folder)
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unregistered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Pid texts in the readings that match no registered pid exactly, with their row counts."""
    return _pid_counts(spark, folder).join(participants(spark, folder), "pid", "left_anti")


UNREGISTERED_READINGS_SQL = """
SELECT pid, count(*) AS n FROM accel_readings
WHERE pid IS NOT NULL AND pid NOT IN (SELECT pid FROM participants) GROUP BY pid
"""


def silent_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Registered participants whose pid appears in no reading."""
    seen = readings(spark, folder).where(F.col("pid").isNotNull()).select("pid").distinct()
    return participants(spark, folder).join(seen, "pid", "left_anti").select("pid", "phone_os")


SILENT_PARTICIPANTS_SQL = """
SELECT pid, phone_os FROM participants
WHERE pid NOT IN (SELECT pid FROM accel_readings WHERE pid IS NOT NULL)
"""


def normalized_id(col: str) -> F.Column:
    """Ids in NFKC form, without white space, in upper case: a vectorised (Arrow) UDF, applied to distinct ids only.

    The function is built here, not imported by name, so Python workers
    receive its code and need not have this package installed.
    """

    def normalize(s: pd.Series) -> pd.Series:
        import unicodedata as ud

        return s.map(lambda v: None if v is None else "".join(ud.normalize("NFKC", v).split()).upper())

    return F.pandas_udf(normalize, StringType())(col)


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Unregistered pid texts whose normal form matches exactly one registered pid."""
    reg = participants(spark, folder).select(
        F.col("pid").alias("canonical"), normalized_id("pid").alias("norm")
    )
    unique_norms = (
        reg.groupBy("norm").agg(F.count(F.lit(1)).alias("k"), F.first("canonical").alias("canonical"))
        .where(F.col("k") == 1)
        .drop("k")
    )
    variants = unregistered_readings(spark, folder).withColumn("norm", normalized_id("pid"))
    return variants.join(unique_norms, "norm").select("pid", "canonical", "n")


def readings_per_phone_os(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone system: participants with readings, rows and mean finite magnitude.

    Readings are summed per pid first; only those partials join the registry.
    """
    fin = finite_or_null(magnitude())
    per_pid = (
        readings(spark, folder)
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("n"), F.count(fin).alias("n_mag"), F.sum(fin).alias("s"))
    )
    os_name = F.lower(F.regexp_replace("phone_os", r"^\s+|\s+$", ""))
    reg = participants(spark, folder).select("pid", os_name.alias("os"))
    return (
        per_pid.join(reg, "pid")
        .groupBy("os")
        .agg(
            F.count(F.lit(1)).alias("n_participants"),
            F.sum("n").alias("n_rows"),
            (F.sum("s") / F.when(F.sum("n_mag") > 0, F.sum("n_mag"))).alias("mean_mag"),
        )
    )


READINGS_PER_PHONE_OS_SQL = f"""
SELECT lower(regexp_replace(p.phone_os, '^\\s+|\\s+$', '', 'g')) AS os,
       count(DISTINCT r.pid) AS n_participants, count(*) AS n_rows, avg({FMAG_SQL}) AS mean_mag
FROM accel_readings r JOIN participants p ON r.pid = p.pid GROUP BY 1
"""


def sampling_rate_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Observed sampling rate of each pid against the rate its registry entry states.

    Per non-null pid: readings with a usable device time, the span from the
    first to the last of them, the observed rate (readings after the first
    per second of span, null for a zero span), the registered sample_hz
    (null for an unregistered pid) and their ratio. Readings are reduced
    per pid before the join, so only one row per pid meets the registry.
    """
    t = time_ms("time")
    per_pid = (
        readings(spark, folder)
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.count(t).alias("n_timed"), (F.max(t) - F.min(t)).alias("span_ms"))
    )
    observed = (F.col("n_timed") - 1) * F.lit(1000.0) / F.when(F.col("span_ms") > 0, F.col("span_ms"))
    reg = participants(spark, folder).select("pid", "sample_hz")
    return (
        per_pid.join(reg, "pid", "left")
        .withColumn("observed_hz", observed)
        .select(
            "pid",
            "n_timed",
            "span_ms",
            "observed_hz",
            "sample_hz",
            (F.col("observed_hz") / F.col("sample_hz")).alias("rate_ratio"),
        )
    )


SAMPLING_RATE_PER_KEY_SQL = f"""
WITH r AS (SELECT pid, count({TIME_MS_SQL}) AS n_timed, max({TIME_MS_SQL}) - min({TIME_MS_SQL}) AS span_ms
           FROM accel_readings WHERE pid IS NOT NULL GROUP BY pid)
SELECT r.pid, n_timed, span_ms,
       CASE WHEN span_ms > 0 THEN (n_timed - 1) * 1000.0 / span_ms END AS observed_hz,
       p.sample_hz,
       CASE WHEN span_ms > 0 THEN (n_timed - 1) * 1000.0 / span_ms END / p.sample_hz AS rate_ratio
FROM r LEFT JOIN participants p ON r.pid = p.pid
"""
