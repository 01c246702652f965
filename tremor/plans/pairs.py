"""Comparing how two participants moved at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import usable_magnitudes
from tremor.operators.nearest import nearest_in_time
from tremor.sources.tables import readings


def nearest_reading_pairs(spark: SparkSession, folder: str, one: str = "AK4729", other: str = "AL2648") -> DataFrame:
    """Every reading of ``one`` with the reading of ``other`` that is nearest in device time.

    ``gap_ms`` is the other reading's time minus its own. Readings without a
    usable time or a finite magnitude are left out; if ``other`` has none left,
    its columns are null.
    """
    rows = usable_magnitudes(readings(spark, folder))
    mine, theirs = (rows.where(F.col("pid") == pid).select("seq", "t", "mag") for pid in (one, other))
    return nearest_in_time(mine, theirs, "t", "seq", ["seq", "mag"]).select(
        "seq",
        "mag",
        F.col("nearest.seq").alias("other_seq"),
        F.col("nearest.mag").alias("other_mag"),
        (F.col("nearest.t") - F.col("t")).alias("gap_ms"),
    )


NEAREST_READING_PAIRS_SQL = r"""
WITH r AS (
  SELECT seq, pid, CAST(time AS BIGINT) AS t, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS mag
  FROM accel_readings WHERE regexp_full_match(time, '[0-9]{1,15}')
), f AS (SELECT * FROM r WHERE isfinite(mag)),
b AS (SELECT t, min(seq) AS seq, arg_min(mag, seq) AS mag FROM f WHERE pid = 'AL2648' GROUP BY t),
p AS (
  SELECT a.seq, a.mag, a.t, e.seq AS s1, e.mag AS m1, e.t AS t1, l.seq AS s2, l.mag AS m2, l.t AS t2
  FROM (SELECT * FROM f WHERE pid = 'AK4729') a
  ASOF LEFT JOIN b e ON a.t >= e.t ASOF LEFT JOIN b l ON a.t <= l.t
)
SELECT seq, mag, CASE WHEN c THEN s2 ELSE s1 END AS other_seq, CASE WHEN c THEN m2 ELSE m1 END AS other_mag,
       CASE WHEN c THEN t2 ELSE t1 END - t AS gap_ms
FROM (SELECT *, t1 IS NULL OR coalesce(t2 - t < t - t1, false) AS c FROM p)
"""
