"""Jobs over each participant's series in file order: counts, positions, chunks, slices.

Every job takes the session and the folder holding the study's tables.
File order is ``seq`` order; participant ids are compared as exact text,
so misspelt variants are keys of their own. Each ``*_SQL`` constant states
the same result in plain SQL over the tables, for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import finite_or_null, magnitude, time_ms
from tremor.operators.chunks import (
    DEFAULT_SIZE,
    chunk_bounds as bounds_from_counts,
    chunk_counts,
    chunk_label as label_of,
    chunk_manifest as manifest_of,
    slice_rows,
    with_chunks,
)
from tremor.operators.ordered import with_position
from tremor.sources.tables import readings

DEFAULT_KEYS = ("AK4729", "AL2648")

# Shared prelude of the SQL statements below: positions and chunks by seq.
_POSITIONS_SQL = """
WITH pos AS (
  SELECT seq, pid, row_number() OVER (PARTITION BY pid ORDER BY seq) - 1 AS pos,
         count(*) OVER (PARTITION BY pid) AS n
  FROM accel_readings WHERE pid IS NOT NULL
)
"""


def rows_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per exact pid text; all null pids form one row."""
    return readings(spark, folder).groupBy("pid").agg(F.count(F.lit(1)).alias("n"))


ROWS_PER_KEY_SQL = "SELECT pid, count(*) AS n FROM accel_readings GROUP BY pid"


def chunks_per_key(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Per pid: rows, whole chunks of ``size`` rows, and rows left for a short last chunk."""
    return chunk_counts(readings(spark, folder), "pid", size)


CHUNKS_PER_KEY_SQL = """
SELECT pid, count(*) AS n, count(*) // 500 AS n_full, count(*) % 500 AS n_tail
FROM accel_readings WHERE pid IS NOT NULL GROUP BY pid
"""


def position_in_key(spark: SparkSession, folder: str) -> DataFrame:
    """0-based, gap-free position of each reading within its pid, by seq."""
    src = readings(spark, folder).where(F.col("pid").isNotNull()).select("seq", "pid")
    return with_position(src, "pid", "seq", "pos")


POSITION_IN_KEY_SQL = _POSITIONS_SQL + "SELECT seq, pid, pos FROM pos"


def _chunked(spark, folder, size=DEFAULT_SIZE, **kw) -> DataFrame:
    src = readings(spark, folder).select("seq", "pid")
    return with_chunks(src, "pid", "seq", size, **kw)


def chunks_keep_tail(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Chunk number of every reading; a pid's last chunk may be short."""
    return _chunked(spark, folder, size).select("seq", "pid", "chunk")


CHUNKS_KEEP_TAIL_SQL = _POSITIONS_SQL + "SELECT seq, pid, pos // 500 AS chunk FROM pos"


def chunks_full_only(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Chunk number of the readings in whole chunks; each pid's short tail is dropped."""
    return _chunked(spark, folder, size, tail="drop").select("seq", "pid", "chunk")


CHUNKS_FULL_ONLY_SQL = _POSITIONS_SQL + """
SELECT seq, pid, pos // 500 AS chunk FROM pos WHERE pos < 500 * (n // 500)
"""


def chunks_aligned(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, size: int = DEFAULT_SIZE
) -> DataFrame:
    """The requested pids cut to the same number of whole chunks, the fewest any of them has."""
    return _chunked(spark, folder, size, align=True, keys=keys).select("seq", "pid", "chunk")


CHUNKS_ALIGNED_SQL = _POSITIONS_SQL + """
, k AS (SELECT * FROM (VALUES ('AK4729'), ('AL2648')) t(pid))
, m AS (SELECT min(coalesce(c.n, 0) // 500) AS m FROM k LEFT JOIN
        (SELECT pid, count(*) AS n FROM accel_readings GROUP BY pid) c USING (pid))
SELECT seq, pid, pos // 500 AS chunk FROM pos
WHERE pid IN (SELECT pid FROM k) AND pos < 500 * (SELECT m FROM m)
"""


def slice_bounded(spark: SparkSession, folder: str, start: int = 500, stop: int = 1000) -> DataFrame:
    """Positions start (kept) to stop (excluded) of every pid's series."""
    return slice_rows(readings(spark, folder).select("seq", "pid"), start, stop)


SLICE_BOUNDED_SQL = _POSITIONS_SQL + "SELECT seq, pid, pos FROM pos WHERE pos >= 500 AND pos < 1000"


def slice_open(spark: SparkSession, folder: str, start: int = 2000) -> DataFrame:
    """Every pid's readings from position ``start`` to the end of the series."""
    return slice_rows(readings(spark, folder).select("seq", "pid"), start)


SLICE_OPEN_SQL = _POSITIONS_SQL + "SELECT seq, pid, pos FROM pos WHERE pos >= 2000"


def chunk_bounds(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Start and stop position of every chunk of every pid, from the row counts alone."""
    counts = chunk_counts(readings(spark, folder), "pid", size)
    return bounds_from_counts(counts, "pid", size)


CHUNK_BOUNDS_SQL = _POSITIONS_SQL + """
SELECT DISTINCT pid, pos // 500 AS chunk, (pos // 500) * 500 AS start_pos,
       least((pos // 500 + 1) * 500, n) AS stop_pos
FROM pos
"""


def chunk_label(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """File label of every chunk: pid, '_', chunk number, '.csv'."""
    return chunk_bounds(spark, folder, size).select("pid", "chunk", label_of("pid", "chunk").alias("label"))


CHUNK_LABEL_SQL = _POSITIONS_SQL + """
SELECT DISTINCT pid, pos // 500 AS chunk, pid || '_' || CAST(pos // 500 AS VARCHAR) || '.csv' AS label
FROM pos
"""


def chunk_manifest(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Every chunk with its size and the positions and seq values it spans."""
    return manifest_of(_chunked(spark, folder, size), "pid", "seq")


CHUNK_MANIFEST_SQL = _POSITIONS_SQL + """
SELECT pid, pos // 500 AS chunk, count(*) AS n, min(pos) AS first_pos, max(pos) AS last_pos,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM pos GROUP BY pid, pos // 500
"""


def chunk_magnitude_summary(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Per chunk: rows, finite magnitudes, and their mean and maximum."""
    src = readings(spark, folder).select("seq", "pid", magnitude().alias("mag"))
    fin = finite_or_null("mag")
    return (
        with_chunks(src, "pid", "seq", size)
        .groupBy("pid", "chunk")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(fin).alias("n_mag"),
            F.avg(fin).alias("mean_mag"),
            F.max(fin).alias("max_mag"),
        )
    )


_MAG_SQL = "sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z)"

CHUNK_MAGNITUDE_SUMMARY_SQL = f"""
WITH pos AS (
  SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY seq) - 1 AS pos,
         CASE WHEN isfinite({_MAG_SQL}) THEN {_MAG_SQL} END AS fmag
  FROM accel_readings WHERE pid IS NOT NULL
)
SELECT pid, pos // 500 AS chunk, count(*) AS n, count(fmag) AS n_mag,
       avg(fmag) AS mean_mag, max(fmag) AS max_mag
FROM pos GROUP BY pid, pos // 500
"""


def key_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per pid: readings, readings with a usable time, and the time and seq range covered."""
    src = readings(spark, folder).where(F.col("pid").isNotNull())
    t = time_ms("time")
    return src.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(t).alias("n_timed"),
        F.min(t).alias("first_ms"),
        F.max(t).alias("last_ms"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


_TIME_MS_SQL = "CASE WHEN regexp_full_match(time, '[0-9]{1,15}') THEN CAST(time AS BIGINT) END"

KEY_TIME_RANGE_SQL = f"""
SELECT pid, count(*) AS n, count({_TIME_MS_SQL}) AS n_timed,
       min({_TIME_MS_SQL}) AS first_ms, max({_TIME_MS_SQL}) AS last_ms,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM accel_readings WHERE pid IS NOT NULL GROUP BY pid
"""
