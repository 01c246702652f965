"""Readings stored so that a look-up by participant, by time or by both opens few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import time_ms
from tremor.sources.tables import readings
from tremor.sources.workspace import fresh_dir

# Files of a small table, and rows of a file of a large one.
LEAST_FILES = 36
ROWS_PER_FILE = 5_000_000

READINGS_SCHEMA = "seq BIGINT, time STRING, pid STRING, x FLOAT, y FLOAT, z FLOAT"
INDEX_SCHEMA = "path STRING, n BIGINT, first_pid STRING, last_pid STRING, first_t BIGINT, last_t BIGINT"


def store_for_lookups(df: DataFrame, folder: str, least_files: int = LEAST_FILES) -> None:
    """Store readings below ``folder``, with an index of what each file can hold.

    Time is divided into as many periods, of equally many readings, as each
    period gets files; within a period, readings are in order of participant.
    Both kinds of look-up therefore concern about the square root of all
    files. A participant with very many readings fills several files of a
    period. Rows without an id or a usable time are stored like others.
    """
    timed = df.select("seq", "time", "pid", "x", "y", "z").withColumn("t", time_ms("time"))
    files = max(least_files, -(-df.count() // ROWS_PER_FILE))
    periods = math.isqrt(files)
    starts = timed.approxQuantile("t", [i / periods for i in range(1, periods)], 0.1 / periods)
    period = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("t"))) if starts else F.lit(0)
    (
        timed.withColumn("period", period)
        .repartitionByRange(files, "period", "pid", "t")
        .sortWithinPartitions("period", "pid", "t")
        .drop("period", "t")
        .write.parquet(f"{folder}/readings")
    )
    stored = df.sparkSession.read.schema(READINGS_SCHEMA).parquet(f"{folder}/readings")
    file_ranges(stored).coalesce(1).write.parquet(f"{folder}/index")


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file of stored readings, how many it holds and the ranges of their ids and times.

    Spark sorts all rows to find the least and greatest text of a group, so
    the readings are first counted per file and id, which takes no sort.
    """
    t = time_ms("time")
    per_id = stored.groupBy(F.col("_metadata.file_path").alias("path"), "pid").agg(
        F.count("*").alias("n"), F.min(t).alias("first_t"), F.max(t).alias("last_t")
    )
    return per_id.groupBy("path").agg(
        F.sum("n").alias("n"),
        F.min("pid").alias("first_pid"),
        F.max("pid").alias("last_pid"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
    )


def files_with(spark: SparkSession, folder: str, pid: str | None, start: int | None, end: int | None) -> list[str]:
    """Files that can hold readings of ``pid`` from ``start`` to before ``end`` (epoch milliseconds); None leaves it open."""
    may = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    if pid is not None:
        may = may.where(F.lit(pid).between(F.col("first_pid"), F.col("last_pid")))
    if start is not None:
        may = may.where(F.col("last_t") >= start)
    if end is not None:
        may = may.where(F.col("first_t") < end)
    return [r.path for r in may.select("path").collect()]


def look_up(
    spark: SparkSession, folder: str, pid: str | None = None, start: int | None = None, end: int | None = None
) -> tuple[DataFrame, int]:
    """The stored readings of exactly ``pid``, from ``start`` to before ``end``, and the number of files opened for them."""
    files = files_with(spark, folder, pid, start, end)
    if not files:
        return spark.createDataFrame([], READINGS_SCHEMA), 0
    # The paths come from the index as URIs, and Spark takes them as plain text.
    names = [spark.sparkContext._jvm.java.net.URI(f).getPath() if f.startswith("file:") else f for f in files]
    found = spark.read.schema(READINGS_SCHEMA).parquet(*names)
    if pid is not None:
        found = found.where(F.col("pid") == pid)
    if start is not None:
        found = found.where(time_ms("time") >= start)
    if end is not None:
        found = found.where(time_ms("time") < end)
    return found, len(files)


def readings_lookup_table(
    spark: SparkSession, folder: str, pid: str = "AK4729", start: int = 1_776_466_800_000, end: int = 1_776_467_400_000
) -> DataFrame:
    """Store all readings for look-ups, then look up a participant, a range of time, and both.

    By default the range is ten minutes from 2026-04-17 23:00 UTC. Beside the
    stored table, ``report`` has the files stored and opened for each.
    """
    table = fresh_dir(spark, "lookup")
    store_for_lookups(readings(spark, folder), table)
    stored = spark.read.schema(INDEX_SCHEMA).parquet(f"{table}/index").count()
    found, report = None, []
    for name, wanted in {"participant": (pid,), "time": (None, start, end), "both": (pid, start, end)}.items():
        rows, opened = look_up(spark, table, *wanted)
        report.append((name, stored, opened))
        rows = rows.select(F.lit(name).alias("lookup"), "*")
        found = rows if found is None else found.unionByName(rows)
    spark.createDataFrame(report, "lookup STRING, files_stored INT, files_opened INT").write.parquet(f"{table}/report")
    return found


READINGS_LOOKUP_TABLE_SQL = r"""
WITH r AS (
  SELECT *, pid = 'AK4729' AS mine, CASE WHEN regexp_full_match(time, '[0-9]{1,15}')
    THEN CAST(time AS BIGINT) >= 1776466800000 AND CAST(time AS BIGINT) < 1776467400000 END AS in_time
  FROM accel_readings
)
SELECT 'participant' AS lookup, seq, time, pid, x, y, z FROM r WHERE mine
UNION ALL SELECT 'time', seq, time, pid, x, y, z FROM r WHERE in_time
UNION ALL SELECT 'both', seq, time, pid, x, y, z FROM r WHERE mine AND in_time
"""
