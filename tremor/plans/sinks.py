"""Jobs over the contents and commit logs of earlier magnitude sinks.

``sink_rows`` holds every line of every part file found in the sink
folders, stray files of failed attempts included; ``sink_log`` lists the
part files each sink committed. A part file is sink content exactly when
its commit log lists it, so every job here first joins the rows to the log
by part file name: a semi join to keep committed rows, an anti join to find
strays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.lines import NUMBER
from tremor.sources.tables import sink_log, sink_rows

SINK_COLUMNS = ("sink", "_c0", "_c1", "_c2")


def committed_rows(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of the part files the commit log lists; rows of unlisted files are dropped."""
    return rows.join(log.select("part_file").distinct(), "part_file", "left_semi")


def sink_part_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each sink read back as headerless text, seeing only committed part files."""
    return committed_rows(sink_rows(spark, folder), sink_log(spark, folder)).select(*SINK_COLUMNS)


SINK_PART_SCAN_SQL = """
SELECT sink, _c0, _c1, _c2 FROM sink_rows WHERE part_file IN (SELECT part_file FROM sink_log)
"""


def sink_stray_files(spark: SparkSession, folder: str) -> DataFrame:
    """Part files lying in a sink folder that its commit log does not list, with their row counts."""
    log = sink_log(spark, folder).select("part_file")
    return (
        sink_rows(spark, folder)
        .join(log, "part_file", "left_anti")
        .groupBy("sink", "part_file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


SINK_STRAY_FILES_SQL = """
SELECT sink, part_file, count(*) AS n_rows FROM sink_rows
WHERE part_file NOT IN (SELECT part_file FROM sink_log) GROUP BY sink, part_file
"""


def sink_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sink and committed micro-batch: part files, rows they hold, latest commit time."""
    per_file = sink_rows(spark, folder).groupBy("part_file").agg(F.count(F.lit(1)).alias("rows"))
    return (
        sink_log(spark, folder)
        .join(per_file, "part_file", "left")
        .groupBy("sink", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.max("committed_at").alias("committed_at"),
        )
    )


SINK_BATCH_SUMMARY_SQL = """
SELECT l.sink, l.batch_id, count(*) AS n_files, coalesce(sum(r.rows), 0)::BIGINT AS n_rows,
       max(l.committed_at) AS committed_at
FROM sink_log l LEFT JOIN (SELECT part_file, count(*) AS rows FROM sink_rows GROUP BY part_file) r
ON l.part_file = r.part_file GROUP BY l.sink, l.batch_id
"""


def sink_unparseable_magnitudes(spark: SparkSession, folder: str) -> DataFrame:
    """Committed sink rows whose magnitude text is present but not a number.

    An export that reads the sinks with a DOUBLE magnitude would turn these
    into nulls; leaked header rows have no magnitude text and are not listed.
    """
    rows = committed_rows(sink_rows(spark, folder), sink_log(spark, folder))
    bad = F.col("_c2").isNotNull() & ~F.col("_c2").rlike(NUMBER)
    return rows.where(bad).select("sink", "part_file", "line_no", "_c0", "_c1", "_c2")


SINK_UNPARSEABLE_MAGNITUDES_SQL = """
SELECT sink, part_file, line_no, _c0, _c1, _c2 FROM sink_rows
WHERE part_file IN (SELECT part_file FROM sink_log) AND _c2 IS NOT NULL
  AND NOT regexp_full_match(_c2, '[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)')
"""
