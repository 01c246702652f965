"""Ingesting the landing folder: participant CSV files as they arrive.

Files land under ``<pid>/<pid>_<n>.csv``. The ingest reads the folder as
a file stream, splits each new file into numbered lines, binds each data
line by position to the declared schema (time, pid, x, y, z), and writes:

* to the data sink, every data line's file_name, line_no, time, pid and
  magnitude;
* to the quarantine sink, every corrupt data line (wrong field count or
  an unparseable axis) with its text unchanged.

Both sinks are checkpointed CSV file sinks, so a restart resumes where the
last run stopped and a file name already taken is never read again.
``export_landing`` then merges the data sink into one file per participant
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import magnitude
from tremor.plans.landing import parsed_lines
from tremor.sources import fs
from tremor.sources.csv import LOSSLESS, read_csv
from tremor.streaming.runs import drain, many_small_files
from tremor.streaming.sinks import read_sink, start_sink
from tremor.streaming.sources import read_files_as_lines, stream_files_as_lines

LANDED_SCHEMA = "file_name STRING, line_no INT, time STRING, pid STRING, mag DOUBLE"
QUARANTINE_SCHEMA = "file_name STRING, line_no INT, line STRING"
EXPORT_SCHEMA = "time STRING, pid STRING, mag DOUBLE, folder STRING"
TYPED_SCHEMA = "file_name STRING, line_no INT, time STRING, pid STRING, x FLOAT, y FLOAT, z FLOAT"


def ingest_landing(
    spark: SparkSession,
    landing: str,
    sink: str,
    quarantine: str,
    checkpoints: str,
    max_files: int | None = None,
) -> None:
    """Drain everything landed so far into the data and quarantine sinks, then stop.

    Refuses overlapping folders and sinks whose checkpoints do not belong
    to them.
    """
    fs.check_disjoint(spark, landing=landing, sink=sink, quarantine=quarantine, checkpoints=checkpoints)
    parsed = parsed_lines(stream_files_as_lines(spark, landing, max_files))
    data = parsed.select("file_name", "line_no", "time", "pid", magnitude().alias("mag"))
    bad = parsed.where("corrupt").select("file_name", "line_no", "line")
    with many_small_files(spark):
        drain(
            [
                start_sink(data, sink, f"{checkpoints}/data"),
                start_sink(bad, quarantine, f"{checkpoints}/quarantine"),
            ]
        )


def read_landed(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, LANDED_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_sink(spark, quarantine, QUARANTINE_SCHEMA)


def export_landing(
    spark: SparkSession, landing: str, checkpoints: str, sink: str, quarantine: str, export: str
) -> None:
    """Take what has landed since the last run, then export everything taken so far.

    The export has one headerless CSV file (time, pid, mag) for each first-level
    folder of the landing folder, below ``folder=<name>``, its lines in order
    of file names and lines. ``export`` must not exist; that is checked before
    any file is taken.
    """
    fs.check_disjoint(
        spark, landing=landing, checkpoints=checkpoints, sink=sink, quarantine=quarantine, export=export
    )
    fs.require_new(spark, export)
    ingest_landing(spark, landing, sink, quarantine, checkpoints)
    (
        read_landed(spark, sink)
        .withColumn("folder", F.substring_index("file_name", "/", 1))
        .repartition("folder")
        .sortWithinPartitions("folder", "file_name", "line_no")
        .select("time", "pid", "mag", "folder")
        .write.partitionBy("folder")
        .options(**LOSSLESS)
        .option("header", "false")
        .csv(export)
    )


def read_landing_export(spark: SparkSession, export: str) -> DataFrame:
    """folder, time, pid and mag of every exported line."""
    return read_csv(spark, export, EXPORT_SCHEMA, header=False).select("folder", "time", "pid", "mag")


def stream_typed_landing(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """The landing folder as a stream of typed rows, drained into a Parquet sink and read back."""
    fs.check_disjoint(spark, landing=landing, sink=sink, checkpoint=checkpoint)
    rows = parsed_lines(stream_files_as_lines(spark, landing, max_files)).select(
        "file_name", "line_no", "time", "pid", "x", "y", "z"
    )
    with many_small_files(spark):
        drain([start_sink(rows, sink, checkpoint, fmt="parquet")])
    return read_sink(spark, sink, TYPED_SCHEMA, fmt="parquet")


def read_typed_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Batch load of the landed files: typed data lines with their corrupt flag."""
    return parsed_lines(read_files_as_lines(spark, landing)).select(
        "file_name", "line_no", "time", "pid", "x", "y", "z", "corrupt"
    )
