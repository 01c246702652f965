"""Loading the study's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "accel_readings"
LINES = "accel_lines"
PARTICIPANTS = "participants"
SINK_ROWS = "sink_rows"
SINK_LOG = "sink_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the study, read lazily so filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """accel_readings: seq, time, pid, x, y, z; one row per line of the raw export."""
    return load_table(spark, folder, READINGS)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """accel_lines: one row per text line of a landed CSV file."""
    return load_table(spark, folder, LINES)


def participants(spark: SparkSession, folder: str) -> DataFrame:
    """participants: the registry, one row per enrolled participant."""
    return load_table(spark, folder, PARTICIPANTS)


def sink_rows(spark: SparkSession, folder: str) -> DataFrame:
    """sink_rows: the lines of every part file found in earlier magnitude sinks."""
    return load_table(spark, folder, SINK_ROWS)


def sink_log(spark: SparkSession, folder: str) -> DataFrame:
    """sink_log: the part files each sink's commit log lists."""
    return load_table(spark, folder, SINK_LOG)
