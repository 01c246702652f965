"""Checking a finished magnitude export against the readings it was made from.

Readings and lines are counted per content (pid, time, magnitude) in one
shuffle of partial sums, so nothing is joined and copies of one reading, however
many, arrive as a few rows. What is over on either side is stored as a list of
its own: the missing lines can be appended to the export as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import magnitude
from tremor.plans.streams import MAG_SCHEMA
from tremor.sources.csv import read_csv

LINE = ("time", "pid", "mag")


def reconcile_export(readings: DataFrame, export: str, lists: str) -> DataFrame:
    """Per pid, ``n_readings``, ``n_lines`` of the export, and how many of each have no counterpart.

    ``export`` is a file or folder of headerless CSV lines (time, pid, mag).
    A line stands for one reading with the same time and pid text and the same
    magnitude; null equals null and NaN equals NaN. Readings without a line
    are written to ``missing`` under the new folder ``lists``, lines without
    a reading to ``extra``, both in the columns of the export and once for each
    that is over. Readings and lines without a pid are left out.
    """
    spark = readings.sparkSession
    lines = read_csv(spark, export, MAG_SCHEMA, header=False).where("pid is not null")
    wanted = readings.where("pid is not null").select("time", "pid", magnitude().alias("mag"))
    over = (
        wanted.withColumn("n", F.lit(1))
        .unionByName(lines.withColumn("n", F.lit(-1)))
        .groupBy(*LINE)
        .agg(F.sum("n").alias("over"))
        .where("over != 0")
    )
    over.write.parquet(f"{lists}/differences")
    over = spark.read.parquet(f"{lists}/differences")
    each = F.explode(F.sequence(F.lit(1), F.abs("over")))
    for name, side in (("missing", over.where("over > 0")), ("extra", over.where("over < 0"))):
        side.select(*LINE, each.alias("n")).drop("n").write.parquet(f"{lists}/{name}")
    none = F.lit(0).cast("long")
    parts = [
        wanted.groupBy("pid").agg(F.count("*").alias("n_readings")),
        lines.groupBy("pid").agg(F.count("*").alias("n_lines")),
        over.groupBy("pid").agg(
            F.sum(F.greatest("over", none)).alias("n_missing"), F.sum(F.greatest(-F.col("over"), none)).alias("n_extra")
        ),
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part, allowMissingColumns=True)
    names = ("n_readings", "n_lines", "n_missing", "n_extra")
    return counts.groupBy("pid").agg(*(F.coalesce(F.sum(c), none).alias(c) for c in names))


def missing_lines(spark: SparkSession, lists: str) -> DataFrame:
    """The lines an export lacks, from the lists of ``reconcile_export``, ready to be appended to it."""
    return spark.read.parquet(f"{lists}/missing")


def extra_lines(spark: SparkSession, lists: str) -> DataFrame:
    """The lines an export holds without a reading, from the lists of ``reconcile_export``."""
    return spark.read.parquet(f"{lists}/extra")
