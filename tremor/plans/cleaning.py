"""Cleaning: from raw readings to a table ready for analysis.

A reading must name a registered participant (exactly, or in a spelling that
stands for just one), carry a usable time and have three finite axes. What
fails goes unchanged to a quarantine with the first check it fails; of
readings that were sent more than once, the first stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import is_finite, magnitude, time_ms
from tremor.plans.registry import key_spelling_variants
from tremor.sources.tables import participants, readings
from tremor.sources.workspace import fresh_dir

AXES = ("x", "y", "z")


def registered_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(pid, registered): every pid text that stands for a registered participant, one row each."""
    exact = participants(spark, folder).where("pid is not null").select("pid", F.col("pid").alias("registered")).distinct()
    return exact.union(key_spelling_variants(spark, folder).select("pid", "canonical"))


def checked(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Readings with their ``registered`` id, ``ms`` and ``reason``: the first check they fail, or null.

    Checks in order: 'participant', 'time' (1 to 15 ASCII digits, spaces and
    tabs around them aside) and 'axis' (x, y and z finite).
    """
    finite = is_finite("x") & is_finite("y") & is_finite("z")
    return (
        df.join(ids, "pid", "left")
        .withColumn("ms", time_ms(F.regexp_replace("time", r"^[ \t]+|[ \t]+\z", "")))
        .withColumn(
            "reason",
            F.when(F.col("registered").isNull(), "participant")
            .when(F.col("ms").isNull(), "time")
            .when(~F.coalesce(finite, F.lit(False)), "axis"),
        )
    )


def first_sent(passed: DataFrame) -> DataFrame:
    """One row for each different reading, that with the smallest seq, with its time as a timestamp and its magnitude.

    Copies are merged before they are shuffled, so one reading that was sent
    very often costs no more than others.
    """
    first = F.min(F.struct("seq", *AXES)).alias("first")
    copy = [F.col(c).alias(f"same_{c}") for c in AXES]
    return (
        passed.groupBy("registered", "ms", *copy)
        .agg(first)
        .select("first.seq", F.col("registered").alias("pid"), F.timestamp_millis("ms").alias("read_at"), *[f"first.{c}" for c in AXES])
        .withColumn("mag", magnitude())
    )


def clean_readings(df: DataFrame, ids: DataFrame, cleaned: str, quarantine: str) -> None:
    """Write the readings that pass to ``cleaned`` and the others to ``quarantine``, both new Parquet tables."""
    rows = checked(df, ids)
    rows.where("reason is not null").select(*df.columns, "reason").write.parquet(quarantine)
    first_sent(rows.where("reason is null")).write.parquet(cleaned)


def readings_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Readings ready for analysis: registered ids, real timestamps, finite axes, each sent reading once."""
    out = fresh_dir(spark, "cleaned")
    clean_readings(readings(spark, folder), registered_ids(spark, folder), f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")
