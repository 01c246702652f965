"""Removing participants who withdraw their consent from every stored table.

Ids are looked for in all tables at once, as distinct texts: only these are
brought into normal form, and the few that stand for a withdrawn participant
are stored as a small table. Each stored table is then read once and written
without their rows, which takes no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.plans.registry import normalized_id
from tremor.sources import fs
from tremor.sources.tables import LINES, PARTICIPANTS, READINGS, SINK_LOG, SINK_ROWS, load_table, participants, table_path
from tremor.sources.workspace import fresh_dir


def _owners() -> dict[str, tuple[str, Column]]:
    """Per table, the column that names a row and the id text of the participant the row belongs to."""
    folder = F.when(F.instr("file_name", "/") > 0, F.substring_index("file_name", "/", 1))
    sink = F.when(F.col("sink").startswith("mag_"), F.substr("sink", F.lit(5)))
    return {
        READINGS: ("seq", F.col("pid")),
        LINES: ("line_id", folder),
        PARTICIPANTS: ("pid", F.col("pid")),
        SINK_ROWS: ("row_id", sink),
        SINK_LOG: ("part_file", sink),
    }


def withdrawn_texts(spark: SparkSession, folder: str, withdrawn: Sequence[str]) -> DataFrame:
    """The id texts (``owner``) in any table that stand for a withdrawn participant.

    These are the withdrawn ids themselves, and texts that no participant is
    registered under and whose normal form (NFKC, without white space, upper
    case) is that of a withdrawn id.
    """
    texts = reduce(
        DataFrame.union,
        (load_table(spark, folder, table).select(owner.alias("owner")).distinct() for table, (_, owner) in _owners().items()),
    ).where("owner is not null").distinct()
    ids = spark.createDataFrame([(w,) for w in withdrawn], "id string")
    unregistered = texts.join(participants(spark, folder).select(F.col("pid").alias("owner")), "owner", "left_anti")
    misspelt = unregistered.withColumn("norm", normalized_id("owner")).join(
        ids.select(normalized_id("id").alias("norm")), "norm", "left_semi"
    )
    return texts.where(F.col("owner").isin(list(withdrawn))).union(misspelt.select("owner")).distinct()


def withdraw(spark: SparkSession, folder: str, target: str, withdrawn: Sequence[str]) -> DataFrame:
    """Write all tables of ``folder`` to the new folder ``target`` without the withdrawn participants.

    Readings and registry entries go by their pid, landed lines by the folder
    of their file, sink rows and log entries by their sink, files of failed
    attempts included. All other rows stay as they are, those without an id
    too. Returns ``table_name`` and ``row_key`` (the row's first column as
    text) of each removed row. It is read from the old tables, so store it, if it
    is needed, before these are deleted.
    """
    fs.check_disjoint(spark, tables=folder, target=target)
    fs.require_new(spark, target)
    found = fresh_dir(spark, "withdrawn")
    # A stored table has a known size, by which Spark decides whether to broadcast it.
    withdrawn_texts(spark, folder, withdrawn).coalesce(1).write.parquet(found)
    gone = spark.read.parquet(found).withColumnRenamed("owner", "__owner")
    removed = []
    for table, (key, owner) in _owners().items():
        rows = load_table(spark, folder, table)
        rows.join(gone, owner == F.col("__owner"), "left_anti").write.parquet(table_path(target, table))
        theirs = rows.join(gone, owner == F.col("__owner"), "left_semi")
        removed.append(theirs.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key")))
    return reduce(DataFrame.union, removed)


def participant_withdrawal(spark: SparkSession, folder: str, withdrawn: Sequence[str] = ("AL2648",)) -> DataFrame:
    """The rows removed when the ``withdrawn`` participants' data is taken out of all tables."""
    return withdraw(spark, folder, f"{fresh_dir(spark, 'withdrawal')}/tables", withdrawn)
