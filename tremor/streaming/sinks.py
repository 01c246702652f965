"""Checkpointed file sinks and reading them back.

A file sink and its checkpoint are one unit: the sink's commit log
(``_spark_metadata``) and the checkpoint's commit log must describe the
same micro-batches. Spark itself does not check that. A new checkpoint
on an old sink silently skips every batch id the sink already holds, and
an old checkpoint on a new sink resumes as if earlier files were there.
``start_sink`` therefore refuses any pair that does not belong together:
on first start it records each side's partner in a small marker file,
and for folders without markers it compares the two commit logs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremor.sources import fs
from tremor.sources.csv import LOSSLESS

SINK_LOG = "_spark_metadata"
# Marker files: in the checkpoint, the sink it feeds; in the sink, its checkpoint.
CHECKPOINT_MARK = "tremor-sink"
SINK_MARK = "_tremor-checkpoint"

_BATCH_FILE = re.compile(r"^(\d+)(\.compact)?$")


class SinkCheckpointMismatch(RuntimeError):
    """A sink and a checkpoint that were not created together."""


def last_batch(spark: SparkSession, log_dir: str) -> int:
    """Largest batch id in a Spark metadata log folder, -1 when there is none."""
    ids = [int(m.group(1)) for n in fs.list_names(spark, log_dir) if (m := _BATCH_FILE.match(n))]
    return max(ids, default=-1)


def check_pair(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Raise ``SinkCheckpointMismatch`` unless ``sink`` and ``checkpoint`` belong together."""
    qs, qc = fs.qualified(spark, sink), fs.qualified(spark, checkpoint)
    mark_c = fs.read_text(spark, f"{checkpoint}/{CHECKPOINT_MARK}")
    mark_s = fs.read_text(spark, f"{sink}/{SINK_MARK}")
    if mark_c is not None or mark_s is not None:
        if mark_c != qs or mark_s != qc:
            raise SinkCheckpointMismatch(
                f"checkpoint {qc} was made for sink {mark_c!r}; sink {qs} for checkpoint {mark_s!r}"
            )
        return
    sunk = last_batch(spark, f"{sink}/{SINK_LOG}")
    done = last_batch(spark, f"{checkpoint}/commits")
    # The sink commits a batch just before the checkpoint does.
    if not (done <= sunk <= done + 1):
        raise SinkCheckpointMismatch(
            f"sink {qs} holds batches up to {sunk}, checkpoint {qc} committed up to {done}"
        )


def _mark(spark: SparkSession, sink: str, checkpoint: str) -> None:
    qs, qc = fs.qualified(spark, sink), fs.qualified(spark, checkpoint)
    for folder, name, partner in ((checkpoint, CHECKPOINT_MARK, qs), (sink, SINK_MARK, qc)):
        if fs.read_text(spark, f"{folder}/{name}") is None:
            fs.mkdirs(spark, folder)
            fs.write_text(spark, f"{folder}/{name}", partner)


def start_sink(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "csv",
    available_now: bool = True,
    interval: str | None = None,
    partition_by: list[str] | None = None,
    name: str | None = None,
    source: str | None = None,
) -> StreamingQuery:
    """Start an append-only file sink with its checkpoint, after checking they belong together.

    CSV sinks are headerless and lossless (see ``tremor.sources.csv``). By
    default the query takes everything available and stops; ``interval``
    runs it on a processing-time trigger instead. The sink, the checkpoint
    and the ``source`` folder, when given, must not lie inside one another:
    a file source reads nested files, so a sink inside it would feed itself.
    """
    spark = df.sparkSession
    fs.check_disjoint(spark, sink=sink, checkpoint=checkpoint, source=source)
    check_pair(spark, sink, checkpoint)
    _mark(spark, sink, checkpoint)
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "csv":
        w = w.options(**LOSSLESS).option("header", "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=available_now)
    return w.start(sink)


def read_sink(
    spark: SparkSession, sink: str, schema: str | T.StructType, fmt: str = "csv"
) -> DataFrame:
    """A sink's committed rows, read through its root so only logged files count.

    A sink that never committed anything reads as an empty table.
    """
    if not fs.exists(spark, sink):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**LOSSLESS).option("header", "false")
    return reader.format(fmt).load(sink)
