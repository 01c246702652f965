"""Running streaming queries to completion or to a deadline."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremor.sources import fs

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TAKEN_MERGE = "spark.sql.streaming.fileSource.log.compactInterval"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# Batches between two merges of the list of taken files.
MERGE_EVERY = 500


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let streams that are started and drained within look up their new files in few tasks.

    By itself Spark starts a task for each file, up to 10,000, and every task
    sends a report to the driver. The session gets its own setting back.
    """
    own = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(own), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, own)


@contextmanager
def many_small_batches(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Let a stream that is started within on a new ``checkpoint`` spend less on each micro-batch.

    By itself Spark writes its list of all taken files anew every ten batches,
    which takes longer the more files it has taken. On a local or mounted file
    system it also starts processes for every checkpoint file.

    Don't start the stream again on the checkpoint outside of this: with
    another interval between merges, Spark could forget files that it has taken.
    The session gets its own settings back.
    """
    values = {TAKEN_MERGE: str(MERGE_EVERY)}
    # Other releases may keep the class elsewhere.
    known = spark.version.startswith("4.1.")
    if known and spark.conf.get(CHECKPOINT_FILES, None) is None and fs.qualified(spark, checkpoint).startswith("file:"):
        values[CHECKPOINT_FILES] = BY_FILE_SYSTEM
    own = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in own.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@dataclass
class RunResult:
    """How a query ended: ``drained`` when it finished by itself before the deadline."""

    query: StreamingQuery
    drained: bool


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has taken all available input and stopped; raise the first failure.

    If one query fails, the others are stopped before the error is raised.
    """
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until(queries: Sequence[StreamingQuery], seconds: float, poll: float = 0.2) -> list[RunResult]:
    """Let the queries run for at most ``seconds``, then stop the ones still running.

    Returns, per query, whether it drained (finished by itself in time).
    A query that failed raises its error instead of being reported.
    """
    deadline = time.monotonic() + seconds
    try:
        while time.monotonic() < deadline and any(q.isActive for q in queries):
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            time.sleep(poll)
        finished = [not q.isActive for q in queries]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return [RunResult(q, done) for q, done in zip(queries, finished)]
