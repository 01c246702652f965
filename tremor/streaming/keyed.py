"""A keyed result table kept up to date from a streaming aggregate.

A streaming aggregation in ``update`` mode emits, for every micro-batch,
the new values of the keys that changed; its state store (in the
checkpoint) holds the running values, so a restart resumes them without
counting a row twice. ``start_keyed_table`` merges those updates into a
table at ``path``: each batch's updated rows are written as one change
set, replacing any earlier attempt of the same batch, and
``read_keyed_table`` keeps the newest row of every key. Each key has
exactly one row at every moment; a write costs the size of the batch's
updates, not of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremor.sources import fs

BATCH = "batch_id"


def _merge_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def start_keyed_table(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a streaming aggregate's updates into the keyed table at ``path`` each micro-batch."""
    fs.check_disjoint(aggregated.sparkSession, table=path, checkpoint=checkpoint)
    w = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_batch(path))
    )
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=available_now)
    return w.start()


def read_keyed_table(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table: for every key, the row of the latest batch that updated it."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("__v")
    )
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def compact_keyed_table(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> DataFrame:
    """Write the current rows of the keyed table at ``path`` as a new table at ``target``.

    Bounds the read cost of a table with many change sets: readers switch to
    ``target`` (and a stream that keeps merging can be restarted on a fresh
    table seeded from it). ``target`` must not exist; nothing is deleted.
    """
    fs.check_disjoint(spark, table=path, target=target)
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("__v")
    )
    latest.select(*keys, *[F.col("__v")[c].alias(c) for c in [*values, BATCH]]).write.mode(
        "errorifexists"
    ).parquet(target)
    return spark.read.parquet(target)
