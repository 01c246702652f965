"""A small keyed table that a stream keeps up to date, with one stored row per key.

Spark's state holds the running value of every key and hands all of them to
each micro-batch, which writes them as the table's next version. Readers take
the latest version that is complete. That suits tables with one row per
participant; where keys are as many as the readings, write only what changed
(see ``tremor.streaming.keyed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremor.sources import fs


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = (int(n) for n in fs.list_names(spark, path) if n.isdigit())
    return sorted(n for n in names if fs.exists(spark, f"{path}/{n}/_SUCCESS"))


def start_snapshots(aggregated: DataFrame, path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Write a streaming aggregate's whole result below ``path`` with each micro-batch.

    A batch that is run again after a failure replaces its version. Of the
    versions that this run wrote, the latest two are kept, so that a reader
    who has just found one can still read it.
    """
    fs.check_disjoint(aggregated.sparkSession, table=path, checkpoint=checkpoint)
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{batch_id}")
        written.append(batch_id)
        while len(written) > 2:
            fs.remove(batch.sparkSession, f"{path}/{written.pop(0)}")

    w = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)).start()


def read_snapshot(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table as of its latest complete version; empty before the first."""
    versions = _versions(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/{versions[-1]}") if versions else spark.createDataFrame([], schema)
