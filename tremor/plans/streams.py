"""Streaming jobs: chunk folders and reading tables ingested as checkpointed streams.

The batch side cuts readings into chunk files (``route=<pid>/chunk=<n>/``,
at most 500 rows each, in seq order, with a header); the streaming side
reads those folders with the declared schema, adds the magnitude with the
same column expression as the batch jobs, and appends to checkpointed,
headerless CSV sinks that are read back through their commit logs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.readings import READING_SCHEMA, finite_or_null, magnitude, ms_to_timestamp, time_ms
from tremor.operators.chunks import DEFAULT_SIZE, chunk_counts, with_chunks
from tremor.operators.files import ROUTE, partition_folder, write_chunks, write_numbered_files
from tremor.sources import fs
from tremor.sources.tables import READINGS, readings
from tremor.sources.workspace import fresh_dir, materialize
from tremor.streaming.keyed import read_keyed_table, start_keyed_table
from tremor.streaming.runs import drain, many_small_batches, many_small_files, run_until
from tremor.streaming.sinks import read_sink, start_sink
from tremor.streaming.snapshots import read_snapshot, start_snapshots
from tremor.streaming.sources import files_taken, stream_csv, stream_table

DEFAULT_KEYS = ("AK4729", "AL2648")
# Files of a table taken per micro-batch when a table is read as a stream; a
# bound keeps each batch's state updates and shuffle to a known size.
TABLE_FILES_PER_BATCH = 1000
# Chunk files that one task of a rate-limited micro-batch reads, to append them as one part file.
CHUNKS_PER_PART = 8
CHUNK_COLUMNS = ["time", "pid", "x", "y", "z"]
MAG_SCHEMA = "time STRING, pid STRING, mag DOUBLE"


def magnitude_rows(stream: DataFrame) -> DataFrame:
    """time, pid and magnitude of each reading: one row out per row in, batch or stream."""
    return stream.select("time", "pid", magnitude().alias("mag"))


def write_chunk_files(
    df: DataFrame,
    path: str,
    size: int = DEFAULT_SIZE,
    keys: Sequence[str] | None = None,
    mode: str = "errorifexists",
    **policy,
) -> None:
    """Cut readings (seq, time, pid, x, y, z) into chunk files of time, pid, x, y, z under ``path``."""
    chunked = with_chunks(df, "pid", "seq", size, keys=keys, **policy)
    write_chunks(chunked, path, CHUNK_COLUMNS, mode=mode)


def route_path(spark: SparkSession, root: str, key: str) -> str:
    """Folder of one key's files under a routed root."""
    probe = spark.range(0)
    return f"{root}/{partition_folder(probe, [(ROUTE, key)])}"


def stream_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk files of every pid streamed with the declared schema; each reading with its magnitude."""
    work = fresh_dir(spark, "stream-magnitude")
    write_chunk_files(readings(spark, folder), f"{work}/chunks")
    rows = stream_csv(spark, f"{work}/chunks").select(*CHUNK_COLUMNS, magnitude().alias("mag"))
    with many_small_files(spark):
        drain([start_sink(rows, f"{work}/sink", f"{work}/checkpoint", source=f"{work}/chunks")])
    return read_sink(spark, f"{work}/sink", READING_SCHEMA + ", mag DOUBLE")


def stream_csv_sink(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Every reading, as seq-ordered CSV files of at most ``size`` rows, streamed into a
    checkpointed CSV sink of time, pid and magnitude, read back."""
    work = fresh_dir(spark, "stream-sink")
    write_numbered_files(readings(spark, folder), f"{work}/chunks", CHUNK_COLUMNS, size)
    rows = magnitude_rows(stream_csv(spark, f"{work}/chunks"))
    with many_small_files(spark):
        drain([start_sink(rows, f"{work}/sink", f"{work}/checkpoint", source=f"{work}/chunks")])
    return read_sink(spark, f"{work}/sink", MAG_SCHEMA)


def files_before(df: DataFrame, size: int) -> DataFrame:
    """Per pid of the readings: its number of chunk files and the number of files of all smaller pids.

    With files ordered by (pid, chunk), file (pid, chunk) is number
    ``__before + chunk``; only the per-pid table (one row per pid) is ranked.
    Row counts give the number of files, so no reading needs its position.
    """
    files = chunk_counts(df, "pid", size).select("pid", F.ceil(F.col("n") / size).alias("__files"))
    w = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select(
        "pid", F.coalesce(F.sum("__files").over(w), F.lit(0)).alias("__before"), "__files"
    )
    return before


def stream_restart(spark: SparkSession, folder: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """A checkpointed magnitude stream drained over the first half of the chunk files, stopped,
    and restarted on the same checkpoint and sink once the second half has landed."""
    work = fresh_dir(spark, "stream-restart")
    chunks, sink, ckpt = f"{work}/chunks", f"{work}/sink", f"{work}/checkpoint"
    table = readings(spark, folder)
    chunked = with_chunks(table, "pid", "seq", size)
    per_pid = files_before(table, size)
    total = per_pid.agg(F.sum("__files")).scalar()
    # Both halves are written from one computation of the positions.
    placed = materialize(
        chunked.join(per_pid, "pid").withColumn("__first", F.col("__before") + F.col("chunk") < total / 2)
    )
    write_chunks(placed.where("__first"), chunks, CHUNK_COLUMNS)
    with many_small_files(spark):
        drain([start_sink(magnitude_rows(stream_csv(spark, chunks)), sink, ckpt)])
    write_chunks(placed.where(~F.col("__first")), chunks, CHUNK_COLUMNS, mode="append")
    with many_small_files(spark):
        drain([start_sink(magnitude_rows(stream_csv(spark, chunks)), sink, ckpt)])
    return read_sink(spark, sink, MAG_SCHEMA)


def _per_key_queries(spark, work, keys, **start):
    queries, sinks = [], {}
    for i, key in enumerate(keys):
        source = route_path(spark, f"{work}/chunks", key)
        fs.mkdirs(spark, source)
        sink, ckpt = f"{work}/sinks/{i}", f"{work}/checkpoints/{i}"
        rows = magnitude_rows(stream_csv(spark, source))
        queries.append(start_sink(rows, sink, ckpt, source=source, **start))
        sinks[key] = sink
    return queries, sinks


def stream_per_key(spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One magnitude stream per requested pid, each with its own source, checkpoint and sink,
    all running at once; the union of the sinks."""
    work = fresh_dir(spark, "stream-per-key")
    write_chunk_files(readings(spark, folder), f"{work}/chunks", keys=keys)
    with many_small_files(spark):
        queries, sinks = _per_key_queries(spark, work, keys)
        drain(queries)
    out = None
    for sink in sinks.values():
        part = read_sink(spark, sink, MAG_SCHEMA)
        out = part if out is None else out.unionByName(part)
    return out


def stream_bounded_run(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, limit_s: float = 300.0
) -> DataFrame:
    """Per-pid streams run under a time limit, then stopped; per pid the rows committed and
    whether every file present at the start was committed in time."""
    work = fresh_dir(spark, "stream-bounded")
    write_chunk_files(readings(spark, folder), f"{work}/chunks", keys=keys)
    with many_small_files(spark):
        queries, sinks = _per_key_queries(spark, work, keys)
        results = run_until(queries, limit_s)
    report = None
    for (key, sink), res in zip(sinks.items(), results):
        part = read_sink(spark, sink, MAG_SCHEMA).agg(F.count(F.lit(1)).alias("n_committed")).select(
            F.lit(key).alias("pid"), "n_committed", F.lit(res.drained).alias("drained")
        )
        report = part if report is None else report.unionByName(part)
    return report


def stream_rate_limited(
    spark: SparkSession, folder: str, files_per_batch: int = 8, pause: str | None = None
) -> DataFrame:
    """A backlog of chunk files ingested at most ``files_per_batch`` files per micro-batch,
    optionally pausing between triggers; one report row per batch with rows.

    The readings go to a checkpointed sink. The report joins the rows found
    there with the source's own log of which batch took which file, so it is
    complete after a restart too.
    """
    work = fresh_dir(spark, "stream-rate")
    write_chunk_files(readings(spark, folder), f"{work}/chunks")
    chunks, ckpt = f"{work}/chunks", f"{work}/checkpoint"
    with many_small_files(spark), many_small_batches(spark, ckpt):
        rows = stream_csv(spark, chunks, max_files=files_per_batch).select("*", F.col("_metadata.file_path").alias("file"))
        parts = rows.coalesce(math.ceil(files_per_batch / CHUNKS_PER_PART))
        query = start_sink(parts, f"{work}/sink", ckpt, "parquet", source=chunks, interval=pause)
        if pause:
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        else:
            drain([query])
    return batch_report(spark, f"{work}/sink", ckpt)


def batch_report(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Files and rows of each micro-batch that appended rows, with the ``file`` of each, to a Parquet sink."""
    per_file = read_sink(spark, sink, "file STRING", "parquet").groupBy("file").agg(F.count("*").alias("n"))
    return (
        files_taken(spark, checkpoint)
        .join(per_file, "file")
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_files"), F.sum("n").alias("n_rows"))
    )


def _timed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return (
        stream_table(spark, folder, READINGS, TABLE_FILES_PER_BATCH)
        .select("pid", time_ms("time").alias("t"), magnitude().alias("mag"))
        .where(F.col("pid").isNotNull() & F.col("t").isNotNull())
    )


def _minute_aggregate(df: DataFrame, group: list) -> DataFrame:
    fin = finite_or_null("mag")
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.count(fin).alias("n_mag"), F.avg(fin).alias("mean_mag")
    )


def stream_minute_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per pid and minute of device time, counts and mean magnitude kept up to date from a stream;
    late rows still update their minute."""
    work = fresh_dir(spark, "stream-minute")
    timed = _timed_stream(spark, folder).withColumn(
        "minute_start", ms_to_timestamp(F.col("t") - F.pmod("t", F.lit(60_000)))
    )
    agg = _minute_aggregate(timed, ["pid", "minute_start"])
    drain([start_keyed_table(agg, f"{work}/table", f"{work}/checkpoint")])
    return read_keyed_table(
        spark,
        f"{work}/table",
        ["pid", "minute_start"],
        "pid STRING, minute_start TIMESTAMP, n BIGINT, n_mag BIGINT, mean_mag DOUBLE",
    )


def stream_minute_magnitude_watermarked(
    spark: SparkSession, folder: str, watermark: str = "10 minutes", batches: int = 4
) -> DataFrame:
    """Per pid and minute, counts and mean magnitude emitted once final.

    Readings arrive in the order of the export, in ``batches`` successive
    parts that are each taken as one micro-batch. A reading whose minute was
    over by more than the watermark before its batch began is dropped, and
    minutes that the watermark has not passed at the end are not emitted.
    """
    work = fresh_dir(spark, "stream-minute-final")
    table = readings(spark, folder)
    first, last = table.agg(F.min("seq"), F.max("seq")).first()
    first, last = first or 0, last or 0
    width = (last - first) // batches + 1
    for start in range(first, last + 1, width):
        part = table.where(F.col("seq").between(start, start + width - 1))
        part.write.mode("append").parquet(f"{work}/landed/accel_readings.parquet")
        agg = _final_minutes(stream_table(spark, f"{work}/landed", READINGS), watermark)
        drain([start_sink(agg, f"{work}/sink", f"{work}/checkpoint", fmt="parquet")])
    return read_sink(
        spark,
        f"{work}/sink",
        "pid STRING, minute_start TIMESTAMP, n BIGINT, n_mag BIGINT, mean_mag DOUBLE",
        fmt="parquet",
    )


def _final_minutes(stream: DataFrame, watermark: str) -> DataFrame:
    timed = (
        stream
        .select("pid", time_ms("time").alias("t"), magnitude().alias("mag"))
        .where(F.col("pid").isNotNull() & F.col("t").isNotNull())
        .withColumn("event_time", ms_to_timestamp("t"))
        .withWatermark("event_time", watermark)
    )
    return _minute_aggregate(timed, ["pid", F.window("event_time", "1 minute").alias("w")]).select(
        "pid", F.col("w.start").alias("minute_start"), "n", "n_mag", "mean_mag"
    )


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings sent more than once dropped from a reading stream, keeping the smallest seq.

    The stream keeps the first seq of every distinct reading in its state
    store, so a copy arriving in a later batch, or before its original,
    still resolves to the smallest seq.
    """
    work = fresh_dir(spark, "stream-dedup")
    keys = ["time", "pid", "x", "y", "z"]
    agg = (
        stream_table(spark, folder, READINGS, TABLE_FILES_PER_BATCH)
        .groupBy(*keys)
        .agg(F.min("seq").alias("seq"))
    )
    drain([start_keyed_table(agg, f"{work}/table", f"{work}/checkpoint")])
    table = read_keyed_table(
        spark, f"{work}/table", keys, "time STRING, pid STRING, x FLOAT, y FLOAT, z FLOAT, seq BIGINT"
    )
    return table.select("seq", "time", "pid", magnitude().alias("mag"))


def stream_rows_per_key_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A table with one row per pid and its number of readings, brought up to date with each micro-batch."""
    work = fresh_dir(spark, "stream-counts")
    counts = stream_table(spark, folder, READINGS, TABLE_FILES_PER_BATCH).groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    drain([start_snapshots(counts, f"{work}/table", f"{work}/checkpoint")])
    return read_snapshot(spark, f"{work}/table", "pid STRING, n BIGINT")
