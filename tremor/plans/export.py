"""The magnitude export: raw readings to one magnitude file per requested participant.

Stages, each a Spark job or query:

1. cut the requested participants' readings into chunk files of at most
   ``size`` rows (one folder per participant, rows in seq order, header);
2. ingest each participant's chunk folder as a checkpointed stream that
   adds the magnitude and appends to that participant's CSV sink;
3. read each sink back through its commit log and compact it into one
   headerless CSV file.

Three chunk policies choose which rows enter the export: every row
(``"all"``), whole chunks only (``"full"``), or the same number of whole
chunks for every participant (``"aligned"``). ``stream_header=False``
reproduces a feed that streams chunk files without the header option,
where each file's header line becomes a row ('time', 'pid', null).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import READING_SCHEMA, magnitude
from tremor.operators.chunks import DEFAULT_SIZE, chunk_counts, with_chunks
from tremor.operators.files import ROUTE, compact, write_chunks, write_header_only_chunks
from tremor.plans.streams import CHUNK_COLUMNS, MAG_SCHEMA, magnitude_rows, route_path
from tremor.sources import fs
from tremor.sources.csv import LOSSLESS, read_csv, with_file_order
from tremor.sources.tables import readings
from tremor.sources.workspace import fresh_dir, materialize
from tremor.streaming.runs import drain, many_small_files
from tremor.streaming.sinks import read_sink, start_sink
from tremor.streaming.sources import stream_csv

DEFAULT_KEYS = ("AK4729", "AL2648")
POLICIES = {"all": {}, "full": {"tail": "drop"}, "aligned": {"align": True}}


@dataclass(frozen=True)
class ExportFolders:
    """Where each stage writes; the four trees must not overlap."""

    chunks: str
    sinks: str
    checkpoints: str
    exports: str

    @classmethod
    def under(cls, root: str) -> ExportFolders:
        return cls(f"{root}/chunks", f"{root}/sinks", f"{root}/checkpoints", f"{root}/exports")


def _stream_keys(spark, folders, keys, header):
    queries = []
    with many_small_files(spark):
        for i, key in enumerate(keys):
            rows = magnitude_rows(stream_csv(spark, route_path(spark, folders.chunks, key), header=header))
            queries.append(start_sink(rows, f"{folders.sinks}/{i}", f"{folders.checkpoints}/{i}"))
        drain(queries)


def export_magnitudes(
    df: DataFrame,
    folders: ExportFolders,
    keys: Sequence[str] = DEFAULT_KEYS,
    size: int = DEFAULT_SIZE,
    policy: str = "all",
    stream_header: bool = True,
    restart: bool = False,
    one_stream: bool = False,
) -> DataFrame:
    """Run the export for ``keys`` and return the exported files read back (time, pid, mag).

    By default every key has its own stream, checkpoint and sink, all
    running at once. With many keys, ``one_stream=True`` runs a single
    stream whose sink is partitioned by key instead, and compacts every
    key's rows into one file per key folder in a single job.

    ``df`` holds readings (seq, time, pid, x, y, z). A key with no rows
    gets no files. With ``restart=True`` the stream stage stops after the
    first half of each key's chunk files and resumes from its checkpoint
    once the rest have landed; the result is the same. Export paths must
    not exist yet.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {sorted(POLICIES)}")
    if one_stream and (restart or not stream_header):
        raise ValueError("one_stream routes rows by their pid, so it needs headers and no restart")
    spark = df.sparkSession
    fs.check_disjoint(
        spark,
        chunks=folders.chunks,
        sinks=folders.sinks,
        checkpoints=folders.checkpoints,
        exports=folders.exports,
    )
    fs.require_new(spark, folders.exports)
    keys = list(dict.fromkeys(keys))
    chunked = with_chunks(df, "pid", "seq", size, keys=keys, **POLICIES[policy])
    counts = kept_counts(df, keys, size, policy)
    present = [k for k in keys if counts.get(k)]
    if not present:
        return spark.createDataFrame([], MAG_SCHEMA)
    if restart:
        files = chunked.groupBy("pid").agg((F.max("chunk") + 1).alias("__files"))
        # Both halves are written from one computation of the positions.
        early = materialize(
            chunked.join(files, "pid").withColumn("__early", F.col("chunk") < F.ceil(F.col("__files") / 2))
        )
        write_chunks(early.where("__early"), folders.chunks, CHUNK_COLUMNS)
        _stream_keys(spark, folders, present, stream_header)
        write_chunks(early.where(~F.col("__early")), folders.chunks, CHUNK_COLUMNS, mode="append")
    else:
        write_chunks(chunked, folders.chunks, CHUNK_COLUMNS)
    if not stream_header and policy == "all":
        ends = [(k, counts[k] // size) for k in present if counts[k] % size == 0]
        write_header_only_chunks(chunked, folders.chunks, CHUNK_COLUMNS, ends)
    if one_stream:
        return _export_one_stream(spark, folders)
    _stream_keys(spark, folders, present, stream_header)
    out = None
    for i, _ in enumerate(present):
        sink, target = f"{folders.sinks}/{i}", f"{folders.exports}/{i}"
        compact(read_sink(spark, sink, MAG_SCHEMA), target, files=1, sources=[sink])
        part = read_csv(spark, target, MAG_SCHEMA, header=False)
        out = part if out is None else out.unionByName(part)
    return out


def export_raw_csv(
    spark: SparkSession,
    raw: str,
    folders: ExportFolders,
    keys: Sequence[str] = DEFAULT_KEYS,
    size: int = DEFAULT_SIZE,
) -> DataFrame:
    """Run the export for ``keys`` from a raw CSV file, or a folder of its parts, without a position column.

    A line's position among its key's lines (``pos``) travels with it through
    chunk files, stream and sink, so that each exported file (time, pid, mag)
    lists its lines in the raw file's order. Returns pid, pos, time and mag,
    read back from these files. A key without lines gets no file. The export
    folder must not exist yet.
    """
    fs.check_disjoint(
        spark, raw=raw, chunks=folders.chunks, sinks=folders.sinks, checkpoints=folders.checkpoints, exports=folders.exports
    )
    fs.require_new(spark, folders.exports)
    chunked = with_chunks(with_file_order(read_csv(spark, raw)), "pid", "seq", size, keys=keys)
    write_chunks(chunked, folders.chunks, ["pos", *CHUNK_COLUMNS])
    routes = [route_path(spark, folders.chunks, k) for k in dict.fromkeys(keys)]
    routes = [r for r in routes if fs.exists(spark, r)]
    queries = []
    with many_small_files(spark):
        for i, route in enumerate(routes):
            rows = stream_csv(spark, route, f"pos BIGINT, {READING_SCHEMA}").select("pos", "time", "pid", magnitude().alias("mag"))
            queries.append(start_sink(rows, f"{folders.sinks}/{i}", f"{folders.checkpoints}/{i}"))
        drain(queries)
    out = spark.createDataFrame([], "pid STRING, pos BIGINT, time STRING, mag DOUBLE")
    for i, _ in enumerate(routes):
        sink, target = f"{folders.sinks}/{i}", f"{folders.exports}/{i}"
        committed = read_sink(spark, sink, f"pos BIGINT, {MAG_SCHEMA}")
        compact(committed, target, order=["pos"], sources=[sink], columns=["time", "pid", "mag"])
        exported = with_file_order(read_csv(spark, target, MAG_SCHEMA, header=False), "pos")
        out = out.unionByName(exported)
    return out


def _export_one_stream(spark: SparkSession, folders: ExportFolders) -> DataFrame:
    sink, ckpt = f"{folders.sinks}/all", f"{folders.checkpoints}/all"
    rows = magnitude_rows(stream_csv(spark, folders.chunks)).withColumn(ROUTE, F.col("pid"))
    with many_small_files(spark):
        drain([start_sink(rows, sink, ckpt, partition_by=[ROUTE], source=folders.chunks)])
    committed = read_sink(spark, sink, MAG_SCHEMA + f", {ROUTE} STRING")
    # One task per key writes that key's single file.
    (
        committed.repartition(ROUTE)
        .write.partitionBy(ROUTE)
        .options(**LOSSLESS)
        .option("header", "false")
        .mode("errorifexists")
        .csv(folders.exports)
    )
    return read_csv(spark, folders.exports, MAG_SCHEMA + f", {ROUTE} STRING", header=False).drop(ROUTE)


def kept_counts(df: DataFrame, keys: Sequence[str], size: int, policy: str) -> dict[str, int]:
    """Rows each requested key keeps under ``policy``, from per-key counts alone (one row per key)."""
    per_key = chunk_counts(df.where(F.col("pid").isin(list(keys))), "pid", size).collect()
    n = {r.pid: r.n for r in per_key}
    if policy == "all":
        return n
    if policy == "full":
        return {k: (v // size) * size for k, v in n.items()}
    m = min((n.get(k, 0) // size for k in keys), default=0)
    return {k: m * size for k in n}


def _job(spark, folder, label, **kw):
    return export_magnitudes(readings(spark, folder), ExportFolders.under(fresh_dir(spark, label)), **kw)


def magnitude_export_all_rows(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Every row of the requested pids, through chunk files, a checkpointed stream and one file per pid."""
    return _job(spark, folder, "export-all", keys=keys, size=size)


def magnitude_export_header_rows(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, size: int = DEFAULT_SIZE
) -> DataFrame:
    """The all-rows export with chunk files streamed without the header option, so each file adds
    a ('time', 'pid', null) row; a pid whose count is a multiple of ``size`` gets a header-only file."""
    return _job(spark, folder, "export-headers", keys=keys, size=size, stream_header=False)


def magnitude_export_full_chunks(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, size: int = DEFAULT_SIZE
) -> DataFrame:
    """The export keeping only each requested pid's whole chunks."""
    return _job(spark, folder, "export-full", keys=keys, size=size, policy="full")


def magnitude_export_aligned(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, size: int = DEFAULT_SIZE
) -> DataFrame:
    """The export with every requested pid cut to the fewest whole chunks any of them has."""
    return _job(spark, folder, "export-aligned", keys=keys, size=size, policy="aligned")


def magnitude_export_restart(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS, size: int = DEFAULT_SIZE
) -> DataFrame:
    """The all-rows export with the stream stopped part way and resumed from its checkpoint."""
    return _job(spark, folder, "export-restart", keys=keys, size=size, restart=True)


# The exports in SQL over the tables (default keys, 500-row chunks).
_KEY_POS_SQL = """
WITH k AS (SELECT * FROM (VALUES ('AK4729'), ('AL2648')) t(pid)),
p AS (SELECT time, pid, sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z) AS mag,
             row_number() OVER (PARTITION BY pid ORDER BY seq) - 1 AS pos,
             count(*) OVER (PARTITION BY pid) AS n
      FROM accel_readings WHERE pid IN (SELECT pid FROM k))
"""

FULL_CHUNKS_SQL = _KEY_POS_SQL + "SELECT time, pid, mag FROM p WHERE pos < 500 * (n // 500)"

ALIGNED_SQL = _KEY_POS_SQL + """
, m AS (SELECT min(coalesce(c.n, 0) // 500) AS m FROM k LEFT JOIN
        (SELECT pid, count(*) AS n FROM accel_readings GROUP BY pid) c USING (pid))
SELECT time, pid, mag FROM p WHERE pos < 500 * (SELECT m FROM m)
"""

HEADER_ROWS_SQL = _KEY_POS_SQL + """
SELECT time, pid, mag FROM p
UNION ALL
SELECT 'time', 'pid', CAST(NULL AS DOUBLE)
FROM (SELECT pid, count(*) AS n FROM p GROUP BY pid) c, range(0, 1000000) r(i)
WHERE r.i <= c.n // 500
"""
