"""Writers that lay readings out as folders and files.

* ``write_routed``: one folder per key value (``route=<key>``), from one
  scan of the input.
* ``write_chunks``: one CSV file per (key, chunk), rows in file order,
  under ``route=<key>/chunk=<n>/``.
* ``compact``: a few large files (by default one) from many small ones.

``route`` is a copy of the key because a partitioned write moves its
partition columns into folder names; the files keep the key itself.
Every writer fails when the target exists unless a ``mode`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.ordered import with_position
from tremor.operators.small_files import write_small_files
from tremor.sources import fs
from tremor.sources.csv import LOSSLESS

ROUTE = "route"


def _csv_writer(df: DataFrame, header: bool, mode: str):
    return df.write.options(**LOSSLESS).option("header", str(header).lower()).mode(mode)


def with_route(df: DataFrame, key: str = "pid") -> DataFrame:
    """Rows with a non-null key and ``route``, a copy of the key."""
    return df.where(F.col(key).isNotNull()).withColumn(ROUTE, F.col(key))


def write_routed(
    df: DataFrame,
    path: str,
    key: str = "pid",
    mode: str = "errorifexists",
    fmt: str = "csv",
    header: bool = True,
    replace: bool = False,
    files_per_route: int | None = None,
) -> None:
    """Write each key's rows to its own ``route=<key>`` folder in one pass.

    By default rows are rebalanced by route: adaptive execution puts small
    routes together in one task and splits large ones over several, so a
    small key gets one file and a key with a third of all rows is still
    written by many tasks. ``files_per_route`` instead shuffles rows by (route, a hash of the row
    modulo ``files_per_route``), so each route gets at most that many files
    and a large route is still written by that many tasks. With
    ``replace=True`` the write overwrites only the routes present in ``df``
    and leaves every other route's files untouched.
    """
    out = with_route(df, key)
    if files_per_route:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_route))
        out = out.repartition(ROUTE, spread)
    else:
        out = out.hint("rebalance", ROUTE)
    writer = out.write.mode("overwrite" if replace else mode).partitionBy(ROUTE)
    if replace:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.options(**LOSSLESS).option("header", str(header).lower())
    writer.format(fmt).save(path)


def write_chunks(
    chunked: DataFrame,
    path: str,
    columns: Sequence[str],
    key: str = "pid",
    order: str = "seq",
    header: bool = True,
    mode: str = "errorifexists",
    replace: bool = False,
) -> None:
    """One CSV file per (key, chunk) holding ``columns`` in ``order``.

    ``chunked`` carries ``key``, ``chunk`` and ``order``. Rows are
    hash-partitioned by (route, chunk), so a large key's chunks spread over
    all tasks, and sorted within each task so every file lists its rows in
    order; the order column need not be written. With ``replace=True`` only the
    chunks present in ``chunked`` are overwritten.
    """
    write_small_files(with_route(chunked, key), path, columns, [ROUTE, "chunk"], order, header, mode, replace)


def write_numbered_files(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    size: int,
    order: str = "seq",
    header: bool = True,
    mode: str = "errorifexists",
) -> None:
    """The whole table, in ``order``, as CSV files of at most ``size`` rows (``chunk=<n>/`` folders).

    Every row is kept, whatever its key. Rows are numbered over the whole
    table with the bucketed positional operator, so no single task ranks
    the table.
    """
    numbered = with_position(df.withColumn("__all", F.lit(0)), "__all", order, "__pos").withColumn(
        "chunk", F.floor(F.col("__pos") / size).cast("bigint")
    )
    write_small_files(numbered, path, columns, ["chunk"], order, header, mode)


def partition_folder(df: DataFrame, values: Sequence[tuple[str, object]]) -> str:
    """Relative folder of a partition, escaped the way Spark names partition folders."""
    jvm = df.sparkSession.sparkContext._jvm
    utils = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return "/".join(f"{utils.escapePathName(c)}={utils.escapePathName(str(v))}" for c, v in values)


def write_header_only_chunks(
    chunked: DataFrame, path: str, columns: Sequence[str], ends: Sequence[tuple[str, int]]
) -> None:
    """Add a file holding only the header for each (key, chunk) in ``ends``.

    Used where a key's row count is a multiple of the chunk size and its
    last chunk file must still exist, empty but for the header.
    """
    empty = chunked.select(*columns).limit(0)
    for key_value, chunk in ends:
        folder = partition_folder(chunked, [(ROUTE, key_value), ("chunk", chunk)])
        _csv_writer(empty.coalesce(1), True, "errorifexists").csv(f"{path}/{folder}")


def compact(
    df: DataFrame,
    path: str,
    files: int = 1,
    order: Sequence[str] | None = None,
    mode: str = "errorifexists",
    header: bool = False,
    sources: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> None:
    """Rewrite ``df`` as ``files`` headerless CSV files at a new ``path``.

    Rows are shuffled into ``files`` partitions, so the work before the
    write stays parallel. With an order, each file holds one range of it and
    lists its rows in order, and the files follow each other. ``sources`` are refused as targets (and any
    folder inside them), so a sink is never compacted in place.
    ``columns`` selects what is written; the order may use other columns.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if sources:
        fs.check_disjoint(df.sparkSession, target=path, **{f"source{i}": s for i, s in enumerate(sources)})
    cols = list(columns or df.columns)
    if order:
        parts = df.repartition(1) if files == 1 else df.repartitionByRange(files, *order)
        out = parts.sortWithinPartitions(*order).select(*cols)
    else:
        out = df.select(*cols).repartition(files)
    _csv_writer(out, header, mode).csv(path)
