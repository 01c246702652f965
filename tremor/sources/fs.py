"""Small file-system checks through Hadoop's FileSystem API.

Paths may live on any file system the cluster reads (HDFS, object stores,
a shared mount), so these helpers go through the session's Hadoop
configuration rather than Python's ``os``. They inspect and remove paths and
write small marker files; bulk data always moves through Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, without a trailing slash."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toUri().toString()).rstrip("/")


def uri_path(spark: SparkSession, path: str) -> str:
    """The path component of a qualified path, decoded, without a trailing slash."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def require_new(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, before a job spends work on what it can't write."""
    if exists(spark, path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] already exists: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder with all that is in it. Only for what the caller made itself in the same run."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def is_within(inner: str, outer: str) -> bool:
    """True when qualified path ``inner`` equals ``outer`` or lies below it."""
    return inner == outer or inner.startswith(outer + "/")


def check_disjoint(spark: SparkSession, **paths: str) -> None:
    """Refuse paths that are equal or nested in one another.

    A stream's source, sink, checkpoint and export must be separate trees:
    a file source reads nested files, so an output inside the source folder
    would be ingested as input.
    """
    q = {name: qualified(spark, p) for name, p in paths.items() if p is not None}
    names = list(q)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if is_within(q[a], q[b]) or is_within(q[b], q[a]):
                raise ValueError(f"paths must not overlap: {a}={q[a]!r} and {b}={q[b]!r}")
