"""Streaming sources over folders of files.

A file stream source takes every new file in a folder once, remembering
each path in its checkpoint, so a file that lands again under a name
already taken adds nothing. A missing source folder is an error, not an
empty stream.

Spark's own default forgets files, and passes over new ones, that are more
than a week older than the newest. The sources here keep every name unless
``max_file_age`` says otherwise; Spark holds the list in the memory of its
driver, so set an age where files never land late and number many millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import READING_SCHEMA
from tremor.sources import fs
from tremor.sources.csv import LOSSLESS


# Longer than any folder is in use.
ANY_AGE = "36500d"


def _require(spark: SparkSession, path: str) -> None:
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"[PATH_NOT_FOUND] source folder does not exist: {path}")


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: str = READING_SCHEMA,
    header: bool = True,
    max_files: int | None = None,
    recursive: bool = True,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """CSV files of a folder (and, by default, its subfolders) as a stream bound to ``schema``.

    ``max_files`` caps the files taken per micro-batch.
    """
    _require(spark, path)
    reader = (
        spark.readStream.options(**LOSSLESS)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", str(recursive).lower())
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.schema(schema).csv(path)


def relative_name(path_col: F.Column, root_path: str) -> F.Column:
    """A file's path (a URI, as in ``_metadata.file_path``) relative to the folder ``root_path``."""
    path = F.url_decode(F.replace(F.parse_url(path_col, F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    prefix = root_path.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)


def stream_files_as_lines(
    spark: SparkSession, path: str, max_files: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """Each line of each new file in ``path`` (recursively): file_name, line_no (from 1), line.

    Each file is read whole and split into lines, so lines keep their number
    within the file; files are small (a chunk of readings), so a file never
    strains one task.
    """
    _require(spark, path)
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", max_file_age)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.text(path, wholetext=True).select(
        relative_name(F.col("_metadata.file_path"), fs.uri_path(spark, path)).alias("file_name"),
        "value",
    )
    return split_lines(files)


def split_lines(files: DataFrame) -> DataFrame:
    """(file_name, value) rows of whole files to one row per line; a final line break adds no line."""
    body = F.regexp_replace("value", r"\r?\n\z", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_files_as_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch form of ``stream_files_as_lines``."""
    _require(spark, path)
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(relative_name(F.col("_metadata.file_path"), fs.uri_path(spark, path)).alias("file_name"), "value")
    )
    return split_lines(files)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """A Parquet table of ``folder`` as a stream: its files are taken as they appear.

    The table may be one file ``<name>.parquet`` or a folder of that name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    _require(spark, path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def files_taken(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(batch_id, file): the files each micro-batch took, from the log that the file source keeps in its checkpoint.

    ``file`` is written as in ``_metadata.file_path``.
    """
    entries = spark.read.text(f"{checkpoint}/sources/0").where(F.startswith("value", F.lit("{")))
    found = entries.select(F.from_json("value", "path STRING, batchId BIGINT").alias("e"))
    # When the log is compacted, an entry can stand in two files.
    path = F.regexp_replace("e.path", "^file:///", "file:/")
    return found.select(F.col("e.batchId").alias("batch_id"), path.alias("file")).distinct()
