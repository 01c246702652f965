"""CSV reading and writing for readings files.

Spark's CSV defaults lose information: the writer trims surrounding
white space and both sides read an empty field as null. ``LOSSLESS``
keeps text exact: null is written as ``\\N``, an empty string as ``""``,
white space stays, and quotes inside a field are doubled. Floats are
written with the shortest text that parses back to the same value, so a
write and read with the same schema gives every value back bit for bit
(the one text that cannot survive is a literal ``\\N``, which reads as
null).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.readings import READING_SCHEMA

LOSSLESS = {
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Declared schema of the raw readings export, which leads with the file position.
EXPORT_SCHEMA = "seq BIGINT, " + READING_SCHEMA


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files under ``path``; fails if it exists unless ``mode`` says otherwise."""
    df.write.options(**LOSSLESS).option("header", str(header).lower()).mode(mode).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType = READING_SCHEMA,
    header: bool = True,
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read CSV files binding fields by position to ``schema``.

    ``mode`` is Spark's parse mode; in ``PERMISSIVE`` mode a field that does
    not parse becomes null, and ``corrupt_column`` (added to the schema)
    receives the raw text of malformed lines.
    """
    reader = spark.read.options(**LOSSLESS).option("header", str(header).lower()).option("mode", mode)
    if corrupt_column:
        st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        schema = st.add(corrupt_column, T.StringType())
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def infer_csv_schema(
    spark: SparkSession,
    path: str,
    text_columns: Iterable[str] = (),
    sampling_ratio: float = 1.0,
) -> T.StructType:
    """Column names from the header and types inferred from the values.

    Integral columns are widened to BIGINT and others of numbers to DOUBLE,
    so the schema does not change as the data grows; ``text_columns`` stay
    STRING even where every value looks numeric. Columns without any value
    are DOUBLE too, unless they are ``text_columns``. ``sampling_ratio`` below
    1 infers from a sample, which keeps the extra pass cheap on large inputs.
    """
    inferred = (
        spark.read.options(**LOSSLESS)
        .option("header", "true")
        .option("inferSchema", "true")
        .option("samplingRatio", sampling_ratio)
        .csv(path)
        .schema
    )
    text = set(text_columns)
    # Spark takes a column without values for text; only those that look like text are read again.
    unsure = [f.name for f in inferred.fields if isinstance(f.dataType, T.StringType) and f.name not in text]
    filled = read_csv(spark, path, inferred).agg(*(F.count(F.col(f"`{c}`")).alias(c) for c in unsure)).first() if unsure else {}
    fields = []
    for f in inferred.fields:
        t = f.dataType
        if f.name in text:
            t = T.StringType()
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType)):
            t = T.LongType()
        elif isinstance(t, (T.FloatType, T.DecimalType)) or (f.name in unsure and not filled[f.name]):
            t = T.DoubleType()
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    text_columns: Iterable[str] = ("time", "pid"),
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read a CSV export with header names and inferred types (see ``infer_csv_schema``)."""
    schema = infer_csv_schema(spark, path, text_columns, sampling_ratio)
    return read_csv(spark, path, schema, header=True)


def with_file_order(df: DataFrame, name: str = "seq") -> DataFrame:
    """Add ``name``, a BIGINT that numbers rows from 0 in the order of the files' lines.

    For files read without a position column. Rows are ordered by file path,
    then by the start of the split that read them, then by their read order
    within the split; Spark does not promise to list splits in that order, so
    each split's first number comes from a small per-split table (one row per
    split) of cumulative row counts. ``df`` must come straight from a file
    scan, so that every evaluation reads the same splits.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"),
    )
    splits = tagged.groupBy("__file", "__start").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")
    )
    # One row per split: ranking the whole table in one partition is cheap.
    w = Window.orderBy("__file", "__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "__file", "__start", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off")
    )
    numbered = tagged.join(offsets, ["__file", "__start"]).withColumn(
        name, F.col("__off") + F.col("__id") - F.col("__first")
    )
    return numbered.select(*df.columns, name)
