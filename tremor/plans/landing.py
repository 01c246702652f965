"""Reports over the lines of CSV files landed in the ingestion folder.

A file name may land more than once; its first landing (smallest
``landed_at``) is the one that counts, as a file source that has taken a
path never reads it again. Lines are classified with the column parsers
of ``tremor.functions.lines``; everything is a projection, a semi join to
the first landings and an aggregate, so no file is ever sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.lines import is_blank, is_data, is_header, parsed_columns, raw_fields
from tremor.sources.tables import lines


def first_landings(df: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Lines of each file name's first landing only.

    ``landings`` may hold (file_name, first_landed_at) already computed.
    """
    if landings is None:
        first = df.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    else:
        first = landings.select("file_name", F.col("first_landed_at").alias("landed_at"))
    return df.join(first, ["file_name", "landed_at"], "left_semi")


def parsed_lines(df: DataFrame) -> DataFrame:
    """Data lines bound to time, pid, x, y, z with their corrupt flag; header and blank lines skipped."""
    cols = parsed_columns("__fields")
    return (
        df.where(is_data("line"))
        .withColumn("__fields", raw_fields("line"))
        .select("file_name", "line_no", "line", *[c.alias(n) for n, c in cols.items()])
    )


def corrupt_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of first landings that do not fit the five-field schema, text unchanged."""
    parsed = parsed_lines(first_landings(lines(spark, folder)))
    return parsed.where("corrupt").select("file_name", "line_no", "line")


def landed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per file name: how often it landed, and the line counts of its first landing."""
    all_lines = lines(spark, folder)
    landings = all_lines.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    corrupt = F.col("__corrupt")
    counts = (
        first_landings(all_lines, landings)
        .withColumn("__corrupt", parsed_columns(raw_fields("line"))["corrupt"])
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.max(F.when(F.col("line_no") == 1, is_header("line"))), F.lit(False)).alias(
                "has_header"
            ),
            F.count(F.when(is_header("line"), 1)).alias("n_header"),
            F.count(F.when(is_blank("line"), 1)).alias("n_blank"),
            F.count(F.when(is_data("line"), 1)).alias("n_data"),
            F.count(F.when(is_data("line") & corrupt, 1)).alias("n_corrupt"),
        )
    )
    return landings.join(counts, "file_name").select(
        "file_name",
        "n_landings",
        "first_landed_at",
        "last_landed_at",
        "n_lines",
        "has_header",
        "n_header",
        "n_blank",
        "n_data",
        "n_corrupt",
    )
