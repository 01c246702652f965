"""From raw documents to packed training sequences, in five stages.

    run(spark, folder)

takes the ``documents`` table of a folder through all ``STAGES``: documents of
low quality go, then exact copies, then near copies; what is left is mixed to
the target weights of its sources, and packed into training sequences. Every
stage is written as Parquet before the next one reads it, so a stage that
fails is repeated without those before it, and each can be run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.encoding import default_tokenizer, tokenizer_json
from tremor.llm.exact_index import exact_duplicates, normalised_sha256
from tremor.llm.mixing import mix
from tremor.llm.near_text import near_duplicates
from tremor.llm.packing import pack_documents
from tremor.llm.quality import ACCEPT, learn, quality_score
from tremor.sources.tables import load_table
from tremor.sources.workspace import fresh_dir

# Tells the rows of a stage apart, whatever their ids.
ROW = "__row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, a key for each row, written once so that every reader sees the same keys."""
    folder = fresh_dir(docs.sparkSession, "rows")
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    rows.write.parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the ``labels`` table of the folder."""
    model = learn(docs, load_table(spark, folder, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= ACCEPT)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: that with the smallest id."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__kept"))
    rows = docs.withColumn("__text", normalised_sha256(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__kept"))
    repeated = F.row_number().over(Window.partitionBy("doc_id", "__text").orderBy("doc_id"))
    return rows.join(kept, same, "left_semi").withColumn("__n", repeated).where("__n = 1").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or any if none has an id."""
    rows = with_row_keys(docs)
    classes = near_duplicates(rows, ROW).select(ROW, "class_id").join(rows.select(ROW, "doc_id"), ROW)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = classes.groupBy("class_id").agg(least.alias("least")).select(f"least.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it, which may be never."""
    rows = with_row_keys(docs)
    copies = mix(rows, row_col=ROW).where("copies > 0").select(ROW, F.col("copies").alias("__copies"))
    taken = rows.join(copies, ROW)
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where in which training sequence each document's tokens stand."""
    return pack_documents(docs, tokenizer_json(default_tokenizer()))


STAGES = [
    ("quality", keep_good),
    ("exact", drop_copies),
    ("near", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = load_table(spark, folder, "documents")
    out = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
