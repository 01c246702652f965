"""Cutting a corpus into shards that match in bytes, words and rows at once.

This is vector bin packing: every group of equal texts is a vector of its
bytes, words and rows, and goes to the shard whose remaining capacity has the
highest dot product with it. Only groups larger than a whole shard are cut into
pieces, and the many small ones are bundled by hash, so that the driver places
a bounded number of vectors whatever the corpus holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.running import with_running_total
from tremor.llm.texts import byte_length, word_count
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

MEASURES = ("size", "words", "rows")

# Bundles of small groups for each shard, and the share of a shard (one in so
# many) from which a group is placed by itself. Pieces of a group larger than a
# shard are about twice that share.
BUNDLES, LARGE = 256, 64

# Rows of each shard are numbered in so many parts at once.
PARTS = 1024


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector: largest first, where the dot product with what is left is highest.

    Measures are scaled so that a full shard has 1 of each, and a vector is
    as large as its largest measure, then as its first. Shards that
    would exceed an equal share of the first measure are passed over while
    others are left.
    """
    share = vectors / np.maximum(vectors.sum(0), 1) * shards
    left = np.ones((shards, vectors.shape[1]))
    chosen = np.zeros(len(vectors), np.int64)
    for i in np.lexsort((np.arange(len(vectors)), -share[:, 0], -share.max(1, initial=0))):
        fit = left @ share[i]
        full = left[:, 0] < share[i, 0]
        chosen[i] = np.argmax(left[:, 0]) if full.all() else np.argmax(np.where(full, -np.inf, fit))
        left[chosen[i]] -= share[i]
    return chosen


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of each document: its id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's bytes in UTF-8 plus 8 for the id, and the law that
    holds is ``bytes``: shards are near equal in size, and as even in words
    and rows as that allows. Equal texts stay together unless they hold more
    bytes, words or rows than a whole shard. ``slot`` numbers a shard's rows from 0
    without gaps. ``grown_shard`` is null: with another number of shards,
    documents are placed anew.

    Null texts count as empty. Repeated rows and rows without an id are
    placed like others. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            (byte_length(text) + 8).alias("size"),
            word_count(text).alias("words"),
            F.lit(1).cast("long").alias("rows"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total = rows.agg(*(F.sum(m).alias(m) for m in MEASURES)).first()
    part = F.greatest(*(F.sum(m) * shards / F.lit(float(max(total[m] or 0, 1))) for m in MEASURES))
    pieces = F.when(F.col("part") > 1, F.ceil(F.col("part") * LARGE / 2)).otherwise(1)
    large = (
        rows.groupBy("key").agg(part.alias("part")).where(F.col("part") * LARGE > 1)
        .select("key", pieces.cast("int").alias("pieces"))
    )
    item = (
        F.when(F.col("pieces").isNull(), F.struct(F.pmod("key", F.lit(shards * BUNDLES)).alias("key"), F.lit(-1).alias("piece")))
        .otherwise(F.struct("key", F.pmod(F.xxhash64("row"), F.col("pieces")).cast("int").alias("piece")))
    )
    rows = rows.join(large, "key", "left").withColumn("item", item)
    items = rows.groupBy("item").agg(*(F.sum(m).alias(m) for m in MEASURES)).orderBy("item").toPandas()
    placed = docs.sparkSession.createDataFrame(
        [
            (int(x["key"]), int(x["piece"]), int(shard))
            for x, shard in zip(items["item"], place(items[list(MEASURES)].to_numpy(float), shards), strict=True)
        ],
        "key long, piece int, shard int",
    ).select(F.struct("key", "piece").alias("item"), "shard")
    sharded = rows.join(F.broadcast(placed), "item").select("row", "id", "size", "text_crc32", "shard")
    part_of_shard = F.pmod(F.xxhash64("row"), F.lit(PARTS))
    return with_running_total(sharded, "shard", part_of_shard, ["row"], F.lit(1), "slot").select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def balanced_shards_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the ``documents`` table in 24 shards."""
    return balanced_shards(load_table(spark, folder, "documents"))
