"""Exact deduplication with an extendible-hash index on shared files.

Every different text has one entry, found by the 64-bit hash of its
normalised form. Entries live in buckets that each own a range of hashes. A
directory names the bucket of every hash prefix; while a bucket would hold
too many entries, the directory doubles and the bucket splits in two. Each
bucket belongs to one task. It receives the texts of its range, compares the
bytes of those whose hashes are equal, and chains the different ones. The
files stay valid for later tables: ``look_up`` finds which of their texts the
index holds already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.texts import plain_spaces
from tremor.sources.tables import load_table
from tremor.sources.workspace import fresh_dir, materialize

# The directory has at most two to the power of so many prefixes, so that it always fits in memory.
MOST_BITS = 16

# Rows among which copies are merged before they are sent. Few at once keep buffers of long texts small.
MERGED_ROWS = 1000

# Stands for a missing id while texts are on their way.
NO_ID = 2**63 - 1

ENTRIES = "hash long, chain int, text_sha256 string, keep_id long, group_size long, bucket int"


def normalised_sha256(text: str | Column) -> Column:
    """SHA-256, in lower-case hex, of the text with every run of white space as one space."""
    return F.sha2(plain_spaces(text), 256)


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, hash, text_sha256) of every row, written once."""
    text = plain_spaces(F.col(text_col))
    keys = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    return materialize(keys.select("id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")))


def prefix(hash_: str | Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(hash_, 64 - bits).cast("int") if bits else F.lit(0)


def directory(counts: dict[int, int], capacity: int) -> tuple[int, list[int]]:
    """(bits, bucket of each prefix) such that a bucket holds ``capacity`` entries, or one longest prefix.

    ``counts`` has the number of entries for each prefix of ``MOST_BITS``
    bits. The directory starts as one prefix and doubles as long as a bucket
    is overfull; the two halves of a bucket that is not share it.
    """
    load = [0] * (1 << MOST_BITS)
    for p, n in counts.items():
        load[p] = n
    levels = [load]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([below[i] + below[i + 1] for i in range(0, len(below), 2)])
    levels.reverse()
    if levels[0][0] <= capacity:
        return 1, [0, 0]
    bits, owner = 0, [(0, 0)]
    while bits < MOST_BITS and any(depth == bits and levels[depth][p] > capacity for depth, p in owner):
        bits += 1
        split = []
        for at, (depth, p) in enumerate(x for x in owner for _ in range(2)):
            split.append((bits, at) if depth == bits - 1 and levels[depth][p] > capacity else (depth, p))
        owner = split
    number = {b: i for i, b in enumerate(dict.fromkeys(owner))}
    return bits, [number[b] for b in owner]


def _merged(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies that lie near each other as one row, so that a text which very many rows share is sent a few times only."""
    for f in frames:
        for start in range(0, len(f), MERGED_ROWS):
            found: dict[tuple, tuple[int, int]] = {}
            for bucket, hash_, text, id_, n in f.iloc[start : start + MERGED_ROWS].itertuples(index=False):
                least, count = found.get((bucket, hash_, text), (NO_ID, 0))
                found[bucket, hash_, text] = min(least, id_), count + n
            yield pd.DataFrame([(*key, *value) for key, value in found.items()], columns=f.columns)


def _chained(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One entry for each different text of a stream in order of hashes."""
    at: tuple | None = None
    chain: dict[bytes, tuple[int, int]] = {}

    def entries() -> list[tuple]:
        return [(*at, i, hashlib.sha256(text).hexdigest(), *chain[text]) for i, text in enumerate(sorted(chain))]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["bucket", "hash", "chain", "text_sha256", "keep_id", "group_size"])

    for f in frames:
        done = []
        for bucket, hash_, text, id_, n in f.itertuples(index=False):
            if at != (bucket, hash_):
                done += entries() if chain else []
                at, chain = (bucket, hash_), {}
            least, count = chain.get(text, (NO_ID, 0))
            chain[text] = min(least, id_), count + n
        yield frame(done)
    if chain:
        yield frame(entries())


def write_index(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 20_000,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Write the index of all texts of ``docs`` below ``folder``, which must not exist, and return its entries.

    An entry has ``hash``, ``chain`` (its place among entries of that hash),
    ``text_sha256``, ``keep_id`` (the smallest id with the text, null if none
    has an id) and ``group_size``. Ids are whole numbers. Copies are merged
    where they are read, so a text that a third of all rows share costs its
    owner no more than others. ``keys`` are the ``text_keys`` of ``docs``, if
    they are at hand.
    """
    spark = docs.sparkSession
    keys = text_keys(docs, id_col, text_col) if keys is None else keys
    counts = keys.select("hash").distinct().groupBy(prefix("hash", MOST_BITS).alias("prefix")).count().collect()
    bits, buckets = directory({r["prefix"]: r["count"] for r in counts}, capacity)
    rows = spark.createDataFrame(list(enumerate(buckets)), "prefix int, bucket int")
    rows.coalesce(1).write.parquet(f"{folder}/directory")
    texts = docs.select(plain_spaces(F.col(text_col)).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"))
    (
        texts.withColumn("hash", F.xxhash64("text"))
        .withColumn("prefix", prefix("hash", bits))
        .join(F.broadcast(rows), "prefix")
        .select("bucket", "hash", F.col("text").cast("binary"), "id", F.lit(1).cast("long").alias("n"))
        .mapInPandas(_merged, "bucket int, hash long, text binary, id long, n long")
        .repartition(max(buckets) + 1, "bucket")
        .sortWithinPartitions("bucket", "hash")
        .mapInPandas(_chained, ENTRIES)
        .withColumn("keep_id", F.when(F.col("keep_id") != NO_ID, F.col("keep_id")))
        .write.partitionBy("bucket")
        .parquet(f"{folder}/buckets")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of an index, of which there may be none, with the bucket of each."""
    return spark.read.schema(ENTRIES).parquet(f"{folder}/buckets")


def look_up(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", keys: DataFrame | None = None
) -> DataFrame:
    """One row for each row of ``docs``: id, ``text_sha256`` and the index entry with its text, else nulls.

    The directory names the bucket in which a text must be; buckets that no
    text leads to are not read.
    """
    keys = text_keys(docs, id_col, text_col) if keys is None else keys
    rows = docs.sparkSession.read.parquet(f"{folder}/directory")
    placed = keys.withColumn("prefix", prefix("hash", rows.count().bit_length() - 1)).join(F.broadcast(rows), "prefix").drop("prefix")
    return placed.join(read_index(docs.sparkSession, folder), ["bucket", "hash", "text_sha256"], "left")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after every run of ASCII white
    space has become one space; null counts as empty. Of equal texts the row
    with the smallest id is kept. Of repeated rows with that id, or of rows
    that all lack an id, one is kept. Other columns are ignored.
    """
    folder = fresh_dir(docs.sparkSession, "exact-index")
    keys = text_keys(docs, id_col, text_col)
    write_index(docs, folder, id_col, text_col, keys=keys)
    found = look_up(docs, folder, keys=keys)
    least = found.where(F.col("id").eqNullSafe(F.col("keep_id")))
    one = Window.partitionBy("id", "text_sha256").orderBy("hash")
    first = least.withColumn("kept", F.row_number().over(one) == 1)
    rest = found.where(~F.col("id").eqNullSafe(F.col("keep_id"))).withColumn("kept", F.lit(False))
    return first.unionByName(rest).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")


def exact_duplicates_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of the ``documents`` table repeat the text of another."""
    return exact_duplicates(load_table(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY t ORDER BY doc_id) = 1 AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""
