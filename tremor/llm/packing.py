"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: documents are placed from the longest to the
shortest, each into the open sequence it fills best. Where none has room, the
sequence length that costs least for what it can still take in is opened. In
the end every sequence shrinks to the shortest length that holds its content.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.encoding import default_tokenizer, token_count, tokenizer_json
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

LENGTHS = (512, 1024, 2048, 4096, 8192)

# Pieces that one task packs together; more would hardly fill sequences better.
GROUP = 20_000


def cost(length: int) -> float:
    """Relative cost of training on a sequence: linear, plus attention's quadratic part and a fixed one."""
    return length * (1 + length / 32768) + 64


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the length of each sequence. No size may exceed the largest length."""
    lengths = sorted(lengths)
    sizes = np.asarray(sizes, np.int64)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open sequences by what is left in them
    rooms = 0  # a bit for each amount of room that some sequence has
    left, least = int(sizes.sum()), int(sizes.min()) if len(sizes) else 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            at = room[space].pop()
            if not room[space]:
                rooms ^= 1 << space
        else:
            fill = {c: size if c - size < least else min(c, left) for c in lengths if c >= size}
            space = min(fill, key=lambda c: cost(c) / max(fill[c], 1))
            at = len(used)
            used.append(0)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        left -= size
        if space > size:
            room[space - size].append(at)
            rooms |= 1 << (space - size)
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def pack_documents(
    docs: DataFrame,
    definition: str,
    lengths: Sequence[int] = LENGTHS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each piece of a document: where in which training sequence its tokens stand.

    Columns: the id, ``piece`` (from 0), ``piece_start`` and ``n_tokens`` (the
    part of the document's tokens it holds, an end token included), then
    ``sequence_id``, ``sequence_length`` and ``offset``. A document longer than
    the largest length is cut into pieces of that length and a rest; others
    stay whole. Null and empty texts consist of their end token. Repeated rows
    and rows without an id are packed like others.
    """
    longest = max(lengths)
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), (token_count(F.col(text_col), definition) + 1).alias("tokens")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.ceil(F.col("tokens") / longest).cast("int") - 1)))
    pieces = pieces.select(
        "id",
        "row",
        "piece",
        (F.col("piece").cast("long") * longest).alias("piece_start"),
        F.least(F.lit(longest), F.col("tokens") - F.col("piece").cast("long") * longest).alias("n_tokens"),
    )
    groups = max(1, -(-pieces.count() // GROUP))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["row", "piece"], ignore_index=True)
        bins, offsets, sizes = pack(group["n_tokens"].to_numpy(), lengths)
        return group.assign(sequence_id=group["part"] * (1 << 32) + bins, sequence_length=sizes[bins], offset=offsets)[
            ["id", "piece", "piece_start", "n_tokens", "sequence_id", "sequence_length", "offset"]
        ]

    schema = (
        f"id {docs.schema[id_col].dataType.simpleString()}, piece int, piece_start long, n_tokens long, "
        "sequence_id long, sequence_length int, offset int"
    )
    part = F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("part")
    return pieces.select("*", part).groupBy("part").applyInPandas(packed, schema).withColumnRenamed("id", id_col)


def pack_documents_of_table(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All rows of the ``documents`` table in sequences of 512 to 8,192 tokens."""
    return pack_documents(load_table(spark, folder, "documents"), tokenizer_json(tokenizer or default_tokenizer()))
