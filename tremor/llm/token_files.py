"""Files of token ids that give back single documents without being read whole.

A file is a row of independent zstandard frames, each with the ids of whole
documents, followed by a seek table: for every frame its place, its length,
the checksum of its content and the range of documents in it. A reader
fetches the table from the file's end and decompresses only the frames it
needs. The table stands in a skippable frame, so that any zstandard tool
decompresses the file to the bare ids and document headers.

Content of a frame: the number of documents (unsigned 64-bit), their ids and
their lengths in tokens (64-bit each), then all token ids (unsigned 32-bit);
everything is little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.encoding import default_tokenizer, encoder, tokenizer_json
from tremor.llm.running import with_running_total
from tremor.llm.storage import existing_file, new_file, spread
from tremor.sources.tables import load_table
from tremor.sources.workspace import fresh_dir, materialize

# Token ids after which a frame is closed.
FRAME_TOKENS = 1 << 18

# Stands for a null document id in a file.
NO_ID = -(2**63)

_SKIPPABLE = 0x184D2A5E
_MAGIC = b"TOKSEEK1"
SEEK_ENTRY = np.dtype(
    [("at", "<u8"), ("bytes", "<u8"), ("crc32", "<u4"), ("documents", "<u4"), ("tokens", "<u8"), ("first", "<i8"), ("last", "<i8")]
)


class TokenWriter:
    """Writes documents to a stream; ``close`` adds the seek table and returns it."""

    def __init__(self, out, frame_tokens: int = FRAME_TOKENS):
        self.out, self.frame_tokens = out, frame_tokens
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.ids: list[int] = []
        self.tokens: list[bytes] = []
        self.held = self.at = 0
        self.table: list[tuple] = []

    def add(self, doc_id: int, tokens: bytes) -> None:
        self.ids.append(doc_id)
        self.tokens.append(tokens)
        self.held += len(tokens) // 4
        if self.held >= self.frame_tokens:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.ids:
            return
        lengths = np.array([len(t) // 4 for t in self.tokens], "<i8")
        content = b"".join([struct.pack("<Q", len(self.ids)), np.array(self.ids, "<i8").tobytes(), lengths.tobytes(), *self.tokens])
        frame = self.compressor.compress(content)
        self.out.write(frame)
        self.table.append((self.at, len(frame), zlib.crc32(content), len(self.ids), self.held, self.ids[0], self.ids[-1]))
        self.at += len(frame)
        self.ids, self.tokens, self.held = [], [], 0

    def close(self) -> np.ndarray:
        self.end_frame()
        table = np.array(self.table, SEEK_ENTRY)
        body = table.tobytes() + struct.pack("<Q", len(table)) + _MAGIC
        self.out.write(struct.pack("<II", _SKIPPABLE, len(body)) + body)
        return table


def seek_table(f) -> np.ndarray:
    """The seek table at the end of an open file."""
    size = f.size()
    f.seek(size - 16)
    count, magic = struct.unpack("<Q8s", f.read(16))
    if magic != _MAGIC:
        raise ValueError("not a token file, or one that was cut short")
    f.seek(size - 16 - count * SEEK_ENTRY.itemsize)
    return np.frombuffer(f.read(count * SEEK_ENTRY.itemsize), SEEK_ENTRY)


def read_frame(f, entry) -> Iterator[tuple[int, bytes]]:
    """(document id, token ids) of one frame, after its checksum was compared."""
    f.seek(int(entry["at"]))
    content = zstandard.ZstdDecompressor().decompress(f.read(int(entry["bytes"])))
    if zlib.crc32(content) != int(entry["crc32"]):
        raise ValueError(f"damaged frame at byte {entry['at']}")
    (n,) = struct.unpack_from("<Q", content)
    ids = np.frombuffer(content, "<i8", n, 8)
    ends = 8 + 16 * n + 4 * np.cumsum(np.frombuffer(content, "<i8", n, 8 + 8 * n))
    start = 8 + 16 * n
    for doc_id, end in zip(ids.tolist(), ends.tolist(), strict=True):
        yield doc_id, content[start:end]
        start = end


def read_document(path: str, doc_id: int) -> list[np.ndarray]:
    """Token ids of every document with this id in a file; only frames that may hold it are decompressed."""
    with existing_file(path) as f:
        table = seek_table(f)
        may = table[(table["first"] <= doc_id) & (table["last"] >= doc_id)]
        return [np.frombuffer(t, "<u4") for entry in may for d, t in read_frame(f, entry) if d == doc_id]


def write_tokens(
    docs: DataFrame,
    folder: str,
    definition: str,
    end_id: int | None = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode all texts into files below ``folder``, in ascending order of ids, and return the table of frames.

    Each row of the result is a frame: ``path``, ``part`` and ``frame`` (its
    place in the order), ``tokens`` and ``start``, the number of tokens in all
    frames before it. ``end_id`` ends every document unless it is null. Null
    texts count as empty, rows without an id come first, and rows that share
    an id follow each other in the order of their texts.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition).encode
        frames = (f for f in frames if len(f))
        first = next(frames, None)
        if first is None:
            return
        with new_file(folder, ".tok.zst") as (path, out):
            writer = TokenWriter(out)
            while first is not None:
                for doc_id, text in zip(first["id"].tolist(), first["text"], strict=True):
                    writer.add(doc_id, encode(text) + end)
                first = next(frames, None)
            table = writer.close()
        yield pd.DataFrame(
            {"path": path, "part": TaskContext.get().partitionId(), "frame": np.arange(len(table)), "tokens": table["tokens"].astype(np.int64)}
        )

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    written = materialize(
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInPandas(write, "path string, part int, frame int, tokens long")
    )
    whole = written.withColumn("all", F.lit(0))
    return with_running_total(whole, "all", F.col("part"), ["frame"], "tokens", "start").drop("all")


def read_tokens(frames: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document, read back from the frames of ``write_tokens``."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, some in batch.groupby("path"):
                with existing_file(path) as f:
                    table = seek_table(f)
                    for number, start in zip(some["frame"], some["start"], strict=True):
                        found = [(d, len(t) // 4, zlib.crc32(t)) for d, t in read_frame(f, table[number])]
                        ids, lengths, sums = (np.array(x, np.int64) for x in zip(*found, strict=True))
                        starts = start + np.cumsum(lengths) - lengths
                        yield pd.DataFrame({"id": ids, "start": starts, "n_tokens": lengths, "ids_crc32": sums})

    read_back = spread(frames, 16, "path", "frame").mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")
    return read_back.withColumn("id", F.when(F.col("id") != NO_ID, F.col("id")))


def token_files_of_table(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all rows of the ``documents`` table, and say where in the files each document's ids stand."""
    definition = tokenizer_json(tokenizer or default_tokenizer())
    frames = write_tokens(load_table(spark, folder, "documents"), fresh_dir(spark, "tokens"), definition)
    return read_tokens(frames).withColumnRenamed("id", "doc_id")
