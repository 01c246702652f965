"""Encoding whole texts as token ids with the tokenizers library."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern by which byte-level BPE cuts a text into pieces, with runs that
# never give a character back, and the printable character that stands for
# each byte in its vocabulary.
_PIECES = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, read where the job starts, so that tasks need no access to the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes whole texts as the tokenizer with this definition does.

    Byte-level BPE is left to tiktoken, which merges the same pairs in the same
    order several times faster; its tokens are numbered by merge, so their
    ids are looked up afterwards. A text with the string of a special token
    goes to the tokenizer itself, and so does every text if the tokenizer is
    of another kind.
    """

    def __init__(self, definition: str):
        self.definition = definition
        kind = json.loads(definition)
        self.special = [t["content"] for t in kind.get("added_tokens", [])]
        self.merges, self.ids = _merges(kind)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.merges is None or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return self.ids[self.merges.encode_to_numpy(text)].tobytes()


def _merges(kind: dict):
    """A tiktoken encoding with the merges of a byte-level BPE definition, and the id of each of its tokens.

    (None, None) for definitions of another kind, or with two merges that make the same token.
    """
    cut, model = kind.get("pre_tokenizer") or {}, kind["model"]
    plain = not (kind.get("normalizer") or model.get("dropout") or model.get("ignore_merges"))
    by_bytes = (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) == ("ByteLevel", False, True)
    if model.get("type") != "BPE" or not (plain and by_bytes):
        return None, None
    import tiktoken

    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    tokens = [*_BYTES.values(), *("".join(p) for p in pairs)]
    byte_of = {c: b for b, c in _BYTES.items()}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for i, t in enumerate(tokens)}
    if len(ranks) != len(tokens):
        return None, None
    ids = np.array([model["vocab"][t] for t in tokens], "<u4")
    return tiktoken.Encoding("merges", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}), ids


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """An encoder that later tasks of the same worker find ready for use."""
    return Encoder(definition)


def token_count(text: str | Column, definition: str) -> Column:
    """Number of token ids of a text; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(definition).encode
        for texts in batches:
            yield pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    return count(text)
