"""Fill-in-the-middle training texts.

A document is cut into prefix, middle and suffix, and its parts are put in an
order that asks a model for the middle once it has seen the rest. The text
stays in one buffer: the marks are inserted at the cuts, then two neighbouring
segments trade places by three reversals. The marks tell the parts of an output
apart, which gives the document back.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.sources.tables import load_table

# Before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

# Of 100 documents with a middle, so many have their suffix first.
SUFFIX_FIRST = 80

# For each byte, whether it is ASCII white space.
IS_SPACE = bytes(code == 32 or 9 <= code <= 13 for code in range(256))

# In UTF-8, the bytes of a character after its first.
CONTINUATION = bytes(range(0x80, 0xC0))


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the segments ``start`` to ``cut`` and ``cut`` to ``end`` trade places within the buffer."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1].copy()


def token_ends(text: bytes) -> np.ndarray:
    """Where each token of a text ends, in bytes, after a 0 for the text's start.

    A token is a word with the ASCII white space before it; white space at the
    very end is one by itself.
    """
    space = np.frombuffer(text.translate(IS_SPACE), np.bool_)
    ends = np.flatnonzero(space[1:] > space[:-1]) + 1
    return np.concatenate([[0], ends, [len(text)]]) if text else np.zeros(1, np.int64)


def draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers of 32 bits that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return struct.unpack_from(">4I", digest)


def rearrange(text: bytes, cuts: tuple[int, int], suffix_first: bool, marks: Sequence[bytes]) -> bytes:
    """The text with its suffix moved before the middle, or to the very front."""
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    for at, mark in ((cuts[1], suffix), (cuts[0], middle), (0, prefix)):
        buffer[at:at] = mark
    middle_at = cuts[0] + len(prefix)
    suffix_at = cuts[1] + len(prefix) + len(middle)
    exchange(buffer, 0 if suffix_first else middle_at, suffix_at, len(buffer))
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return len(text.translate(None, CONTINUATION))


def fill_in_middle(
    docs: DataFrame,
    share: int = 50,
    suffix_first: int = SUFFIX_FIRST,
    seed: int = 42,
    marks: Sequence[str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of 100 documents about ``share`` are rearranged, and of 100 of those
    ``suffix_first`` have the form ``spm`` (suffix, prefix, middle); the others
    have ``psm``. The two cuts fall between any of the ``n`` tokens, which
    are words with the white space before them. What is drawn depends only on
    ``seed`` and the id, so a rerun gives the same texts.

    The form is ``plain`` for all other documents, for empty texts and for
    texts that already hold a mark; their output is the text and the lengths
    are null. Null texts count as empty, a missing id as an empty one.
    Repeated rows are treated alike, other columns are ignored.
    """
    if len(set(marks)) != 3 or any(not m or any(m[0] in other[1:] for other in marks) for m in marks):
        raise ValueError("marks must be three different texts whose first characters occur nowhere else in them")
    coded = [m.encode() for m in marks]

    def form_of(text: bytes, chance: int, order: int) -> str:
        if not text or chance % 100 >= share or any(m in text for m in coded):
            return "plain"
        return "spm" if order % 100 < suffix_first else "psm"

    def arranged(doc_id: object, text: bytes) -> tuple:
        first, second, chance, order = draws(seed, doc_id)
        ends = token_ends(text)
        n = len(ends) - 1
        form = form_of(text, chance, order)
        if form == "plain":
            return n, form, None, None, None
        a, b = sorted((first % (n + 1), second % (n + 1)))
        cuts = int(ends[a]), int(ends[b])
        output = rearrange(text, cuts, form == "spm", coded)
        return n, form, _characters(text[: cuts[0]]), _characters(text[cuts[0] : cuts[1]]), output

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def arrange(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = [arranged(i, t) for i, t in zip(ids, texts, strict=True)]
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    made = docs.select(F.col(id_col), text.alias("__text"), arrange(F.col(id_col).cast("string"), text).alias("made"))
    # Plain texts stay where they are: only rearranged ones come back from Python.
    output = F.coalesce("made.output", "__text").cast("string").alias("output")
    return made.select(id_col, "made.n", "made.form", "made.prefix_chars", "made.middle_chars", output)


def restored(output: str | Column, form: str | Column, marks: Sequence[str] = MARKS) -> Column:
    """The document's text, rebuilt from an output of ``fill_in_middle`` and its form.

    An output holds each mark once. Column functions take it apart: a second
    Python function behind the first, in the same tasks, would pass every text
    through two workers, which can end up waiting for each other.
    """
    prefix, suffix, middle = marks
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form

    def part(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    last = F.substring_index(output, middle, -1)
    suffix_first = F.concat(part(prefix, middle), last, part(suffix, prefix))
    prefix_first = F.concat(part(prefix, suffix), last, part(suffix, middle))
    return F.when(form == "plain", output).when(form == "spm", suffix_first).otherwise(prefix_first)


def infilling_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all rows of ``documents`` rearranged, and of the texts rebuilt from that."""
    made = fill_in_middle(load_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
