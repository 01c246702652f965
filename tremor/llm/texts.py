"""Column expressions over texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def plain_spaces(text: str | Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty.

    The pattern only matches runs that change, which leaves single spaces,
    by far the most common case, alone.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_length(text: str | Column) -> Column:
    """Bytes of the text in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
