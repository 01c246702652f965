"""Column expressions that parse one raw CSV line of a readings file.

A line holds the fields time, pid, x, y, z separated by commas; a field in
double quotes may hold commas, and a doubled quote inside it stands for one
quote. Fields bind by position to the declared schema: missing fields are
null and extra fields are ignored. An axis field that is empty or not a
number gives null; a number is rounded to the nearest FLOAT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremor.functions.readings import HEADER_LINE

# A comma and the field after it. Only a quote right after the comma opens a
# quoted field, and only one right before the next comma closes it.
QUOTED_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

# A number: decimal or scientific notation with an optional ASCII sign, or NaN
# and Infinity (with an optional sign).
NUMBER = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\z"

FIELD_NAMES = ("time", "pid", "x", "y", "z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(line: str | Column) -> Column:
    return _col(line) == F.lit(HEADER_LINE)


def is_blank(line: str | Column) -> Column:
    return _col(line) == F.lit("")


def is_data(line: str | Column) -> Column:
    """Every line but an empty one and an exact header line is a data line."""
    return ~is_blank(line) & ~is_header(line)


def raw_fields(line: str | Column) -> Column:
    """The line's fields as written, quotes included, split at commas outside quotes.

    The quote-aware pattern is used only for the (rare) lines that hold a
    quote. A quote inside an unquoted field is part of its text.
    """
    c = _col(line)
    return F.when(c.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(QUOTED_FIELD), 1)).otherwise(F.split(c, ",", -1))


def unquoted(field: Column) -> Column:
    """A field's text: surrounding double quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"\z', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field(fields: Column, i: int) -> Column:
    """The i-th (0-based) field's text, or null when the line has fewer fields."""
    return unquoted(F.get(fields, i))


def axis_value(text: Column) -> Column:
    """An axis field as FLOAT: null if empty or not a number."""
    return F.when(text.rlike(NUMBER), text.cast("float"))


def bad_axis(text: Column) -> Column:
    """True for a non-empty axis field that is not a number."""
    return F.coalesce((text != F.lit("")) & ~text.rlike(NUMBER), F.lit(False))


def parsed_columns(fields: str | Column) -> dict[str, Column]:
    """time, pid, x, y, z and the corrupt flag of a data line, from its ``raw_fields``."""
    fs = _col(fields)
    texts = [field(fs, i) for i in range(5)]
    corrupt = (F.size(fs) != 5) | bad_axis(texts[2]) | bad_axis(texts[3]) | bad_axis(texts[4])
    return {
        "time": texts[0],
        "pid": texts[1],
        "x": axis_value(texts[2]),
        "y": axis_value(texts[3]),
        "z": axis_value(texts[4]),
        "corrupt": corrupt,
    }
