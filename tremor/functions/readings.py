"""Column expressions over accelerometer readings.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so it stays inside whole-stage code generation and works the
same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")

# Header line of a readings CSV file, in the field order the schema binds.
HEADER_LINE = "time,pid,x,y,z"

# Declared schema of a readings CSV file: fields bind by position.
READING_SCHEMA = "time STRING, pid STRING, x FLOAT, y FLOAT, z FLOAT"

# A device time is usable when it is 1 to 15 ASCII digits; \z anchors at
# the very end, so a trailing line break does not slip through.
TIME_DIGITS = r"^[0-9]{1,15}\z"

MINUTE_MS = 60_000
HOUR_MS = 3_600_000

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widened(c: str | Column) -> Column:
    """The axis as a DOUBLE; a FLOAT widens exactly."""
    return _col(c).cast("double")


def axis_square(c: str | Column) -> Column:
    """Square of one axis, computed in double precision."""
    d = widened(c)
    return d * d


def sum_of_squares(*axes: str | Column) -> Column:
    """x*x + y*y + z*z in double precision, added left to right.

    Null when any axis is null; IEEE rules for NaN and infinities.
    """
    axes = axes or AXES
    total = axis_square(axes[0])
    for a in axes[1:]:
        total = total + axis_square(a)
    return total


def magnitude(*axes: str | Column, method: str = "sqrt") -> Column:
    """Euclidean norm of the axes.

    ``method="sqrt"`` takes a correctly rounded square root; ``"power"``
    raises the sum of squares to the power one half.
    """
    ss = sum_of_squares(*axes)
    if method == "sqrt":
        return F.sqrt(ss)
    if method == "power":
        return F.pow(ss, F.lit(0.5))
    raise ValueError(f"unknown magnitude method {method!r}")


def is_finite(c: str | Column) -> Column:
    """True for a number that is not null, NaN or infinite.

    Spark orders NaN above +Infinity, so one comparison excludes NaN,
    both infinities, and (through three-valued logic) null.
    """
    return F.coalesce(F.abs(_col(c)) < F.lit(INF), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(is_finite(c), _col(c))


def time_ms(c: str | Column = "time") -> Column:
    """Device time in epoch milliseconds, or null unless it is 1-15 ASCII digits."""
    t = _col(c)
    return F.when(t.rlike(TIME_DIGITS), t.cast("bigint"))


def floor_to(ms: str | Column, unit_ms: int) -> Column:
    """Start, in epoch milliseconds, of the unit-long period holding ``ms``."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(unit_ms))


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (UTC instant)."""
    return F.timestamp_millis(_col(ms))


def usable_magnitudes(readings: DataFrame) -> DataFrame:
    """Readings with a usable time ``t`` in epoch milliseconds and a finite magnitude ``mag``; others are left out."""
    return readings.withColumns({"t": time_ms("time"), "mag": magnitude()}).where(F.col("t").isNotNull() & is_finite("mag"))
