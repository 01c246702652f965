"""How participants moved from minute to minute: features, and when their level of activity shifted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import AXES, MINUTE_MS, floor_to, ms_to_timestamp, usable_magnitudes, widened
from tremor.sources.tables import readings

# Magnitudes above this count as this much in a minute's level, so that single jolts don't decide it.
HIGHEST_LEVEL = 10.0

# Dominant frequencies are told apart in steps of 0.1 Hz up to 10 Hz. A power counts as the greatest from this share of it.
FREQUENCIES = 100
NEAR_GREATEST = 0.999999

# Values of exp(-2 pi i k / 10,000). With times in whole milliseconds and
# frequencies in tenths of a hertz, no other phases occur.
_PHASES = np.exp(-2j * np.pi * np.arange(10_000) / 10_000)

# Readings whose phases are held at once, for all frequencies.
_ROWS_AT_ONCE = 20_000


def levels(df: DataFrame, unit_ms: int = MINUTE_MS) -> DataFrame:
    """(pid, start_ms, level): the mean magnitude of each participant in each unit of time that has readings.

    A reading without an id, a usable time or a finite magnitude doesn't
    count. Times are epoch milliseconds.
    """
    usable = usable_magnitudes(df).where("pid is not null")
    return usable.groupBy("pid", floor_to("t", unit_ms).alias("start_ms")).agg(
        F.avg(F.least("mag", F.lit(HIGHEST_LEVEL))).alias("level")
    )


def stretches(values: np.ndarray, price: float) -> np.ndarray:
    """Where each stretch of steady values begins, such that all stretches together cost least.

    A stretch costs ``price`` plus its squared distances from its mean. The
    best way to cut the first n values follows from those of fewer. A
    beginning that is already dearer than the best cut by more than a new
    stretch costs can never be part of a better one, and is dropped.
    """
    x = values - values.mean() if len(values) else values
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    best, came_from = np.zeros(len(x) + 1), np.zeros(len(x) + 1, np.int64)
    open_ = np.zeros(1, np.int64)
    for n in range(1, len(x) + 1):
        apart = squares[n] - squares[open_] - (sums[n] - sums[open_]) ** 2 / (n - open_)
        cost = best[open_] + np.maximum(apart, 0.0)
        at = int(cost.argmin())
        best[n], came_from[n] = cost[at] + price, open_[at]
        open_ = np.append(open_[cost <= best[n]], n)
    starts, n = [], len(x)
    while n:
        n = int(came_from[n])
        starts.append(n)
    return np.array(starts[::-1], np.int64)


def activity_level_shifts(spark: SparkSession, folder: str, price: float = 0.1) -> DataFrame:
    """Stretches of minutes in which a participant's level stayed steady, with their mean level.

    A higher ``price`` gives fewer, longer stretches. One task handles the
    minutes of a participant: their number grows with the time recorded, not
    with the readings.
    """

    def cut(minutes: pd.DataFrame) -> pd.DataFrame:
        minutes = minutes.sort_values("start_ms")
        at, level = minutes["start_ms"].to_numpy(), minutes["level"].to_numpy()
        first = stretches(level, price)
        n = np.diff(np.append(first, len(level)))
        return pd.DataFrame(
            {"pid": minutes["pid"].iloc[0], "first": at[first], "last": at[first + n - 1], "n": n, "level": np.add.reduceat(level, first) / n}
        )

    found = levels(readings(spark, folder)).groupBy("pid").applyInPandas(cut, "pid string, first long, last long, n long, level double")
    return found.select(
        "pid",
        ms_to_timestamp("first").alias("start_minute"),
        ms_to_timestamp("last").alias("end_minute"),
        F.col("n").alias("n_minutes"),
        "level",
    )


def variation(offsets: np.ndarray, mags: np.ndarray, times: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standard deviation and dominant frequency of several series that stand one after the other.

    ``first`` has the place where each begins. A reading has its offset in
    whole milliseconds, its magnitude and the number of times it occurs. A
    series whose magnitudes are all equal has no frequency (NaN).
    """
    n = np.add.reduceat(times, first)
    series = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(mags))))
    away = mags - (np.add.reduceat(times * mags, first) / n)[series]
    flat = np.maximum.reduceat(mags, first) == np.minimum.reduceat(mags, first)
    sd = np.where(flat, 0.0, np.sqrt(np.add.reduceat(times * away * away, first) / n))
    sums = np.zeros((len(first), FREQUENCIES), complex)
    steps = np.arange(1, FREQUENCIES + 1)
    for at in range(0, len(mags), _ROWS_AT_ONCE):
        some = slice(at, at + _ROWS_AT_ONCE)
        waves = _PHASES[offsets[some, None] * steps % len(_PHASES)] * (times[some] * away[some])[:, None]
        begins = np.flatnonzero(np.diff(series[some], prepend=-1))
        sums[series[some][begins]] += np.add.reduceat(waves, begins)
    power = sums.real**2 + sums.imag**2
    lowest = (power >= NEAR_GREATEST * power.max(1, keepdims=True)).argmax(1)
    return sd, np.where(flat, np.nan, steps[lowest] / 10)


def movement_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per participant and minute: posture, strength, variation and dominant frequency of the movement.

    Readings that were sent several times are counted as often, but collapse
    to one row before they are moved. What is left of a minute is bounded by
    what a device can measure, and travels as one row to a vectorised
    function that handles many minutes at once.
    """

    @F.pandas_udf("sd double, freq double")
    def vary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for offsets, mags, times in batches:
            first = np.cumsum([0, *offsets.str.len()])[:-1]
            sd, freq = variation(*(np.concatenate(c.to_list()) for c in (offsets, mags, times)), first)
            yield pd.DataFrame({"sd": sd, "freq": freq})

    usable = usable_magnitudes(readings(spark, folder)).where("pid is not null")
    different = usable.groupBy("pid", "t", *AXES, "mag").agg(F.count("*").alias("times"))
    minutes = different.groupBy("pid", floor_to("t", MINUTE_MS).alias("start_ms")).agg(
        F.sum("times").alias("n"),
        *((F.sum(widened(c) * F.col("times")) / F.sum("times")).alias(f"mean_{c}") for c in (*AXES, "mag")),
        F.collect_list(F.struct(F.pmod("t", F.lit(MINUTE_MS)).alias("offset"), "mag", "times")).alias("series"),
    )
    varied = minutes.withColumn("v", vary("series.offset", "series.mag", "series.times"))
    return varied.select(
        "pid",
        ms_to_timestamp("start_ms").alias("minute_start"),
        "n",
        *(f"mean_{c}" for c in (*AXES, "mag")),
        F.col("v.sd").alias("sd_mag"),
        F.nanvl("v.freq", F.lit(None).cast("double")).alias("freq_hz"),
    )
