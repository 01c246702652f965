"""Minute features, level shifts, plot series and stored quantiles, against brute force over all readings."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from comparison import assert_same, duck_for
from tremor.plans import activity, condensed

USABLE = r"""
SELECT pid, t, mag, x::DOUBLE, y::DOUBLE, z::DOUBLE FROM (
  SELECT *, CAST(time AS BIGINT) AS t, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS mag
  FROM accel_readings WHERE pid IS NOT NULL AND regexp_full_match(time, '[0-9]{1,15}')
) WHERE isfinite(mag)
"""


def per_minute(folder):
    minutes = defaultdict(list)
    for pid, t, *rest in duck_for(folder).sql(USABLE).fetchall():
        minutes[pid, t - t % 60_000].append((t % 60_000, *rest))
    return minutes


def least_cost(values, price):
    """The cost of the best cut, over all places where the last stretch may begin."""
    values = np.asarray(values, float)
    best = np.zeros(len(values) + 1)
    for n in range(1, len(values) + 1):
        size = np.arange(1, n + 1)
        back = values[n - 1 :: -1] if n < len(values) else values[::-1]
        apart = np.cumsum(back**2) - np.cumsum(back) ** 2 / size
        best[n] = (best[n - size] + apart).min() + price
    return best[-1]


@pytest.mark.parametrize("price", [0.0, 0.1, 5.0, 1e9])
def test_stretches_cost_least(price):
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 30, 90):
        values = np.repeat(rng.normal(size=n), 3)[:n] * 3 + rng.normal(size=n) * rng.choice([0, 0.2])
        first = activity.stretches(values, price)
        cost = sum(price + np.var(s) * len(s) for s in np.split(values, first[1:]) if len(s))
        assert cost == pytest.approx(least_cost(values, price), abs=1e-9)


def test_level_shifts_cover_all_minutes_at_least_cost(spark, any_dir):
    levels = defaultdict(list)
    for (pid, at), rows in sorted(per_minute(any_dir).items()):
        levels[pid].append((at, sum(min(r[1], 10.0) for r in rows) / len(rows)))
    found = defaultdict(list)
    for r in activity.activity_level_shifts(spark, any_dir).collect():
        found[r.pid].append((r.start_minute, r.end_minute, r.n_minutes, r.level))
    assert found.keys() == levels.keys()
    for pid, minutes in levels.items():
        cost, rest = 0.0, minutes
        for start, end, n, level in sorted(found[pid]):
            part, rest = rest[:n], rest[n:]
            values = [v for _, v in part]
            assert (ms_of(start), ms_of(end)) == (part[0][0], part[-1][0])
            assert level == pytest.approx(sum(values) / n)
            cost += 0.1 + sum((v - level) ** 2 for v in values)
        assert not rest and cost == pytest.approx(least_cost([v for _, v in minutes], 0.1), abs=1e-6)


def ms_of(instant):
    return (instant.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)


def dominant(rows):
    t, mag = np.array([r[:2] for r in rows]).T
    frequency = np.arange(1, 101) / 10
    powers = np.abs((mag - mag.mean()) @ np.exp(-2j * np.pi * frequency * t[:, None] / 1000)) ** 2
    return frequency[np.flatnonzero(powers >= 0.999999 * powers.max())[0]]


def test_movement_features(spark, any_dir):
    minutes = per_minute(any_dir)
    rows = activity.movement_features(spark, any_dir).collect()
    assert len(rows) == len(minutes)
    for r in rows:
        want = minutes[r.pid, ms_of(r.minute_start)]
        mags = [m for _, m, *_ in want]
        assert r.n == len(want)
        assert [r.mean_mag, r.mean_x, r.mean_y, r.mean_z] == pytest.approx([sum(c) / len(want) for c in list(zip(*want))[1:]], rel=1e-9, abs=1e-9)
        assert r.sd_mag == pytest.approx(np.std(mags) if len(set(mags)) > 1 else 0, rel=1e-9, abs=1e-12)
        assert r.freq_hz == (dominant(want) if len(set(mags)) > 1 else None)


def test_frequency_of_long_and_short_series():
    """A made-up movement at 2.5 Hz next to one at 0.7 Hz and a still one, longer than what is handled at once."""
    t = np.arange(0, 60_000, 2)
    series = [np.sin(2 * np.pi * f * t / 1000) + 5 for f in (2.5, 0.7)] + [np.ones(len(t))]
    first = np.arange(3) * len(t)
    sd, freq = activity.variation(np.tile(t, 3), np.concatenate(series), np.ones(3 * len(t), np.int64), first)
    assert freq[:2].tolist() == [2.5, 0.7] and np.isnan(freq[2])
    assert sd == pytest.approx([0.5**0.5, 0.5**0.5, 0])


def test_plot_series(spark, any_dir):
    assert_same(condensed.plot_series(spark, any_dir), duck_for(any_dir), condensed.PLOT_SERIES_SQL)


def test_quantiles_of_ranges(spark, any_dir):
    bounds = {0: (0, 10**15), 1: (1776459600000, 1776461400000), 2: (1776466020000, 1776481680000)}
    mags = defaultdict(list)
    for (pid, at), rows in per_minute(any_dir).items():
        for number, (start, end) in bounds.items():
            if start <= at < end:
                mags[number, pid] += [r[1] for r in rows]
    rows = condensed.magnitude_quantiles_any_range(spark, any_dir).collect()
    assert {(r.range_no, r.pid): r.n_mag for r in rows} == {k: len(v) for k, v in mags.items()}
    for r in rows:
        ordered = np.sort(mags[r.range_no, r.pid])
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            low, high = np.searchsorted(ordered, got, "left") + 1, np.searchsorted(ordered, got, "right")
            assert low <= high, "not a reading's magnitude"
            rank = math.ceil(q * r.n_mag)
            assert max(low - rank, rank - high, 0) <= 0.01 * r.n_mag
