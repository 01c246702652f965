"""Participants with alike movement, against the correlation of every pair."""

from collections import defaultdict

import numpy as np
import pytest

from comparison import duck_for
from tremor.plans import likeness

PROFILES = r"""
SELECT pid, t // 600000, avg(least(mag, 10)) FROM (
  SELECT pid, CAST(time AS BIGINT) AS t, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS mag
  FROM accel_readings WHERE pid IS NOT NULL AND regexp_full_match(time, '[0-9]{1,15}')
) WHERE isfinite(mag) GROUP BY ALL
"""


def expected(profiles, best, least):
    out = {}
    for pid, mine in profiles.items():
        found = []
        for other, theirs in profiles.items():
            common = sorted(mine.keys() & theirs.keys())
            p, q = ([side[k] for k in common] for side in (mine, theirs))
            if other != pid and len(common) >= least and len(set(p)) > 1 and len(set(q)) > 1:
                found.append((-round(np.corrcoef(p, q)[0, 1], 10), other, len(common)))
        for rank, (minus, other, n) in enumerate(sorted(found)[:best], 1):
            out[pid, rank] = (other, -minus, n)
    return out


@pytest.mark.parametrize("group", [7, 1000])
def test_alike_participants(spark, any_dir, monkeypatch, group):
    monkeypatch.setattr(likeness, "GROUP", group)
    profiles = defaultdict(dict)
    for pid, block, level in duck_for(any_dir).sql(PROFILES).fetchall():
        profiles[pid][block] = level
    got = {(r.pid, r["rank"]): (r.other_pid, round(r.likeness, 10), r.n_blocks) for r in likeness.alike_participants(spark, any_dir).collect()}
    assert got == expected(profiles, 3, 30)


def test_constant_profiles_have_no_likeness(monkeypatch):
    """Made-up profiles: equal ones, one constant where it meets the others, and few common blocks."""
    import pandas as pd

    monkeypatch.setattr(likeness, "COLUMNS", 4)
    rows = [(range(10), np.arange(10.0)), (range(10), np.arange(10.0) * 2 + 1), (range(10), np.full(10, 0.1)), (range(8, 30), np.arange(22.0))]
    frame = pd.DataFrame({"blocks": [np.array(b) for b, _ in rows], "levels": [v for _, v in rows]})
    r, n = likeness.correlations(frame, frame, 5)
    assert r[0, 1] == r[0, 0] == 1 and np.isnan(r[2]).all() and np.isnan(r[0, 3]) and n[0, 3] == 2
