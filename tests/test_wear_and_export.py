"""Wear time per participant, and the landing folder's export from the command line."""

import pytest

from comparison import assert_same, duck_for
from tremor.plans import quality


def test_wear_time_matches_sql(spark, any_dir):
    assert_same(quality.wear_time_per_key(spark, any_dir), duck_for(any_dir), quality.WEAR_TIME_PER_KEY_SQL)


def test_sessions_that_cross_buckets_are_one(spark):
    """Times made up for the test: steps of 4 in buckets of 10, with one gap of 21."""
    from tremor.operators.ordered import gap_sessions

    times = [*range(0, 40, 4), *range(57, 90, 4)]
    df = spark.createDataFrame([("a", t, 1.0) for t in times + times[:3]], "k string, t long, v double")
    got = gap_sessions(df, "k", "t", 5, width=10, value="v").orderBy("session_no").collect()
    assert [tuple(r) for r in got] == [("a", 0, 0, 36, 13, 13, 1.0, 1.0), ("a", 1, 57, 89, 9, 9, 1.0, 1.0)]
