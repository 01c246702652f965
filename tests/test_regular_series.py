"""Magnitudes on a regular time grid, against the same in SQL."""

from comparison import assert_same, duck_for
from tremor.plans import magnitude


def test_regular_series_matches_sql(spark, any_dir):
    got = magnitude.regular_magnitude_series(spark, any_dir)
    assert_same(got, duck_for(any_dir), magnitude.REGULAR_MAGNITUDE_SERIES_SQL)


def test_only_short_gaps_are_bridged(spark, tmp_path):
    """Readings made up for the test: gaps of 30 s and of 70 s."""
    rows = [(1, "0", "a", 1.0, 0.0, 0.0), (2, "30000", "a", 4.0, 0.0, 0.0), (3, "100000", "a", 9.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "seq long, time string, pid string, x float, y float, z float")
    df.write.parquet(str(tmp_path / "accel_readings.parquet"))
    got = magnitude.regular_magnitude_series(spark, str(tmp_path)).orderBy("slot_start").collect()
    assert [(r.n, round(r.mag, 9)) for r in got] == [(1, 1.0), (0, 2.0), (0, 3.0), (1, 4.0), (1, 9.0)]
