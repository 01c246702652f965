import math
import unicodedata

import pytest

from comparison import assert_same
from tremor.functions.readings import magnitude
from tremor.plans import magnitude as mag
from tremor.plans import quality, registry, sinks

CASES = [
    ("filter_key", mag.filter_key, mag.FILTER_KEY_SQL),
    ("derive_column", mag.derive_column, mag.DERIVE_COLUMN_SQL),
    ("project_columns", mag.project_columns, mag.PROJECT_COLUMNS_SQL),
    ("axis_square", mag.squared_axes, mag.AXIS_SQUARE_SQL),
    ("sum_of_squares", mag.squared_sums, mag.SUM_OF_SQUARES_SQL),
    ("magnitude_sqrt", mag.magnitude_sqrt, mag.MAGNITUDE_SQRT_SQL),
    ("magnitude_power", mag.magnitude_power, mag.MAGNITUDE_POWER_SQL),
    ("magnitude_stats_per_key", mag.magnitude_stats_per_key, mag.MAGNITUDE_STATS_PER_KEY_SQL),
    ("magnitude_median_per_key", mag.magnitude_median_per_key, mag.MAGNITUDE_MEDIAN_PER_KEY_SQL),
    ("magnitude_histogram", mag.magnitude_histogram, mag.MAGNITUDE_HISTOGRAM_SQL),
    ("top_magnitudes_per_key", mag.top_magnitudes_per_key, mag.TOP_MAGNITUDES_PER_KEY_SQL),
    ("minute_magnitude", mag.minute_magnitude, mag.MINUTE_MAGNITUDE_SQL),
    ("sliding_window_magnitude", mag.sliding_window_magnitude, mag.SLIDING_WINDOW_MAGNITUDE_SQL),
    ("unregistered_readings", registry.unregistered_readings, registry.UNREGISTERED_READINGS_SQL),
    ("silent_participants", registry.silent_participants, registry.SILENT_PARTICIPANTS_SQL),
    ("readings_per_phone_os", registry.readings_per_phone_os, registry.READINGS_PER_PHONE_OS_SQL),
    ("sampling_rate_per_key", registry.sampling_rate_per_key, registry.SAMPLING_RATE_PER_KEY_SQL),
    ("duplicate_readings", quality.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    ("dedup_readings", quality.dedup_readings, quality.DEDUP_READINGS_SQL),
    ("late_readings", quality.late_readings, quality.LATE_READINGS_SQL),
    ("time_gap_sessions", quality.time_gap_sessions, quality.TIME_GAP_SESSIONS_SQL),
    ("session_magnitude_summary", quality.session_magnitude_summary, quality.SESSION_MAGNITUDE_SUMMARY_SQL),
    ("sink_part_scan", sinks.sink_part_scan, sinks.SINK_PART_SCAN_SQL),
    ("sink_stray_files", sinks.sink_stray_files, sinks.SINK_STRAY_FILES_SQL),
    ("sink_batch_summary", sinks.sink_batch_summary, sinks.SINK_BATCH_SUMMARY_SQL),
    ("sink_unparseable_magnitudes", sinks.sink_unparseable_magnitudes, sinks.SINK_UNPARSEABLE_MAGNITUDES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


MAGNITUDE_TABLE = [
    (3.0, 4.0, 12.0, 13.0),
    (-1.0, -2.0, -2.0, 3.0),
    (0.0, 0.0, 0.0, 0.0),
    (-0.0, 0.0, -0.0, 0.0),
    (0.1, 0.2, 0.3, 0.37416575022665244),
    (3e38, 0.0, 0.0, 3.0000000054977558e38),
    (None, 1.0, 1.0, None),
    (float("nan"), 1.0, 1.0, float("nan")),
    (float("nan"), None, 1.0, None),
    (float("-inf"), 1.0, 1.0, float("inf")),
]


def test_magnitude_edge_values(spark):
    df = spark.createDataFrame([r[:3] for r in MAGNITUDE_TABLE], "x float, y float, z float")
    got = [r[0] for r in df.select(magnitude()).collect()]
    for value, (*_, want) in zip(got, MAGNITUDE_TABLE):
        if want is None:
            assert value is None
        elif math.isnan(want):
            assert math.isnan(value)
        else:
            assert value == want


def test_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {r.pid: r for r in mag.magnitude_quantiles_approx(spark, sf_dir).collect()}
    rows = duck.sql(f"SELECT pid, {mag.FMAG_SQL} AS m FROM accel_readings WHERE pid IS NOT NULL").fetchall()
    per = {}
    for pid, m in rows:
        per.setdefault(pid, [])
        if m is not None:
            per[pid].append(m)
    assert set(got) == set(per)
    for pid, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[pid].n_mag == n
        for q, v in ((0.5, got[pid].q50), (0.9, got[pid].q90), (0.99, got[pid].q99)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_participants_within_five_percent(spark, sf_dir, duck):
    got = {r.hour_start: r.n_pids for r in mag.distinct_participants_approx(spark, sf_dir).collect()}
    want = dict(
        duck.sql(
            f"SELECT make_timestamp(({mag.TIME_MS_SQL} // 3600000) * 3600000 * 1000), count(DISTINCT pid) "
            f"FROM accel_readings WHERE pid IS NOT NULL AND {mag.TIME_MS_SQL} IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(want)
    for h, exact in want.items():
        assert abs(got[h] - exact) <= math.ceil(0.05 * exact)


def _norm(s):
    return "".join(unicodedata.normalize("NFKC", s).split()).upper()


def test_key_spelling_variants_brute_force(spark, sf_dir, duck):
    reg = [r[0] for r in duck.sql("SELECT pid FROM participants").fetchall()]
    counts = dict(duck.sql("SELECT pid, count(*) FROM accel_readings WHERE pid IS NOT NULL GROUP BY pid").fetchall())
    want = set()
    for pid, n in counts.items():
        if pid in reg:
            continue
        hits = [p for p in reg if _norm(p) == _norm(pid)]
        if len(hits) == 1:
            want.add((pid, hits[0], n))
    got = {tuple(r) for r in registry.key_spelling_variants(spark, sf_dir).collect()}
    assert got == want and want


def test_copies_treat_nan_and_signed_zero_as_equal(spark, tmp_path):
    nan = float("nan")
    rows = [
        (1, "1", "a", nan, 0.0, None),
        (2, "1", "a", nan, -0.0, None),
        (3, "1", "a", 1.0, 0.0, None),
        (4, "", "a", 1.0, 0.0, None),
        (5, None, "a", 1.0, 0.0, None),
        (6, None, "a", 1.0, 0.0, None),
        (7, "1", "a ", nan, 0.0, None),
    ]
    path = str(tmp_path / "accel_readings.parquet")
    spark.createDataFrame(rows, "seq long, time string, pid string, x float, y float, z float").write.parquet(path)
    got = sorted(tuple(r) for r in quality.duplicate_readings(spark, str(tmp_path)).collect())
    assert got == [(2, 1), (6, 5)]
    kept = sorted(r.seq for r in quality.dedup_readings(spark, str(tmp_path)).collect())
    assert kept == [1, 3, 4, 5, 7]


def test_sessions_split_across_buckets(spark):
    from tremor.operators.ordered import gap_sessions

    times = [0, 10, 10, 70, 200, 205, 1000, 1000, 1061, 1121]
    df = spark.createDataFrame([("k", t) for t in times] + [("j", 5)], "pid string, t long")
    want = [
        ("j", 0, 5, 5, 1),
        ("k", 0, 0, 70, 4),
        ("k", 1, 200, 205, 2),
        ("k", 2, 1000, 1000, 2),
        ("k", 3, 1061, 1121, 2),
    ]
    for width in (1, 3, 64, 1 << 20):
        got = sorted(tuple(r) for r in gap_sessions(df, "pid", "t", 60, width=width).collect())
        assert got == [(p, s, a, b, n) for p, s, a, b, n in want]


def test_unparseable_magnitudes_found(spark, tmp_path):
    # Made-up sink rows: a good value, a leaked header, text and a Unicode minus.
    rows = [
        (0, "mag_a", "mag_a/p0.csv", 1, "1", "a", "1.5"),
        (1, "mag_a", "mag_a/p0.csv", 2, "time", "pid", None),
        (2, "mag_a", "mag_a/p0.csv", 3, "2", "a", "oops"),
        (3, "mag_a", "mag_a/p0.csv", 4, "3", "a", "\u22121.0"),
        (4, "mag_a", "mag_a/p1.csv", 1, "4", "a", "bad"),
    ]
    spark.createDataFrame(
        rows, "row_id long, sink string, part_file string, line_no int, _c0 string, _c1 string, _c2 string"
    ).write.parquet(str(tmp_path / "sink_rows.parquet"))
    spark.createDataFrame(
        [("mag_a/p0.csv", "mag_a", 0, None)], "part_file string, sink string, batch_id long, committed_at timestamp"
    ).write.parquet(str(tmp_path / "sink_log.parquet"))
    got = sorted(r.line_no for r in sinks.sink_unparseable_magnitudes(spark, str(tmp_path)).collect())
    assert got == [3, 4]


def test_sliding_windows_equal_spark_window_expansion(spark, sf_dir):
    from pyspark.sql import functions as F

    from tremor.functions.readings import finite_or_null, magnitude, ms_to_timestamp, time_ms
    from tremor.sources.tables import readings

    timed = (
        readings(spark, sf_dir)
        .select("pid", time_ms("time").alias("t"), finite_or_null(magnitude()).alias("m"))
        .where("pid IS NOT NULL AND t IS NOT NULL")
    )
    direct = timed.groupBy("pid", F.window(ms_to_timestamp("t"), "5 minutes", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count("m").alias("n_mag"), F.avg("m").alias("mean_mag")
    ).select("pid", F.col("w.start").alias("window_start"), "n", "n_mag", "mean_mag")
    from comparison import normalized

    assert normalized(mag.sliding_window_magnitude(spark, sf_dir).collect()) == normalized(direct.collect())


def test_median_equals_spark_percentile_disc(spark, sf_dir):
    from pyspark.sql import functions as F

    from tremor.functions.readings import finite_or_null, magnitude
    from tremor.sources.tables import readings

    mags = readings(spark, sf_dir).where("pid IS NOT NULL").select("pid", finite_or_null(magnitude()).alias("m"))
    want = {
        r.pid: r.med
        for r in mags.groupBy("pid").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY m)").alias("med")).collect()
    }
    got = {r.pid: r.median_mag for r in mag.magnitude_median_per_key(spark, sf_dir).collect()}
    assert got == want


def test_minutes_equal_spark_tumbling_windows(spark, sf_dir):
    from pyspark.sql import functions as F

    from comparison import normalized
    from tremor.functions.readings import finite_or_null, magnitude, ms_to_timestamp, time_ms
    from tremor.sources.tables import readings

    timed = (
        readings(spark, sf_dir)
        .select("pid", time_ms("time").alias("t"), finite_or_null(magnitude()).alias("m"))
        .where("pid IS NOT NULL AND t IS NOT NULL")
    )
    direct = timed.groupBy("pid", F.window(ms_to_timestamp("t"), "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count("m").alias("n_mag"), F.avg("m").alias("mean_mag")
    ).select("pid", F.col("w.start").alias("minute_start"), "n", "n_mag", "mean_mag")
    assert normalized(mag.minute_magnitude(spark, sf_dir).collect()) == normalized(direct.collect())
