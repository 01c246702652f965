import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparison import assert_same
from tremor.operators.chunks import slice_rows, with_chunks
from tremor.operators.ordered import nth_smallest, value_histogram, with_position, with_prior_max
from tremor.plans import series

CASES = [
    ("rows_per_key", series.rows_per_key, series.ROWS_PER_KEY_SQL),
    ("chunks_per_key", series.chunks_per_key, series.CHUNKS_PER_KEY_SQL),
    ("position_in_key", series.position_in_key, series.POSITION_IN_KEY_SQL),
    ("chunks_keep_tail", series.chunks_keep_tail, series.CHUNKS_KEEP_TAIL_SQL),
    ("chunks_full_only", series.chunks_full_only, series.CHUNKS_FULL_ONLY_SQL),
    ("chunks_aligned", series.chunks_aligned, series.CHUNKS_ALIGNED_SQL),
    ("slice_bounded", series.slice_bounded, series.SLICE_BOUNDED_SQL),
    ("slice_open", series.slice_open, series.SLICE_OPEN_SQL),
    ("chunk_bounds", series.chunk_bounds, series.CHUNK_BOUNDS_SQL),
    ("chunk_label", series.chunk_label, series.CHUNK_LABEL_SQL),
    ("chunk_manifest", series.chunk_manifest, series.CHUNK_MANIFEST_SQL),
    ("chunk_magnitude_summary", series.chunk_magnitude_summary, series.CHUNK_MAGNITUDE_SUMMARY_SQL),
    ("key_time_range", series.key_time_range, series.KEY_TIME_RANGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def skewed(spark):
    # A hot key with most rows, a few small keys, gaps in seq, rows shuffled.
    rows = []
    seq = 0
    for i in range(3000):
        seq += 1 + (i % 7 == 0) * 5
        key = "hot" if i % 5 else ("a" if i % 2 else "b")
        if i % 97 == 0:
            key = "c"
        rows.append((seq, key, float(i % 13) - (i % 29 == 0) * 50))
    df = spark.createDataFrame(rows, "seq long, pid string, v double").repartition(5)
    return df


@pytest.mark.parametrize("width", [1, 7, 64, 1 << 20])
def test_position_matches_plain_window(skewed, width):
    want = skewed.select(
        "seq", (F.row_number().over(Window.partitionBy("pid").orderBy("seq")) - 1).alias("pos")
    )
    got = with_position(skewed, "pid", "seq", "pos", width=width).select("seq", "pos")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [1, 13, 1 << 20])
def test_prior_max_matches_plain_window(skewed, width):
    w = Window.partitionBy("pid").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select("seq", F.max("v").over(w).alias("m"))
    got = with_prior_max(skewed, "pid", "seq", "v", "m", width=width).select("seq", "m")
    assert sorted(got.collect()) == sorted(want.collect())


def test_nth_smallest_matches_sort(spark, skewed):
    vals = skewed.select("pid", F.abs("v").alias("v"))
    targets = vals.groupBy("pid").agg(F.ceil(F.count("v") / 2).alias("rank"))
    hist = value_histogram(vals, "pid", "v")
    got = {r.pid: r.value for r in nth_smallest(hist, "pid", "v", targets).collect()}
    for r in targets.collect():
        ordered = sorted(x.v for x in vals.where(F.col("pid") == r.pid).collect())
        assert got[r.pid] == ordered[r.rank - 1]


def test_value_bucket_handles_zero_and_powers_of_two(spark):
    vals = [0.0, 0.0, 1.0, 2.0, 2.0, 0.5, 1e-300, 3.9999999999999996, 4.0, 1e300, 7.0]
    df = spark.createDataFrame([("k", v) for v in vals], "pid string, v double")
    for r in range(1, len(vals) + 1):
        t = spark.createDataFrame([("k", r)], "pid string, rank long")
        hist = value_histogram(df, "pid", "v")
        assert nth_smallest(hist, "pid", "v", t).collect()[0].value == sorted(vals)[r - 1]


CHUNK_TABLE = [
    # rows of a, rows of b, tail kept, full only, aligned (chunk sizes of a / b)
    (0, 500, ([], [500]), ([], [500]), ([], [])),
    (1, 499, ([1], [499]), ([], []), ([], [])),
    (500, 501, ([500], [500, 1]), ([500], [500]), ([500], [500])),
    (501, 1000, ([500, 1], [500, 500]), ([500], [500, 500]), ([500], [500])),
    (1201, 501, ([500, 500, 201], [500, 1]), ([500, 500], [500]), ([500], [500])),
]


def _sizes(df, key):
    rows = df.where(F.col("pid") == key).groupBy("chunk").count().orderBy("chunk").collect()
    return [r["count"] for r in rows]


@pytest.mark.parametrize("na,nb,keep,full,aligned", CHUNK_TABLE)
def test_chunk_edges(spark, na, nb, keep, full, aligned):
    # Keys interleaved and shuffled, plus rows with a null key and key 'A'.
    rows = [(2 * i, "a") for i in range(na)] + [(2 * i + 1, "b") for i in range(nb)]
    rows += [(10_000 + i, None) for i in range(3)] + [(20_000 + i, "A") for i in range(3)]
    df = spark.createDataFrame(rows, "seq long, pid string").orderBy(F.rand(7))
    ab = ["a", "b"]
    for kw, want in (({}, keep), ({"tail": "drop"}, full), ({"align": True}, aligned)):
        got = with_chunks(df, keys=ab, width=64, **kw)
        assert (_sizes(got, "a"), _sizes(got, "b")) == want
        assert got.where(~F.col("pid").isin(ab)).count() == 0


def test_chunk_bounds_across_blocks(spark, monkeypatch):
    from tremor.operators import chunks

    monkeypatch.setattr(chunks, "BOUNDS_BLOCK", 3)
    counts = spark.createDataFrame([("a", 10), ("b", 1), ("c", 3000), ("d", 0)], "pid string, n long")
    got = sorted(tuple(r) for r in chunks.chunk_bounds(counts, size=500).collect())
    want = [("a", 0, 0, 10), ("b", 0, 0, 1)] + [("c", i, i * 500, (i + 1) * 500) for i in range(6)]
    assert got == sorted(want)


@pytest.mark.parametrize(("start", "stop"), [(0, 3), (4, 9), (7, None), (5, 5), (30, 40)])
def test_slices_across_buckets(spark, start, stop):
    rows = [(key, 3 * i) for key, n in (("a", 20), ("b", 6), (None, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "pid string, seq long")
    got = sorted(map(tuple, slice_rows(df, start, stop, width=10).select("pid", "seq", "pos").collect()))
    assert got == [(key, 3 * i, i) for key, n in (("a", 20), ("b", 6)) for i in range(n)[start:stop]]
