"""Laws of the chunking and positional operators on generated inputs, and plan shapes."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tremor.operators.chunks import with_chunks
from tremor.operators.ordered import with_position
from tremor.plans import magnitude as mag
from tremor.plans import series

KEYS = st.sampled_from(["a", "b", "hot", "A", " a", None])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    keys=st.lists(KEYS, min_size=0, max_size=120),
    size=st.integers(min_value=1, max_value=9),
    parts=st.integers(min_value=1, max_value=5),
    width=st.sampled_from([1, 4, 1 << 20]),
)
def test_chunks_concatenate_back_to_each_series(spark, keys, size, parts, width):
    rows = [(i * 3 + 1, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "seq long, pid string").repartition(parts)
    got = with_chunks(df, size=size, width=width).select("seq", "pid", "pos", "chunk").collect()
    by_key = {}
    for seq, pid, pos, chunk in sorted(got):
        by_key.setdefault(pid, []).append((seq, pos, chunk))
    want_keys = {k for k in keys if k is not None}
    assert set(by_key) == want_keys
    for pid, items in by_key.items():
        seqs = [s for s, _, _ in items]
        assert seqs == sorted(s for s, k in rows if k == pid)
        assert [p for _, p, _ in items] == list(range(len(items)))
        sizes = {}
        for _, _, c in items:
            sizes[c] = sizes.get(c, 0) + 1
        ordered = [sizes[c] for c in sorted(sizes)]
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(n == size for n in ordered[:-1]) and 0 < ordered[-1] <= size


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(st.sampled_from(["a", "b"]), min_size=0, max_size=60), size=st.integers(1, 7))
def test_drop_and_align_keep_only_whole_chunks(spark, keys, size):
    rows = [(i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "seq long, pid string")
    n = {k: keys.count(k) for k in ("a", "b")}
    full = with_chunks(df, size=size, tail="drop").groupBy("pid").count().collect()
    assert {r.pid: r["count"] for r in full} == {k: (v // size) * size for k, v in n.items() if v >= size}
    m = min(v // size for v in n.values())
    aligned = with_chunks(df, size=size, align=True, keys=["a", "b"]).groupBy("pid").count().collect()
    assert {r.pid: r["count"] for r in aligned} == ({"a": m * size, "b": m * size} if m else {})


def test_position_ignores_input_partitioning(spark, sf_dir):
    base = series.position_in_key(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/accel_readings.parquet").where("pid IS NOT NULL").select("seq", "pid")
    shuffled = with_position(src.repartition(7, F.rand(3)), "pid", "seq", width=997)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(mag.filter_key(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(pid), EqualTo(pid,AK4729)]" in plan


def test_projection_is_pruned_at_the_scan(spark, sf_dir):
    plan = _plan(series.rows_per_key(spark, sf_dir))
    assert "ReadSchema: struct<pid:string>" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf_dir):
    plan = _plan(mag.top_magnitudes_per_key(spark, sf_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_no_python_in_row_paths(spark, sf_dir):
    for job in (mag.derive_column, series.position_in_key, series.chunks_full_only, mag.minute_magnitude):
        plan = _plan(job(spark, sf_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_no_window_over_whole_participant(spark, sf_dir):
    # Row-level windows are partitioned by (pid, bucket), never by pid alone.
    plan = _plan(series.position_in_key(spark, sf_dir))
    row_windows = re.findall(r"Window \[row_number\(\) windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert row_windows and all("__bucket" in second for _, second in row_windows)


TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=12
).filter(lambda s: s != "\\N")
FLOATS = st.floats(width=32, allow_nan=True, allow_infinity=True)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT), st.one_of(st.none(), FLOATS)),
        min_size=1,
        max_size=30,
    )
)
def test_csv_round_trip_keeps_text_and_floats(spark, tmp_path_factory, rows):
    import struct

    from tremor.sources.csv import read_csv, write_csv

    path = str(tmp_path_factory.mktemp("csv") / "t")
    data = [(i, t, p, x) for i, (t, p, x) in enumerate(rows)]
    schema = "seq BIGINT, time STRING, pid STRING, x FLOAT"
    write_csv(spark.createDataFrame(data, schema), path)
    back = sorted(read_csv(spark, path, schema).collect())

    def key(r):
        # Bits compared exactly, except that every NaN is one value (text has one NaN).
        x = r[3]
        return (r[0], r[1], r[2], None if x is None else "NaN" if x != x else struct.pack(">f", x))

    assert [key(r) for r in back] == [key(r) for r in data]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    times=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400)), min_size=1, max_size=60),
    gap=st.integers(0, 50),
    width=st.sampled_from([1, 16, 1 << 20]),
)
def test_gap_sessions_match_a_sorted_scan(spark, times, gap, width):
    from tremor.operators.ordered import gap_sessions

    df = spark.createDataFrame(times, "pid string, t long")
    got = sorted(tuple(r) for r in gap_sessions(df, "pid", "t", gap, width=width).collect())
    want = []
    for pid in sorted({p for p, _ in times}):
        ts = sorted(t for p, t in times if p == pid)
        sessions = [[ts[0]]]
        for prev, cur in zip(ts, ts[1:]):
            if cur - prev > gap:
                sessions.append([])
            sessions[-1].append(cur)
        want += [(pid, i, s[0], s[-1], len(s)) for i, s in enumerate(sessions)]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-50, 50))), max_size=60),
    width=st.sampled_from([1, 8, 1 << 20]),
)
def test_prior_max_matches_a_running_scan(spark, rows, width):
    from tremor.operators.ordered import with_prior_max

    data = [(i * 2, p, v) for i, (p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, pid string, v long")
    got = {r.seq: r.m for r in with_prior_max(df, "pid", "seq", "v", "m", width=width).collect()}
    best = {}
    for seq, pid, v in data:
        assert got[seq] == best.get(pid)
        if v is not None:
            best[pid] = v if best.get(pid) is None else max(best[pid], v)
