import math
import os

import pytest
from pyspark.sql import functions as F

from comparison import assert_same
from tremor.functions.readings import time_ms
from tremor.plans import magnitude as mag
from tremor.plans import quality, series, streams
from tremor.sources.tables import readings
from tremor.streaming.runs import CHECKPOINT_FILES, LISTING_TASKS, TAKEN_MERGE, drain, many_small_files
from tremor.streaming.snapshots import read_snapshot, start_snapshots
from tremor.streaming.sinks import SinkCheckpointMismatch, read_sink, start_sink
from tremor.streaming.sources import stream_csv

KEYED = " WHERE pid IS NOT NULL"


def test_stream_magnitude_equals_batch(spark, sf_dir, duck):
    assert_same(
        streams.stream_magnitude(spark, sf_dir),
        duck,
        f"SELECT time, pid, x, y, z, {mag.MAG_SQL} AS mag FROM accel_readings" + KEYED,
    )


def test_stream_csv_sink_keeps_every_row(spark, sf_dir, duck):
    assert_same(streams.stream_csv_sink(spark, sf_dir), duck, mag.PROJECT_COLUMNS_SQL)


def test_numbered_files_hold_whole_table_in_order(spark, sf_dir, tmp_path):
    import csv as csvmod
    import glob

    from tremor.operators.files import write_numbered_files

    src = spark.read.parquet(f"{sf_dir}/accel_readings.parquet")
    write_numbered_files(src, str(tmp_path / "f"), ["seq", "pid"], 500)
    seqs = []
    for path in sorted(glob.glob(str(tmp_path / "f" / "chunk=*" / "*.csv")), key=lambda p: int(p.split("chunk=")[1].split("/")[0])):
        with open(path, newline="") as fh:
            part = [int(r[0]) for r in list(csvmod.reader(fh))[1:]]
        assert 0 < len(part) <= 500
        seqs.extend(part)
    assert seqs == sorted(r.seq for r in src.select("seq").collect())


def test_stream_restart(spark, sf_dir, duck):
    assert_same(streams.stream_restart(spark, sf_dir), duck, mag.PROJECT_COLUMNS_SQL + KEYED)


def test_stream_per_key(spark, sf_dir, duck):
    assert_same(
        streams.stream_per_key(spark, sf_dir),
        duck,
        mag.PROJECT_COLUMNS_SQL + " WHERE pid IN ('AK4729', 'AL2648')",
    )


def test_stream_bounded_run(spark, sf_dir):
    got = {r.pid: (r.n_committed, r.drained) for r in streams.stream_bounded_run(spark, sf_dir).collect()}
    want = {r.pid: r.n for r in series.rows_per_key(spark, sf_dir).where("pid IN ('AK4729', 'AL2648')").collect()}
    assert got == {k: (n, True) for k, n in want.items()}


def test_stream_bounded_run_reports_expiry(spark, sf_dir):
    got = streams.stream_bounded_run(spark, sf_dir, limit_s=0.0).collect()
    assert {r.pid for r in got} == {"AK4729", "AL2648"}
    for r in got:
        assert r.drained is False or r.n_committed > 0


def test_stream_rate_limited(spark, sf_dir):
    got = streams.stream_rate_limited(spark, sf_dir).orderBy("batch_id").collect()
    n_files = series.chunk_bounds(spark, sf_dir).count()
    assert [r.batch_id for r in got] == list(range(math.ceil(n_files / 8)))
    assert all(r.n_files == 8 for r in got[:-1]) and 0 < got[-1].n_files <= 8
    assert sum(r.n_rows for r in got) == readings(spark, sf_dir).where("pid IS NOT NULL").count()


def test_stream_minute_magnitude(spark, sf_dir, duck):
    assert_same(streams.stream_minute_magnitude(spark, sf_dir), duck, mag.MINUTE_MAGNITUDE_SQL)


def test_stream_minute_watermarked_drops_only_late_readings(spark, sf_dir, duck):
    """Missing are only minutes still open at the end and readings whose minute was over ten minutes before."""
    got = streams.stream_minute_magnitude_watermarked(spark, sf_dir, batches=4)
    assert got.columns == ["pid", "minute_start", "n", "n_mag", "mean_mag"]
    rows = (
        readings(spark, sf_dir)
        .select("seq", "pid", time_ms("time").alias("t"))
        .where("pid is not null and t is not null")
        .toPandas()
    )
    first, last = duck.sql("SELECT min(seq), max(seq) FROM accel_readings").fetchall()[0]
    rows["batch"] = (rows.seq - first) // ((last - first) // 4 + 1)
    latest = rows.groupby("batch").t.max().reindex(range(4)).cummax().ffill()
    ends = (rows.t // 60_000 + 1) * 60_000
    before = rows.batch.map(lambda b: latest[b - 1] if b else 0) - 600_000
    in_time = rows[(ends > before) & (ends <= latest[3] - 600_000)]
    want = in_time.groupby(["pid", in_time.t // 60_000]).size()
    found = got.toPandas()
    assert found.n.sum() == want.sum()
    assert len(found) == len(want)


def test_old_files_are_taken_and_taken_names_add_nothing(spark, tmp_path):
    """A new file may be weeks older than the newest; a name that lands again weeks later is not read again."""
    src, day = str(tmp_path / "src"), 86_400

    def land(name, age_days, value):
        _write(src, name, ["time,pid,x,y,z", f"{value},AA0001,1,2,3"])
        at = 1_700_000_000 - age_days * day
        os.utime(os.path.join(src, name), (at, at))

    def taken():
        query = (
            stream_csv(spark, src)
            .writeStream.format("parquet")
            .option("path", str(tmp_path / "out"))
            .option("checkpointLocation", str(tmp_path / "ckpt"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return sorted(r.time for r in spark.read.parquet(str(tmp_path / "out")).collect())

    land("a.csv", 40, 1)
    land("b.csv", 20, 2)
    assert taken() == ["1", "2"]
    land("c.csv", 0, 3)
    assert taken() == ["1", "2", "3"]
    land("old.csv", 60, 4)
    land("a.csv", 0, 5)
    assert taken() == ["1", "2", "3", "4"]


def test_stream_dedup(spark, sf_dir, duck):
    assert_same(streams.stream_dedup_readings(spark, sf_dir), duck, quality.DEDUP_READINGS_SQL)


def test_stream_rows_per_key_upsert(spark, sf_dir, duck):
    assert_same(streams.stream_rows_per_key_upsert(spark, sf_dir), duck, series.ROWS_PER_KEY_SQL)


def _write(path, name, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def _run(spark, src, sink, ckpt, header=True):
    rows = streams.magnitude_rows(stream_csv(spark, src, header=header))
    drain([start_sink(rows, sink, ckpt)])
    return read_sink(spark, sink, streams.MAG_SCHEMA).count()


def test_restart_takes_only_new_files(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _write(src, "a.csv", ["time,pid,x,y,z", "1,a,3,4,12", "2,a,1,1,1"])
    assert _run(spark, src, sink, ckpt) == 2
    assert _run(spark, src, sink, ckpt) == 2  # nothing new
    _write(src, "b.csv", ["time,pid,x,y,z", "3,b,0,0,1"])
    assert _run(spark, src, sink, ckpt) == 3  # exactly the new file
    with open(os.path.join(src, "a.csv"), "a") as fh:
        fh.write("9,a,1,1,1\n")
    assert _run(spark, src, sink, ckpt) == 3  # a changed file is not read again


def test_headerless_read_adds_one_row_per_file(spark, tmp_path):
    src = str(tmp_path / "src")
    _write(src, "a.csv", ["time,pid,x,y,z", "1,a,3,4,12"])
    _write(src, "b.csv", ["time,pid,x,y,z", "2,a,3,4,12"])
    n = _run(spark, src, str(tmp_path / "sink"), str(tmp_path / "ckpt"), header=False)
    assert n == 4
    rows = read_sink(spark, str(tmp_path / "sink"), streams.MAG_SCHEMA).where("time = 'time'").collect()
    assert [(r.pid, r.mag) for r in rows] == [("pid", None), ("pid", None)]


def test_refuses_mismatched_sink_and_checkpoint(spark, tmp_path):
    src = str(tmp_path / "src")
    _write(src, "a.csv", ["time,pid,x,y,z", "1,a,3,4,12"])
    _run(spark, src, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    with pytest.raises(SinkCheckpointMismatch):
        _run(spark, src, str(tmp_path / "sink"), str(tmp_path / "ckpt2"))
    with pytest.raises(SinkCheckpointMismatch):
        _run(spark, src, str(tmp_path / "sink2"), str(tmp_path / "ckpt"))


def test_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="PATH_NOT_FOUND"):
        stream_csv(spark, str(tmp_path / "nowhere"))


def test_empty_source_gives_empty_sink(spark, tmp_path):
    os.makedirs(tmp_path / "src")
    assert _run(spark, str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")) == 0


def test_stray_part_file_in_sink_is_not_read(spark, tmp_path):
    src, sink = str(tmp_path / "src"), str(tmp_path / "sink")
    _write(src, "a.csv", ["time,pid,x,y,z", "1,a,3,4,12", "2,a,1,1,1"])
    assert _run(spark, src, sink, str(tmp_path / "ckpt")) == 2
    # Made up for the test: a part file left by a failed attempt, not in the sink's log.
    _write(sink, "part-99999-stray-c000.csv", ["7,a,1.0", "8,a,2.0"])
    assert read_sink(spark, sink, streams.MAG_SCHEMA).count() == 2


def test_ingest_refuses_outputs_inside_the_landing_folder(spark, tmp_path):
    from tremor.plans.ingest import ingest_landing

    landing = str(tmp_path / "landing")
    _write(landing, "a.csv", ["time,pid,x,y,z", "1,a,3,4,12"])
    with pytest.raises(ValueError, match="overlap"):
        ingest_landing(spark, landing, landing + "/sink", str(tmp_path / "q"), str(tmp_path / "c"))


def test_ingest_quarantines_corrupt_lines(spark, tmp_path):
    from tremor.plans.ingest import ingest_landing, read_landed, read_quarantine

    # Made-up landed file: header, good, empty axis, bad axis, short, long, quoted pid, blank.
    landing = str(tmp_path / "landing")
    lines = [
        "time,pid,x,y,z",
        "1,a,3,4,12",
        "2,a,,1,1",
        "3,a,oops,1,1",
        "4,a,1,1",
        "5,a,1,2,2,9",
        '6,"a,b",0,0,0',
        "",
        "007,a,0,0,1",
    ]
    _write(landing + "/a", "a_0.csv", lines)
    ingest_landing(spark, landing, str(tmp_path / "sink"), str(tmp_path / "q"), str(tmp_path / "c"))
    got = sorted(tuple(r) for r in read_landed(spark, str(tmp_path / "sink")).collect())
    assert got == [
        ("a/a_0.csv", 2, "1", "a", 13.0),
        ("a/a_0.csv", 3, "2", "a", None),
        ("a/a_0.csv", 4, "3", "a", None),
        ("a/a_0.csv", 5, "4", "a", None),
        ("a/a_0.csv", 6, "5", "a", 3.0),
        ("a/a_0.csv", 7, "6", "a,b", 0.0),
        ("a/a_0.csv", 9, "007", "a", 1.0),
    ]
    bad = sorted(tuple(r) for r in read_quarantine(spark, str(tmp_path / "q")).collect())
    assert bad == [("a/a_0.csv", 4, "3,a,oops,1,1"), ("a/a_0.csv", 5, "4,a,1,1"), ("a/a_0.csv", 6, "5,a,1,2,2,9")]


def test_sink_inside_its_source_is_refused(spark, tmp_path):
    src = str(tmp_path / "src")
    _write(src, "a.csv", ["time,pid,x,y,z", "1,a,3,4,12"])
    rows = streams.magnitude_rows(stream_csv(spark, src))
    with pytest.raises(ValueError, match="overlap"):
        start_sink(rows, src + "/sink", str(tmp_path / "ckpt"), source=src)
    with pytest.raises(ValueError, match="overlap"):
        start_sink(rows, str(tmp_path / "sink"), str(tmp_path / "sink" / "ckpt"))


def _keyed_counts(spark, folder, table, ckpt):
    from tremor.streaming.keyed import read_keyed_table, start_keyed_table
    from tremor.streaming.sources import stream_table

    agg = stream_table(spark, folder, "accel_readings", max_files=1).groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    drain([start_keyed_table(agg, table, ckpt)])
    return {r.pid: r.n for r in read_keyed_table(spark, table, ["pid"], "pid STRING, n BIGINT").collect()}


def test_keyed_table_resumes_counts_after_restart(spark, tmp_path):
    schema = "seq long, time string, pid string, x float, y float, z float"
    data = str(tmp_path / "data")
    table = str(tmp_path / "data" / "accel_readings.parquet")
    first = [(1, "1", "a", 1.0, 1.0, 1.0), (2, "2", "b", 1.0, 1.0, 1.0), (3, "3", None, 1.0, 1.0, 1.0)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(table)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    assert _keyed_counts(spark, data, out, ckpt) == {"a": 1, "b": 1, None: 1}
    assert _keyed_counts(spark, data, out, ckpt) == {"a": 1, "b": 1, None: 1}
    second = [(4, "4", "a", 1.0, 1.0, 1.0), (5, "5", "c", 1.0, 1.0, 1.0)]
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(table)
    assert _keyed_counts(spark, data, out, ckpt) == {"a": 2, "b": 1, "c": 1, None: 1}


def test_stream_dedup_keeps_smallest_seq_across_batches(spark, tmp_path):
    nan = float("nan")
    schema = "seq long, time string, pid string, x float, y float, z float"
    table = str(tmp_path / "accel_readings.parquet")
    # The copy with the larger seq arrives first, its original in a later file.
    spark.createDataFrame([(9, "1", "a", nan, -0.0, None)], schema).coalesce(1).write.parquet(table)
    spark.createDataFrame([(4, "1", "a", nan, 0.0, None), (5, "2", "a", 1.0, 2.0, 2.0)], schema).coalesce(
        1
    ).write.mode("append").parquet(table)
    got = sorted((r.seq, r.time) for r in streams.stream_dedup_readings(spark, str(tmp_path)).collect())
    assert got == [(4, "1"), (5, "2")]


def test_keyed_table_compaction_keeps_latest_rows(spark, tmp_path):
    from tremor.streaming.keyed import compact_keyed_table, read_keyed_table

    path = str(tmp_path / "t")
    changes = [("a", 1, 0), ("b", 1, 0), ("a", 3, 2), (None, 5, 1)]
    spark.createDataFrame(changes, "pid string, n long, batch_id long").write.partitionBy("batch_id").parquet(path)
    current = sorted((tuple(r) for r in read_keyed_table(spark, path, ["pid"], "pid STRING, n BIGINT").collect()), key=repr)
    compacted = compact_keyed_table(spark, path, ["pid"], str(tmp_path / "c"))
    assert sorted((tuple(r)[:2] for r in compacted.collect()), key=repr) == current == sorted(
        [("a", 3), ("b", 1), (None, 5)], key=repr
    )


def test_bounded_run_reports_a_key_without_rows(spark, tmp_path):
    schema = "seq long, time string, pid string, x float, y float, z float"
    rows = [(i, str(i), "a", 1.0, 2.0, 2.0) for i in range(7)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "accel_readings.parquet"))
    got = sorted(tuple(r) for r in streams.stream_bounded_run(spark, str(tmp_path), keys=["a", "none"], limit_s=120).collect())
    assert got == [("a", 7, True), ("none", 0, True)]


def test_rate_limited_with_a_pause_between_triggers(spark, tmp_path):
    schema = "seq long, time string, pid string, x float, y float, z float"
    rows = [(i, str(i), "abc"[i % 3], 1.0, 2.0, 2.0) for i in range(30)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "accel_readings.parquet"))
    got = streams.stream_rate_limited(spark, str(tmp_path), files_per_batch=2, pause="200 milliseconds")
    batches = got.orderBy("batch_id").collect()
    assert sum(r.n_files for r in batches) == 3 and sum(r.n_rows for r in batches) == 30
    assert all(r.n_files <= 2 for r in batches)


def test_rate_limited_batches_keep_their_logs_short(spark, tmp_path, monkeypatch):
    """Made-up readings in 22 files: a batch of two appends one part file, and taken files aren't listed anew every ten batches."""
    monkeypatch.setattr(streams, "fresh_dir", lambda _, label: str(tmp_path / label))
    schema = "seq long, time string, pid string, x float, y float, z float"
    rows = [(i, str(i), f"p{i % 22}", 1.0, 2.0, 2.0) for i in range(66)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "accel_readings.parquet"))
    own = {k: spark.conf.get(k, None) for k in (TAKEN_MERGE, CHECKPOINT_FILES)}
    got = streams.stream_rate_limited(spark, str(tmp_path), files_per_batch=2)
    assert sorted(map(tuple, got.collect())) == [(b, 2, 6) for b in range(11)]
    assert {k: spark.conf.get(k, None) for k in own} == own
    assert len(list((tmp_path / "stream-rate" / "sink").glob("part-*"))) == 11
    assert not list((tmp_path / "stream-rate" / "checkpoint" / "sources" / "0").glob("*.compact"))


def test_count_table_stores_one_row_per_key(spark, tmp_path):
    """Made-up readings arrive three times; the table then has one row per key, a restart goes on counting."""
    path = str(tmp_path / "in")
    for pids in (["a", "b", None], ["a"], ["c", None, "a"]):
        spark.createDataFrame([(p,) for p in pids], "pid string").write.mode("append").parquet(path)
        counts = spark.readStream.schema("pid string").parquet(path).groupBy("pid").count()
        drain([start_snapshots(counts, str(tmp_path / "table"), str(tmp_path / "checkpoint"))])
    rows = read_snapshot(spark, str(tmp_path / "table"), "pid string, count long").collect()
    assert sorted(map(tuple, rows), key=repr) == [("a", 3), ("b", 1), ("c", 1), (None, 2)]


def test_many_small_files_are_looked_up_in_few_tasks(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    spark.range(0, most + 8, 1, most + 8).write.csv(str(tmp_path / "in"))
    own = spark.conf.get(LISTING_TASKS)
    with many_small_files(spark):
        query = start_sink(stream_csv(spark, str(tmp_path / "in"), "id LONG", header=False), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        drain([query])
    assert spark.conf.get(LISTING_TASKS) == own
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert read_sink(spark, str(tmp_path / "sink"), "id LONG").count() == most + 8


def test_chunk_files_are_counted_without_positions(spark):
    rows = spark.createDataFrame([(p,) for p, n in (("a", 5), ("b", 4), ("c", 1), (None, 3)) for _ in range(n)], "pid string")
    found = streams.files_before(rows, 2)
    assert sorted(map(tuple, found.collect())) == [("a", 0, 3), ("b", 3, 2), ("c", 5, 1)]
