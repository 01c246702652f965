"""Stored look-up tables and exports that are brought up to date."""

import os

from pyspark.sql import functions as F

from comparison import assert_same, duck_for
from tremor.functions.readings import time_ms
from tremor.operators.exports import ChunkExport, chunk_digests
from tremor.plans import lookup
from tremor.sources import fs
from tremor.sources.tables import readings
from tremor.sources.workspace import fresh_dir


def test_lookups_match_sql(spark, any_dir):
    assert_same(lookup.readings_lookup_table(spark, any_dir), duck_for(any_dir), lookup.READINGS_LOOKUP_TABLE_SQL)


def test_lookups_open_few_files(spark, sf_dir):
    table = fresh_dir(spark, "lookup")
    stored = readings(spark, sf_dir)
    lookup.store_for_lookups(stored, table, least_files=100)
    assert spark.read.parquet(f"{table}/readings").count() == stored.count()
    middle = stored.select(time_ms("time").alias("t")).approxQuantile("t", [0.5], 0)[0]
    # A participant with few readings, a minute, and both: at most a file or two for each of ten periods.
    few = stored.where("pid is not null").groupBy("pid").count().orderBy("count", "pid").first().pid
    for wanted, most in (((few,), 25), ((None, int(middle), int(middle) + 60_000), 25), ((few, int(middle), int(middle) + 60_000), 6)):
        assert lookup.look_up(spark, table, *wanted)[1] <= most
    assert lookup.look_up(spark, table, "no such id")[0].count() == 0


def test_file_ranges_are_found_without_sorting_the_readings(spark, sf_dir):
    table = fresh_dir(spark, "lookup")
    lookup.store_for_lookups(readings(spark, sf_dir), table)
    stored = spark.read.schema(lookup.READINGS_SCHEMA).parquet(f"{table}/readings")
    plan = lookup.file_ranges(stored)._jdf.queryExecution().executedPlan().toString()
    # The last line is the aggregate next to the files.
    assert "HashAggregate" in [line for line in plan.splitlines() if "Aggregate" in line][-1]
    t = time_ms("time")
    one_step = stored.groupBy(F.col("_metadata.file_path")).agg(F.count("*"), F.min("pid"), F.max("pid"), F.min(t), F.max(t))
    assert sorted(map(tuple, lookup.file_ranges(stored).collect())) == sorted(map(tuple, one_step.collect()))


def state_of(export):
    """Path and time of change of every chunk file, and its content."""
    root = export.files.removeprefix("file:")
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".csv"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    found[os.path.relpath(folder, root)] = (os.path.join(folder, name), os.stat(os.path.join(folder, name)).st_mtime_ns, f.read())
    return found


def test_only_changed_chunks_are_written(spark):
    """Made-up readings of participants a, b and c in chunks of two; a null becomes NaN, a row goes, a participant leaves."""
    schema = "seq long, time string, pid string, x float, y float, z float"
    old = [(i, "1", "aabbbc a"[i] if i != 6 else None, 0.0, float("nan"), None) for i in range(8)]
    new = [r for r in old if r[0] not in (4, 5)] + [(9, "2", "d", None, None, 1.0)]
    new[1] = (1, "1", "a", 0.0, None, None)
    export = ChunkExport(spark, fresh_dir(spark, "export"), size=2)
    first = export.update(spark.createDataFrame(old, schema))
    assert {tuple(r) for r in first.collect()} == {("a", 0, "new", 2), ("a", 1, "new", 1), ("b", 0, "new", 2), ("b", 1, "new", 1), ("c", 0, "new", 1)}
    before = state_of(export)
    changes = export.update(spark.createDataFrame(new, schema).orderBy(F.desc("seq")))
    assert {tuple(r) for r in changes.collect()} == {("a", 0, "changed", 2), ("b", 1, "removed", 0), ("c", 0, "removed", 0), ("d", 0, "new", 1)}
    after = state_of(export)
    assert after.keys() == {"route=a/chunk=0", "route=a/chunk=1", "route=b/chunk=0", "route=d/chunk=0"}
    assert {k for k in after if after[k] == before.get(k)} == {"route=a/chunk=1", "route=b/chunk=0"}
    assert after["route=d/chunk=0"][2].splitlines()[0] == "time,pid,x,y,z"
    assert export.update(spark.createDataFrame(new, schema)).count() == 0


def test_files_of_earlier_runs_are_left(spark):
    schema = "seq long, time string, pid string, x float, y float, z float"
    folder = fresh_dir(spark, "export")
    rows = spark.createDataFrame([(1, "1", "a", 0.0, 0.0, 0.0)], schema)
    ChunkExport(spark, folder).update(rows)
    later = ChunkExport(spark, folder)
    assert [tuple(r) for r in later.update(rows.limit(0)).collect()] == [("a", 0, "removed", 0)]
    assert fs.exists(spark, f"{later.files}/route=a/chunk=0") and later.manifest().count() == 0


def test_chunks_are_compared_without_shuffling_their_rows(spark):
    nan = float("nan")
    rows = [(p, v) for v, p in enumerate([(None, 1.0), (1.0, None), (nan, 1.0), (1.0, 1.0), (2.0, 1.0)])]
    chunked = spark.createDataFrame([("a", v, pos, *p) for p, v in rows for pos in range(3)], "pid string, chunk long, pos long, x double, y double")
    digests = chunk_digests(chunked, ["x", "y"])
    assert "collect" not in digests._jdf.queryExecution().executedPlan().toString()
    found = {r.chunk: r.digest for r in digests.collect()}
    assert len(set(found.values())) == len(rows)
    # The same rows in another order, dealt otherwise.
    again = chunk_digests(chunked.orderBy(F.desc("pos")).repartition(5), ["x", "y"])
    assert {r.chunk: r.digest for r in again.collect()} == found
