"""Live wear sessions and readings joined to enrolments, in several orders of arrival."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from comparison import assert_same, duck_for
from tremor.plans import live
from tremor.sources.workspace import fresh_dir
from tremor.streaming.runs import drain
from tremor.streaming.sessions import EVENTS, open_sessions, session_events
from tremor.streaming.sinks import read_sink, start_sink

MINUTE = 60_000


def run_batches(spark, batches):
    """(events, sessions still open) after each batch of (pid, seq, t) was taken by a new run of the stream."""
    work = fresh_dir(spark, "sessions")
    schema = "pid string, seq long, t long"
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/in")
        events = session_events(spark.readStream.schema(schema).parquet(f"{work}/in"))
        drain([start_sink(events, f"{work}/sink", f"{work}/checkpoint", "parquet", partition_by=["kind"])])
    closed = {tuple(r) for r in read_sink(spark, f"{work}/sink", EVENTS, "parquet").select("kind", "pid", "seq", "start_ms", "end_ms", "n").collect()}
    return closed, {tuple(r) for r in open_sessions(spark, f"{work}/checkpoint").collect()}


def test_a_late_reading_bridges_two_sessions(spark):
    first = [("a", 0, 0), ("a", 1, 2 * MINUTE), ("b", 2, 0)]
    assert run_batches(spark, [first]) == (set(), {("a", 0, 0, 1), ("a", 2 * MINUTE, 2 * MINUTE, 1), ("b", 0, 0, 1)})
    bridged = run_batches(spark, [first, [("a", 3, MINUTE)]])
    assert bridged == (set(), {("a", 0, 2 * MINUTE, 3), ("b", 0, 0, 1)})


def test_sessions_close_once_and_late_readings_are_kept_aside(spark):
    batches = [[("a", 0, 0)], [("a", 1, 11 * MINUTE)], [("a", 2, 11 * MINUTE + 1)], [("a", 3, MINUTE), ("a", 4, 2 * MINUTE)]]
    # eleven minutes later a reading could still extend the first session, a millisecond after that none can
    assert run_batches(spark, batches[:2])[0] == set()
    closed, held = run_batches(spark, batches)
    assert closed == {("session", "a", None, 0, 0, 1), ("late", "a", 3, MINUTE, MINUTE, 1)}
    assert held == {("a", 2 * MINUTE, 2 * MINUTE, 1), ("a", 11 * MINUTE, 11 * MINUTE + 1, 2)}


@pytest.mark.parametrize("parts", [1, 5])
def test_live_sessions_match_sql(spark, any_dir, parts):
    got = live.live_wear_sessions(spark, any_dir, parts=parts)
    assert_same(got, duck_for(any_dir), live.LIVE_WEAR_SESSIONS_SQL)


def test_readings_land_in_few_parts_however_far_apart_their_numbers_lie(spark):
    path = fresh_dir(spark, "landed")
    table = spark.range(8).select((F.col("id") * live.LANDING_ROWS).alias("seq"))
    landed = [spark.read.parquet(path).count() for _ in live.landings(table, path, 2)]
    assert landed == [4, 8]
    assert sorted(r.seq for r in spark.read.parquet(path).collect()) == sorted(r.seq for r in table.collect())


def test_enrolled_readings_match_sql(spark, any_dir):
    assert_same(live.stream_readings_enrolled(spark, any_dir), duck_for(any_dir), live.STREAM_READINGS_ENROLLED_SQL)


def test_readings_wait_for_enrolments_and_are_forgotten(spark):
    """Made-up participants: one enrols after their readings arrived; much later all that waits is dropped."""
    work = fresh_dir(spark, "enrolled")
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)

    def reading(seq, pid, day):
        return seq, str(int((start + timedelta(days=day)).timestamp() * 1000)), pid

    def arrive(new_readings, new_enrolments):
        spark.createDataFrame(new_readings, "seq long, time string, pid string").write.mode("append").parquet(f"{work}/r")
        rows = [(pid, start + timedelta(days=day), "ios", 50) for pid, day in new_enrolments]
        schema = "pid string, enrolled_at timestamp, phone_os string, sample_hz int"
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/p")
        sides = [spark.readStream.schema(spark.read.parquet(f"{work}/{side}").schema).parquet(f"{work}/{side}") for side in "rp"]
        query = start_sink(live.enrolled_readings(*sides), f"{work}/sink", f"{work}/checkpoint", "parquet")
        drain([query])
        seqs = sorted(r.seq for r in read_sink(spark, f"{work}/sink", live.ENROLLED_SCHEMA, "parquet").collect())
        return seqs, sum(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-1:])

    assert arrive([reading(1, "a", 5), reading(2, "b", 5)], [])[0] == []
    assert arrive([reading(3, "a", 70)], [("a", 1)])[0] == [1]
    assert arrive([reading(4, "a", 60)], [("b", 6)])[0] == [1, 4]
    seqs, waiting = arrive([reading(5, "c", 900)], [("c", 899)])
    assert seqs == [1, 4, 5]
    assert waiting <= 1 + live.PARTS
