"""Jobs over readings as they arrive: wear sessions, and readings joined to enrolments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.readings import ms_to_timestamp, time_ms
from tremor.sources.tables import PARTICIPANTS, READINGS, readings
from tremor.sources.workspace import fresh_dir
from tremor.streaming.runs import drain
from tremor.streaming.sessions import EVENTS, open_sessions, session_events
from tremor.streaming.sinks import read_sink, start_sink
from tremor.streaming.sources import stream_table

# Readings that land together at most, as one task may have to sort those of one participant.
LANDING_ROWS = 20_000_000

# Parts into which the readings of a participant are dealt when they wait for an enrolment.
PARTS = 16

ENROLLED_SCHEMA = "seq BIGINT, pid STRING, read_at TIMESTAMP, phone_os STRING, sample_hz INT"


def landings(table: DataFrame, path: str, least: int) -> Iterator[int]:
    """Append the readings to the Parquet table at ``path`` in the order of ``seq``, in about ``least`` parts or more.

    Each part is complete before its number is handed out. The parts have
    about equally many readings, however far apart the values of ``seq`` lie.
    """
    rows = table.agg(F.count("seq")).first()[0]
    if not rows:
        table.write.mode("append").parquet(path)
        yield 0
        return
    parts = max(least, -(-rows // LANDING_ROWS))
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(table.agg(F.percentile_approx("seq", shares)).first()[0])) if shares else []
    for number, (after, upto) in enumerate(pairwise([None, *cuts, None])):
        part = table.where("seq is not null")
        if after is not None:
            part = part.where(F.col("seq") > after)
        if upto is not None:
            part = part.where(F.col("seq") <= upto)
        part.write.mode("append").parquet(path)
        yield number


def live_wear_sessions(
    spark: SparkSession, folder: str, gap_ms: int = 60_000, lateness_ms: int = 600_000, parts: int = 4
) -> DataFrame:
    """Wear sessions published as the readings arrive, each once, when no reading can extend it any more.

    The readings land in about ``parts`` parts or more, and the stream goes on from
    its checkpoint after each. Those that came too late are kept beside the
    sessions in the sink, under ``kind=late``. Sessions that are still open
    when the last reading is in are added to the result.
    """
    work = fresh_dir(spark, "live-sessions")
    for _ in landings(readings(spark, folder), f"{work}/landed/{READINGS}.parquet", parts):
        timed = stream_table(spark, f"{work}/landed", READINGS).withColumn("t", time_ms("time"))
        events = session_events(timed.where("pid is not null and t is not null"), gap_ms, lateness_ms)
        drain([start_sink(events, f"{work}/sink", f"{work}/checkpoint", "parquet", partition_by=["kind"])])
    closed = read_sink(spark, f"{work}/sink", EVENTS, "parquet").where("kind = 'session'")
    columns = ["pid", "start_ms", "end_ms", "n"]
    return closed.select(*columns).union(open_sessions(spark, f"{work}/checkpoint").select(*columns)).select(
        "pid", ms_to_timestamp("start_ms").alias("start_at"), ms_to_timestamp("end_ms").alias("end_at"), "n"
    )


def enrolled_readings(stream: DataFrame, enrolments: DataFrame, lasting: str = "60 days") -> DataFrame:
    """Readings with the phone system and sampling rate of their participant's enrolment, whichever arrives first.

    Both are streams. A reading matches an enrolment of exactly its ``pid``
    that began at or before it, and less than ``lasting`` before. Both sides
    wait for each other and are forgotten once the newest times on both sides
    are more than ``lasting`` ahead, so that the state stays bounded. A
    participant's waiting readings are dealt to many tasks, and the few
    enrolments go to all of them.
    """
    part = F.pmod(F.xxhash64("seq"), F.lit(PARTS)).cast("int")
    arrived = (
        stream.select("seq", "pid", ms_to_timestamp(time_ms("time")).alias("read_at"), part.alias("part"))
        .where("pid is not null and read_at is not null")
        .withWatermark("read_at", lasting)
    )
    known = enrolments.select(
        F.col("pid").alias("enrolled"), "enrolled_at", "phone_os", "sample_hz", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("of_part")
    ).withWatermark("enrolled_at", lasting)
    valid = f"pid = enrolled AND part = of_part AND read_at >= enrolled_at AND read_at < enrolled_at + INTERVAL {lasting}"
    return arrived.join(known, F.expr(valid)).select("seq", "pid", "read_at", "phone_os", "sample_hz")


def stream_readings_enrolled(spark: SparkSession, folder: str) -> DataFrame:
    """The reading stream joined to the enrolment stream, appended to a checkpointed sink and read back."""
    work = fresh_dir(spark, "enrolled")
    joined = enrolled_readings(stream_table(spark, folder, READINGS, 1000), stream_table(spark, folder, PARTICIPANTS, 1000))
    drain([start_sink(joined, f"{work}/sink", f"{work}/checkpoint", "parquet")])
    return read_sink(spark, f"{work}/sink", ENROLLED_SCHEMA, "parquet")


LIVE_WEAR_SESSIONS_SQL = r"""
WITH c AS (
  SELECT pid, seq, CAST(time AS BIGINT) AS t FROM accel_readings
  WHERE pid IS NOT NULL AND regexp_full_match(time, '[0-9]{1,15}')
), m AS (SELECT *, max(t) OVER (PARTITION BY pid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS latest FROM c),
g AS (
  SELECT pid, t, coalesce(t - lag(t) OVER (PARTITION BY pid ORDER BY t) > 60000, true) AS begins
  FROM m WHERE t >= latest - 600000
), s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY pid ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT pid, make_timestamp(min(t) * 1000) AS start_at, make_timestamp(max(t) * 1000) AS end_at, count(*) AS n
FROM s GROUP BY pid, session
"""

STREAM_READINGS_ENROLLED_SQL = r"""
WITH r AS (
  SELECT seq, pid, make_timestamp(CAST(time AS BIGINT) * 1000) AS read_at FROM accel_readings
  WHERE regexp_full_match(time, '[0-9]{1,15}')
)
SELECT seq, r.pid, read_at, phone_os, sample_hz FROM r JOIN participants p
ON r.pid = p.pid AND read_at >= enrolled_at AND read_at < enrolled_at + INTERVAL 60 DAY
"""
