"""Wear sessions from a live stream, published once nothing can extend them any more.

A participant's open sessions and the latest time seen are the state that the
stream keeps for them. A reading joins the sessions it comes near to, and may
bridge two; a session is final when every reading that could still extend it
would be too late to count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_STATE = "latest long, starts array<long>, ends array<long>, counts array<long>"
EVENTS = "pid string, kind string, seq long, start_ms long, end_ms long, n long"


def merge_spans(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, gap: int) -> tuple[np.ndarray, ...]:
    """Spans of time joined wherever less than or exactly ``gap`` lies between them, in order."""
    order = np.lexsort((ends, starts))
    starts, ends, counts = starts[order], ends[order], counts[order]
    reach = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.concatenate([[True], starts[1:] - reach[:-1] > gap]))
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], reach[last], np.add.reduceat(counts, first)


def session_events(readings: DataFrame, gap_ms: int = 60_000, lateness_ms: int = 600_000) -> DataFrame:
    """A stream of closed sessions and of readings that came too late, from a stream of (pid, seq, t).

    A reading is too late if its ``t`` (epoch milliseconds) lies more than
    ``lateness_ms`` before the largest one of its ``pid`` with a smaller
    ``seq``. The others form sessions that end wherever ``t`` rises by more
    than ``gap_ms``. Readings must arrive in the order of ``seq`` from one
    micro-batch to the next; within one, any order will do.

    Rows of the result have the ``kind`` ``session`` (with start, end and the
    number ``n`` of readings) or ``late`` (with ``seq``, and the reading's time
    as its start and end). The state holds, for each ``pid``, sessions of the
    last ``lateness_ms`` only. One task takes all readings that a micro-batch
    has of a ``pid``, so bound the files of a batch at the source.
    """

    def close(key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat([f[["seq", "t"]] for f in frames]).sort_values("seq")
        seq, t = new["seq"].to_numpy(np.int64), new["t"].to_numpy(np.int64)
        latest, *held = state.get if state.exists else (int(t[0]), [], [], [])
        before = np.maximum.accumulate(np.concatenate([[latest], t]))
        late = t < before[:-1] - lateness_ms
        latest = int(before[-1])
        taken = t[~late]
        spans = [np.concatenate([np.array(h, np.int64), x]) for h, x in zip(held, (taken, taken, np.ones_like(taken)), strict=True)]
        starts, ends, counts = merge_spans(*spans, gap_ms) if len(spans[0]) else spans
        closed = ends + gap_ms < latest - lateness_ms
        state.update((latest, *(x[~closed].tolist() for x in (starts, ends, counts))))
        if closed.any() or late.any():
            yield pd.DataFrame(
                {
                    "pid": key[0],
                    "kind": ["session"] * int(closed.sum()) + ["late"] * int(late.sum()),
                    "seq": pd.array([None] * int(closed.sum()) + seq[late].tolist(), "Int64"),
                    "start_ms": np.concatenate([starts[closed], t[late]]),
                    "end_ms": np.concatenate([ends[closed], t[late]]),
                    "n": np.concatenate([counts[closed], np.ones(int(late.sum()), np.int64)]),
                }
            )

    return (
        readings.select("pid", "seq", "t")
        .groupBy("pid")
        .applyInPandasWithState(close, EVENTS, _STATE, "append", GroupStateTimeout.NoTimeout)
    )


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that a stopped stream still held open, as (pid, start_ms, end_ms, n), read from its checkpoint.

    Publish them when the stream has ended for good. While it may be started
    again they belong to its state.
    """
    state = spark.read.format("statestore").load(checkpoint)
    held = F.arrays_zip(*(F.col(f"value.groupState.{c}").alias(c) for c in ("starts", "ends", "counts")))
    return state.select(F.col("key.pid").alias("pid"), F.explode(held).alias("s")).select(
        "pid", F.col("s.starts").alias("start_ms"), F.col("s.ends").alias("end_ms"), F.col("s.counts").alias("n")
    )
