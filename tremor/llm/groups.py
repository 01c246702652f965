"""Linking rows into groups without gathering a group in one place.

``components`` turns links into connected components with Spark joins.
``split_groups`` cuts a large group into bounded pairs of blocks, so that
every two members still meet in exactly one cell. ``runs`` and
``local_components`` do the work inside a task on such a cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that is linked to a smaller one; component is the smallest id reachable.

    ``links`` has two integral columns, read by position. Links with a null
    end and links from an id to itself are ignored. Ids that are their own
    component's smallest are not returned, so callers treat a missing id as
    its own component. Large-star and small-star steps alternate until the
    links form stars around their smallest ids; each step aggregates before
    it joins, so a hub with many links is never held in one task.
    """
    a, b = links.columns
    stars = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("id"), F.least(a, b).cast("long").alias("to"))
        .distinct()
    )
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.union(stars.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        large = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        down = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(down, "id").where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        stars = materialize(small.union(down).distinct())
        before, seen = seen, _fingerprint(stars)
        if before == seen:
            break
    return stars.select("id", F.col("to").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to")), F.sum(F.col("id") % 1000003)).first())


def split_groups(members: DataFrame, group: str, spread: Column, weight: Column, most: int) -> DataFrame:
    """Add ``cell_a``, ``cell_b`` and ``block``: where each member meets the others of its group.

    A group whose weights add up to ``most`` or less is one cell (0, 0).
    A heavier one is cut into blocks by the hash ``spread`` and a member goes
    to the cell of its own block with every block, so any two members share
    exactly one cell: two blocks of at most about ``most`` in weight.
    """
    heavy = (
        members.groupBy(group)
        .agg(F.sum(weight).alias("__w"))
        .where(F.col("__w") > most)
        .select(group, F.ceil(2 * F.col("__w") / most).cast("int").alias("__n"))
    )
    n = F.coalesce("__n", F.lit(1))
    return (
        members.join(heavy, group, "left")
        .withColumn("block", F.pmod(spread, n).cast("int"))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("cell_a", F.least("block", "__other"))
        .withColumn("cell_b", F.greatest("block", "__other"))
        .drop("__n", "__other")
    )


def runs(batches: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """The rows of each run of equal ``keys`` in a sorted stream of batches, one frame per run."""
    held: list[pd.DataFrame] = []
    for frame in batches:
        if frame.empty:
            continue
        cols = [frame[k].to_numpy() for k in keys]
        new = np.zeros(len(frame), bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        if held and any(held[-1][k].iloc[-1] != c[0] for k, c in zip(keys, cols, strict=True)):
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        cuts = [0, *np.flatnonzero(new), len(frame)]
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            held.append(frame.iloc[start:end])
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        held.append(frame.iloc[cuts[-2] :])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions over the links (a[i], b[i])."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    while not np.array_equal(label, label[label]):
        label = label[label]
    return label
