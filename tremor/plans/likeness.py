"""Finding participants whose movement rose and fell together.

Profiles are compared by their correlation over the blocks of time that two
participants share. Participants who began at about the same time form a
group. Groups without a common day are never compared; two that have one are
compared as matrices in one task, which passes on only the best few for each
participant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.plans.activity import levels
from tremor.sources.tables import readings
from tremor.sources.workspace import materialize

BLOCK_MS = 600_000
BLOCKS_PER_DAY = 144

# Participants of one group, and blocks of time that are compared at once.
GROUP = 1000
COLUMNS = 2048

# Correlations are rounded to so many digits, so that errors of calculation don't decide ranks.
DIGITS = 12


def _sparse(profiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, block, level) of all profiles."""
    rows = np.repeat(np.arange(len(profiles)), profiles["blocks"].str.len().to_numpy(int))
    return rows, np.concatenate(profiles["blocks"].to_list()), np.concatenate(profiles["levels"].to_list())


def correlations(a: pd.DataFrame, b: pd.DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every profile of ``a`` with every one of ``b``, and how many blocks both have.

    A profile has equally long arrays ``blocks`` and ``levels``. The correlation
    is NaN for fewer than ``least`` common blocks, or if either profile is
    constant there. Sums over the blocks are gathered a few columns at a time.
    """
    sides = [_sparse(a), _sparse(b)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    middle = np.mean(sides[0][2])
    sums = np.zeros((6, len(a), len(b)))
    for at in range(0, len(common), COLUMNS):
        columns = common[at : at + COLUMNS]
        dense = []
        for (row, block, level), size in zip(sides, (len(a), len(b)), strict=True):
            place = np.minimum(np.searchsorted(columns, block), len(columns) - 1)
            here = columns[place] == block
            there, value = np.zeros((2, size, len(columns)))
            there[row[here], place[here]] = 1
            value[row[here], place[here]] = level[here] - middle
            dense.append((there, value))
        (in_a, x), (in_b, y) = dense
        pairs = ((in_a, in_b), (x, in_b), (in_a, y), (x * x, in_b), (in_a, y * y), (x, y))
        sums += np.array([left @ right.T for left, right in pairs])
    n, x, y, xx, yy, xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = xx - x * x / n, yy - y * y / n
        r = np.where(n >= least, (xy - x * y / n) / np.sqrt(spread_x * spread_y), np.nan)
    # Where next to nothing is left of a sum of squares, rounding may hide that a profile is constant.
    for i, j in zip(*np.nonzero((n >= least) & ((spread_x <= 1e-6 * xx) | (spread_y <= 1e-6 * yy))), strict=True):
        _, at_a, at_b = np.intersect1d(a["blocks"].iloc[i], b["blocks"].iloc[j], return_indices=True)
        p, q = a["levels"].iloc[i][at_a], b["levels"].iloc[j][at_b]
        r[i, j] = np.corrcoef(p, q)[0, 1] if np.ptp(p) and np.ptp(q) else np.nan
    return np.clip(np.round(r, DIGITS), -1, 1), n.astype(np.int64)


def alike_participants(spark: SparkSession, folder: str, best: int = 3, least: int = 30) -> DataFrame:
    """For each participant the ``best`` others whose level of movement rose and fell most alike.

    Levels are means over ten minutes. ``likeness`` is their correlation over
    the ``n_blocks`` that both participants have, of which there must be
    ``least``. Of equal ones the smaller id comes first.
    """
    points = levels(readings(spark, folder), BLOCK_MS).select("pid", F.struct((F.col("start_ms") / BLOCK_MS).cast("long").alias("block"), "level").alias("p"))
    profiles = materialize(
        points.groupBy("pid")
        .agg(F.array_sort(F.collect_list("p")).alias("p"))
        .where(F.size("p") >= least)
        .select("pid", F.col("p.block").alias("blocks"), F.col("p.level").alias("levels"))
    )
    groups = -(-profiles.count() // GROUP) or 1
    grouped = materialize(
        profiles.repartitionByRange(groups, F.col("blocks")[0], "pid").withColumn("group", F.spark_partition_id())
    )
    days = grouped.select("group", F.explode(F.array_distinct(F.transform("blocks", lambda x: F.floor(x / BLOCKS_PER_DAY)))).alias("day")).distinct()
    meeting = days.join(days.withColumnRenamed("group", "other"), "day").where("group <= other").select("group", "other").distinct()
    cells = meeting.select(F.col("group").alias("a"), F.col("other").alias("b"), F.explode(F.array_distinct(F.array("group", "other"))).alias("group"))

    def compare(key: tuple[int, int], cell: pd.DataFrame) -> pd.DataFrame:
        sides = [cell[cell["group"] == g].reset_index(drop=True) for g in key]
        r, n = correlations(*sides, least)
        if key[0] == key[1]:
            np.fill_diagonal(r, np.nan)
        found = [_best_of(*sides, r, n, best)]
        if key[0] != key[1]:
            found.append(_best_of(*sides[::-1], r.T, n.T, best))
        return pd.concat(found)

    schema = "pid string, other_pid string, likeness double, n_blocks long"
    compared = grouped.join(cells, "group").groupBy("a", "b").applyInPandas(compare, schema)
    order = Window.partitionBy("pid").orderBy(F.desc("likeness"), "other_pid")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("pid", "rank", "other_pid", "likeness", "n_blocks")


def _best_of(a: pd.DataFrame, b: pd.DataFrame, r: np.ndarray, n: np.ndarray, best: int) -> pd.DataFrame:
    """The ``best`` profiles of ``b`` for each of ``a``, in which equal ones go by id."""
    by_id = np.argsort(b["pid"].to_numpy(object), kind="stable")
    first = by_id[np.argsort(-r[:, by_id], axis=1, kind="stable")[:, :best]]  # NaN comes last
    rows = np.repeat(np.arange(len(a)), first.shape[1])
    columns = first.ravel()
    out = pd.DataFrame(
        {"pid": a["pid"].to_numpy()[rows], "other_pid": b["pid"].to_numpy()[columns], "likeness": r[rows, columns], "n_blocks": n[rows, columns]}
    )
    return out[out["likeness"].notna()]
