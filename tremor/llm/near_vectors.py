"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions, several times over, and
each projection is decoded to its nearest point of the E8 lattice, the
densest packing in eight dimensions. Vectors at a small angle mostly decode
to the same point or to neighbouring ones, so the rows of a table also probe
the neighbouring cells they nearly fell into. Every pair that meets in a cell
is then verified by its exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.groups import components, local_components, runs, split_groups
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

# Rows of one block: two blocks and their cosine matrix fit easily in a Python worker.
BLOCK_ROWS = 3000


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point of D8 (integers with an even sum) to each row."""
    y = np.rint(x)
    odd = np.flatnonzero(y.sum(1) % 2)
    if len(odd):
        gap = x[odd] - y[odd]
        worst = np.abs(gap).argmax(1)
        rows = np.arange(len(odd))
        y[odd, worst] += np.where(gap[rows, worst] >= 0, 1.0, -1.0)
    return y


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row of eight numbers, doubled so that it is integral."""
    whole = _nearest_even(x)
    half = _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return (2 * np.where(closer[:, None], half, whole)).astype(np.int64)


def _shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: from a lattice point to its neighbours."""
    pairs = [
        s * np.eye(8)[i] + t * np.eye(8)[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)
    ]
    signs = np.array(np.meshgrid(*[[0.5, -0.5]] * 8)).reshape(8, -1).T
    return np.vstack([pairs, signs[(signs < 0).sum(1) % 2 == 0]])


NEIGHBOURS = _shortest_vectors()


def cell_keys(unit: np.ndarray, tables: int, width: float, probes: int, seed: int = 7) -> np.ndarray:
    """Cell numbers of unit vectors: (rows, tables, 1 + probes), own cell first, then the nearest neighbours.

    A cell number is a 64-bit hash of table and lattice point. The
    projections depend only on ``seed`` and the vectors' length.
    """
    rng = np.random.default_rng(seed)
    dim = unit.shape[1]
    mix = rng.integers(1, 2**62, (tables, 9), dtype=np.int64) | 1
    out = np.empty((len(unit), tables, 1 + probes), np.int64)
    for t in range(tables):
        plane = np.linalg.qr(rng.standard_normal((max(dim, 8), 8)))[0][:dim]
        x = unit @ plane * (np.sqrt(dim) / width)
        own = nearest_e8(x)
        out[:, t, 0] = (own * mix[t, :8]).sum(1) + mix[t, 8]
        if probes:
            nearness = (x - own / 2) @ NEIGHBOURS.T
            near = np.argpartition(-nearness, probes - 1, axis=1)[:, :probes]
            for p in range(probes):
                there = own + (2 * NEIGHBOURS[near[:, p]]).astype(np.int64)
                out[:, t, 1 + p] = (there * mix[t, :8]).sum(1) + mix[t, 8]
    return out


def _unit(vectors: pd.Series, number: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit rows, in double precision, of vectors stored as bytes: one pair of arrays for each length."""
    lengths = vectors.str.len().to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        rows = np.frombuffer(b"".join(vectors.iloc[at]), number).astype(np.float64).reshape(len(at), -1)
        yield at, rows / np.linalg.norm(rows / np.abs(rows).max(1)[:, None], axis=1)[:, None] / np.abs(rows).max(1)[:, None]


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    tables: int = 12,
    width: float = 1.5,
    probes: int = 1,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when the cosine of their angle, in double
    precision, is at least ``threshold``; ``n_links`` counts the other
    vectors a vector is linked with, ``component_id`` is the smallest id it
    reaches over links and ``kept`` marks the vector that bears that id.

    ``tables`` lattice tables with cells of size ``width`` propose the pairs.
    The defaults find about 98 of 100 pairs at a cosine of exactly 0.9 and
    nearly all closer ones. A smaller ``width`` with more tables proposes
    fewer unrelated pairs, which pays off over billions of vectors.

    Rows whose vector is null, empty, all zero or holds a null, NaN or
    infinite number link with nothing, and neither do rows without an id;
    vectors of different lengths do not link. Equal vectors are compared once
    and counted as often as they occur. Rows that share an id share their
    links. Other columns are ignored.

    Cells are dealt out as numbers of rows and cells; the vectors join them
    once, in the precision they are stored in.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    number = np.float32 if single else np.float64
    vector = F.col(vector_col).cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
    usable = (
        F.col("id").isNotNull()
        & F.coalesce(F.size("vector") > 0, F.lit(False))
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialize(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("row", F.monotonically_increasing_id())
    )

    def packed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f.assign(vector=[np.asarray(v, number).tobytes() for v in f["vector"]])

    def to_cells(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in packed(frames):
            for at, unit in _unit(f["vector"], number):
                keys = cell_keys(unit, tables, width, probes).reshape(len(at), -1) + unit.shape[1]
                yield pd.DataFrame({"row": np.repeat(f["row"].to_numpy()[at], keys.shape[1]), "cell": keys.ravel()})

    def linked(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in runs(frames, ["cell", "cell_a", "cell_b"]):
            if len(cell) > 1:
                ((_, unit),) = _unit(cell["vector"], number)
                yield from _links_in_cell(cell, unit, threshold, lambda unit: cell_keys(unit, tables, width, probes))

    cells = materialize(distinct.select("row", "vector").mapInPandas(to_cells, "row long, cell long"))
    where = ["cell", "cell_a", "cell_b"]
    found = materialize(
        split_groups(cells, "cell", F.xxhash64("row"), F.lit(1), 2 * BLOCK_ROWS)
        .join(distinct.mapInPandas(packed, "vector binary, id long, copies long, row long"), "row")
        .drop("row")
        .repartition(*where)
        .sortWithinPartitions(*where)
        .mapInPandas(linked, "id long, links long, least long")
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select("id", "least"))
    groups = (
        distinct.join(counts, "id", "left")
        .join(reached, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )


def _links_in_cell(cell: pd.DataFrame, unit: np.ndarray, threshold: float, keys_of) -> Iterator[pd.DataFrame]:
    """Links among one cell's vectors: how many each gains here, and the smallest id it reaches.

    A pair may meet in several cells; it is counted only in the one with the
    smallest number among the cells that both vectors belong to.
    """
    here, first, second = (int(cell[k].iloc[0]) for k in ("cell", "cell_a", "cell_b"))
    ids, copies, block = (cell[k].to_numpy() for k in ("id", "copies", "block"))
    left = np.flatnonzero(block == first)
    right = np.flatnonzero(block == second)
    gained = np.zeros(len(ids), np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(left), 500):
        some = left[start : start + 500]
        i, j = np.nonzero(unit[some] @ unit[right].T >= threshold)
        i, j = some[i], right[j]
        if first == second:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        ends.append((i, j))
        used, place = np.unique(np.concatenate([i, j]), return_inverse=True)
        keys = np.sort(keys_of(unit[used]).reshape(len(used), -1) + unit.shape[1], axis=1)
        for at in range(0, len(i), 20_000):
            a, b = i[at : at + 20_000], j[at : at + 20_000]
            mine, other = keys[place[: len(i)][at : at + 20_000]], keys[place[len(i) :][at : at + 20_000]]
            shared = np.zeros(mine.shape, bool)
            for k in range(other.shape[1]):
                shared |= mine == other[:, k : k + 1]
            counts = mine[np.arange(len(a)), shared.argmax(1)] == here
            np.add.at(gained, a[counts], copies[b[counts]])
            np.add.at(gained, b[counts], copies[a[counts]])
    if ends:
        a, b = (np.concatenate(x) for x in zip(*ends, strict=True))
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        least = ids[order][local_components(len(ids), rank[a], rank[b])][rank]
        hit = np.zeros(len(ids), bool)
        hit[a] = hit[b] = True
        yield pd.DataFrame({"id": ids[hit], "links": gained[hit], "least": least[hit]})


def near_vectors_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all rows of the ``embeddings`` table, at a cosine of 0.9."""
    return near_vectors(load_table(spark, folder, "embeddings"))
