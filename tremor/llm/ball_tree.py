"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards that each cover one region of space, and every
shard is a tree of balls. No vector in a ball can have a higher inner product
with a query than the one with its centre plus the query's length times the
radius. A search therefore opens the most promising ball first and stops when
no other can beat the worst result it holds.

Each query is first answered in the region it lies in. The score of its last
result then goes along to the other regions: only those whose bound reaches
that score are searched at all.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.groups import runs
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

# Vectors of a leaf, of a shard, and queries that one task answers over a shard.
LEAF, SHARD_ROWS, QUERY_ROWS = 64, 10_000, 5_000

# Up to about so many regions are laid out by a sample of vectors; every vector is then dealt to one.
SAMPLE, MOST_REGIONS = 8192, 1024

_LARGEST = 2**63 - 1


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def _bound(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The highest whole number that an inner product with a vector in each ball can be, rounding errors included."""
    reach = _length(queries)[:, None]
    highest = queries @ centres.T + reach * radii
    return np.floor(highest + 1e-10 * reach * (_length(centres) + radii) + 1e-6)


class BallTree:
    """Vectors of whole numbers, with their ids and the rows they come from."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        x = vectors.astype(np.float64)
        order: list[np.ndarray] = []
        spans, children, centres, radii, least = [], [], [], [], []
        placed = 0
        waiting = [(np.lexsort((rows, ids)), None)]
        while waiting:
            some, parent = waiting.pop()
            node = len(spans)
            if parent is not None:
                children[parent].append(node)
            inside = x[some]
            centre = inside.mean(0) if len(some) else np.zeros(x.shape[1])
            far = _length(inside - centre)
            centres.append(centre)
            radii.append(far.max(initial=0.0))
            least.append(int(ids[some].min()) if len(some) else 0)
            children.append([])
            if len(some) <= leaf:
                spans.append((placed, placed + len(some)))
                order.append(some)
                placed += len(some)
                continue
            spans.append(None)
            if radii[-1]:
                one = inside[far.argmax()]
                other = inside[_length(inside - one).argmax()]
                some = some[np.argsort(inside @ (other - one), kind="stable")]
            half = len(some) // 2
            waiting += [(some[half:], node), (some[:half], node)]
        at = np.concatenate(order)
        self.ids, self.rows, self.vectors, self.x = ids[at], rows[at], vectors[at], x[at]
        self.spans, self.children, self.least = spans, children, least
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.largest = float(np.abs(x).max(initial=0.0))

    def scores(self, span: tuple[int, int], query: np.ndarray) -> np.ndarray:
        """Inner products of a leaf's vectors with a query, exact; what exceeds 64 bits is cut to their limits."""
        if self.largest * float(np.abs(query).max(initial=0)) * len(query) < 2**53:
            return (self.x[slice(*span)] @ query.astype(np.float64)).astype(np.int64)
        whole = query.tolist()
        sums = (sum(map(int.__mul__, v, whole)) for v in self.vectors[slice(*span)].tolist())
        return np.array([max(-_LARGEST, min(_LARGEST, s)) for s in sums], np.int64)

    def search(self, queries: np.ndarray, own: np.ndarray, worst: list, k: int) -> Iterator[list[tuple[int, int, int]]]:
        """For each query the best ``k`` or fewer of (-score, id, row), without the row ``own``.

        ``worst`` has for each query the (-score, id) that results must beat, or None.
        """
        bounds = -_bound(queries.astype(np.float64), self.centres, self.radii)
        for query, mine, known, bound in zip(queries, own.tolist(), worst, bounds, strict=True):
            best: list[tuple[int, int, int]] = []
            limit = known or (math.inf, 0)
            open_ = [(bound[0], self.least[0], 0)]
            while open_ and open_[0][:2] <= limit:
                node = heapq.heappop(open_)[2]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(open_, (bound[child], self.least[child], child))
                    continue
                start, _ = span = self.spans[node]
                minus = -self.scores(span, query)
                for i in np.flatnonzero(minus <= limit[0]).tolist():
                    row = int(self.rows[start + i])
                    if row != mine:
                        best.append((int(minus[i]), int(self.ids[start + i]), row))
                best = sorted(best)[:k]
                if len(best) == k:
                    limit = min(limit, best[-1][:2])
            yield [b for b in best if b[:2] <= limit]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of up to ``width`` numbers as rows; what a shorter one lacks is zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _answers(shards: DataFrame, asked: DataFrame, k: int, width: int) -> DataFrame:
    """(query, query_id, score, id, row): up to ``k`` results for each query in each shard it is asked in.

    ``shards`` has (region, part, id, row, vector), ``asked`` has (region,
    part, query, query_id, vector, worst_score, worst_id).
    """
    unit = ["region", "part", "block"]
    blocks = asked.groupBy("region", "part").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    nothing = F.lit(None).cast("long")
    held = shards.join(blocks, ["region", "part"]).select(
        "region", "part", each, F.lit(0).alias("kind"), "id", "row", "vector", nothing.alias("worst_score"), nothing.alias("worst_id")
    )
    asking = asked.join(blocks, ["region", "part"]).select(
        "region",
        "part",
        F.pmod(F.xxhash64("query"), F.col("blocks")).cast("int").alias("block"),
        F.lit(1).alias("kind"),
        F.col("query_id").alias("id"),
        F.col("query").alias("row"),
        "vector",
        "worst_score",
        "worst_id",
    )

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, shard = None, None
        for some in runs(frames, [*unit, "kind"]):
            here = tuple(some[unit].iloc[0])
            vectors = _matrix(some["vector"], width)
            ids, rows = some["id"].to_numpy(np.int64), some["row"].to_numpy(np.int64)
            if some["kind"].iloc[0] == 0:
                tree, shard = BallTree(ids, rows, vectors), here
                continue
            if shard != here:  # by chance, a region's part can be without vectors
                continue
            known = zip(some["worst_score"], some["worst_id"], strict=True)
            worst = [None if pd.isna(score) else (-int(score), int(id_)) for score, id_ in known]
            found = [
                (row, id_, -minus, other, place)
                for row, id_, best in zip(rows.tolist(), ids.tolist(), tree.search(vectors, rows, worst, k), strict=True)
                for minus, other, place in best
            ]
            yield pd.DataFrame(found, columns=["query", "query_id", "score", "id", "row"])

    return (
        held.unionByName(asking)
        .repartition(*unit)
        .sortWithinPartitions(*unit, "kind")
        .mapInPandas(search, "query long, query_id long, score long, id long, row long")
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best results of each query, with their rank from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(
    vectors: DataFrame,
    asks: Column,
    k: int = 5,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """For each row that meets ``asks``, the ``k`` other rows with the highest inner products.

    Returns ``query_id``, ``rank`` (from 1), the other row's id and ``score``.
    Every component x counts as the whole number floor(scale * x), so that
    scores are exact; of equal scores the smaller id comes first. A query
    with fewer than ``k`` other rows gets them all.

    Rows without an id take no part, and neither do those whose vector is null
    or holds a null, NaN or infinite number. A shorter vector counts as if it
    ended in zeros. Repeated rows are each a row: they are found, and ask, as
    often as they occur. Scores and components beyond 64 bits count as the
    largest such number. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
        )
        .where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = materialize(rows)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)
    sample = rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("vector").toPandas()
    wanted = min(MOST_REGIONS, -(-count // shard_rows) or 1)
    nothing = np.zeros(len(sample), np.int64)
    layout = BallTree(nothing, nothing, _matrix(sample["vector"], width), max(1, -(-len(sample) // wanted)))
    centres = layout.centres[[i for i, span in enumerate(layout.spans) if span]]

    def deal(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x = _matrix(f["vector"], width).astype(np.float64)
            far = (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)
            region = far.argmin(1)
            yield f.assign(region=region.astype(np.int32), away=_length(x - centres[region]))

    dealt = materialize(rows.mapInPandas(deal, "id long, vector array<long>, asks boolean, row long, region int, away double"))
    sizes = dealt.groupBy("region").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas().set_index("region")
    radii = sizes["radius"].reindex(range(len(centres))).to_numpy(float)
    parts = vectors.sparkSession.createDataFrame(
        [(int(r), -(-int(n) // shard_rows)) for r, n in sizes["n"].items()], "region int, parts int"
    )
    dealt = dealt.join(F.broadcast(parts), "region").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
    shards = dealt.select("region", "part", "id", "row", "vector")
    queries = dealt.where("asks").select("region", F.col("row").alias("query"), F.col("id").alias("query_id"), "vector")
    nowhere = F.lit(None).cast("long")

    def in_all_parts(asked: DataFrame) -> DataFrame:
        return asked.join(F.broadcast(parts), "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    at_home = in_all_parts(queries.withColumn("worst_score", nowhere).withColumn("worst_id", nowhere))
    first = materialize(_best(_answers(shards, at_home, k, width), k))
    last = first.where(F.col("rank") == k).select("query", F.col("score").alias("worst_score"), F.col("id").alias("worst_id"))

    def elsewhere(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            bounds = _bound(_matrix(f["vector"], width).astype(np.float64), centres, np.nan_to_num(radii, nan=0.0))
            score = f["worst_score"].to_numpy(float, na_value=-math.inf)
            # a whole number that a double can't hold is rounded, here to be on the safe side
            may = (bounds >= score[:, None] - np.abs(np.nan_to_num(score, neginf=0.0))[:, None] * 1e-15) & ~np.isnan(radii)
            may[np.arange(len(f)), f["region"]] = False
            at, region = np.nonzero(may)
            yield f.iloc[at].assign(region=region.astype(np.int32))

    schema = "region int, query long, query_id long, vector array<long>, worst_score long, worst_id long"
    others = materialize(
        queries.join(last, "query", "left")
        .select("region", "query", "query_id", "vector", "worst_score", "worst_id")
        .mapInPandas(elsewhere, schema)
    )
    found = first.drop("rank").unionByName(_answers(shards, in_all_parts(others), k, width))
    return _best(found, k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def highest_products_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth row of ``embeddings`` among all other rows."""
    return highest_products(load_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
