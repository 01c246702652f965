"""Exact search for the highest inner products, against all products."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparison import DATA_ROOT
from tremor.llm.ball_tree import BallTree, highest_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(rows, asks, k, scale=256.0):
    """All products of every asking row, in whole numbers of any size."""
    usable = [(i, [int(np.floor(x * scale)) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (i, v) in enumerate(usable):
        if asks(i):
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for b_at, (j, w) in enumerate(usable) if b_at != at]
            out += [(i, rank, j, -minus) for rank, (minus, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(df, asks, **options):
    return sorted(map(tuple, highest_products(df, asks, **options).collect()))


@pytest.mark.parametrize("shard_rows", [3, 10_000])
def test_odd_vectors(spark, shard_rows):
    """Made-up vectors: equal ones, zeros, missing numbers, repeated ids, one much longer than the rest."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).tolist(), "x") for i in range(40)]
    rows += [(40 + i, [1.0, 0.5, 0.0, -1.0], "x") for i in range(40)]
    rows += [(80, [0.0] * 4, "x"), (81, None, "x"), (82, [1.0, None, 2.0, 3.0], "x"), (83, [float("nan")] * 4, "x")]
    rows += [(84, [float("inf"), 0.0, 0.0, 0.0], "x"), (None, [9.0] * 4, "x"), (50, [2.0] * 4, "x"), (85, [3e7, -3e7, 1.0, 0.0], "x"), (86, [], "x"), (87, [5.0], "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(df, F.col("vec_id") % 5 == 0, k=6, shard_rows=shard_rows) == expected(rows, lambda i: i % 5 == 0, 6)


def test_few_and_no_rows(spark):
    rows = [(1, [1.0, 2.0], "x"), (2, [2.0, 1.0], "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(df, F.lit(True)) == expected(rows, lambda i: True, 5)
    assert found(df.limit(1), F.lit(True)) == []
    assert found(df.limit(0), F.lit(True)) == []


def test_table_in_many_regions(spark):
    df = spark.read.parquet(os.path.join(DATA_ROOT, "odd", "embeddings.parquet"))
    rows = [tuple(r) for r in df.select("vec_id", "embedding").collect()]
    assert found(df, F.col("vec_id") % 50 == 0, shard_rows=40) == expected(rows, lambda i: i % 50 == 0, 5)


def test_search_leaves_balls_closed(spark):
    """Of 64 made-up clusters far apart, a query opens few."""
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(64, 8)) * 1000, 50, axis=0) + rng.normal(size=(3200, 8)) * 5
    tree = BallTree(np.arange(3200), np.arange(3200), np.floor(x).astype(np.int64))
    opened = []
    scores = tree.scores
    tree.scores = lambda span, query: opened.append(span) or scores(span, query)
    for _ in tree.search(tree.vectors[:20], tree.rows[:20], [None] * 20, 5):
        pass
    assert len(opened) < 20 * len([s for s in tree.spans if s]) / 4
