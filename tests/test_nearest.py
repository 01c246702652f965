"""Nearest rows in time, against a search through all rows."""

import random

from comparison import assert_same, duck_for
from tremor.operators.nearest import nearest_in_time
from tremor.plans import pairs


def expected(left, right):
    out = []
    for g, t, seq in left:
        near = min(((abs(u - t), u, s) for h, u, s in right if h == g), default=None)
        out.append((g, t, seq, near and near[1:]))
    return sorted(out, key=repr)


def test_nearest_across_buckets_and_groups(spark):
    """Made-up times: many equal, some before 1970, with wide holes, and groups that one side lacks."""
    rng = random.Random(3)

    def rows(n, groups):
        return [(rng.choice(groups), rng.choice([rng.randint(-60, 60), rng.randint(0, 9), 5, 400]), i) for i in range(n)]

    left, right = rows(300, ["a", None, "left only"]), rows(80, ["a", None, "right only"])
    schema = "g string, t long, seq long"
    for width in (1, 7, 1000):
        got = nearest_in_time(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "t", "seq", ["seq"], ["g"], width)
        found = [(r.g, r.t, r.seq, r.nearest and tuple(r.nearest)) for r in got.collect()]
        assert sorted(found, key=repr) == expected(left, right)


def test_nothing_to_pair_with(spark):
    left = spark.createDataFrame([(1, 2)], "t long, seq long")
    assert [r.nearest for r in nearest_in_time(left, left.limit(0), "t", "seq", ["seq"]).collect()] == [None]
    assert nearest_in_time(left.limit(0), left, "t", "seq", ["seq"]).count() == 0


def test_reading_pairs(spark, any_dir):
    assert_same(pairs.nearest_reading_pairs(spark, any_dir), duck_for(any_dir), pairs.NEAREST_READING_PAIRS_SQL)
