"""Mixing, near copies, packing and shards against plain computations over all rows or all possibilities."""

import math
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from comparison import DATA_ROOT
from tremor.llm import mixing, near_text, packing, sharding


def _documents(spark, name):
    return spark.read.parquet(os.path.join(DATA_ROOT, name, "documents.parquet")).select("doc_id", "text", "source").collect()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_mix_aims_at_the_right_targets(spark, name):
    docs = _documents(spark, name)
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs]
    total = Counter()
    for d, size in zip(docs, sizes, strict=True):
        total[d.source] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        open_ = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_} | {s: 3.0 * total[s] for s in full}
        above = {s for s in open_ if target[s] > 3 * total[s]}
        if not above:
            break
        full |= above
    want = sorted((-1 if d.doc_id is None else d.doc_id, size, total[d.source], round(target[d.source], 3)) for d, size in zip(docs, sizes, strict=True))
    got = mixing.mix_of_table(spark, os.path.join(DATA_ROOT, name)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in got) == want


def _weighted_shingles(texts):
    """Per text, the weight of each five-word shingle: how often it occurs, times how rare its words are."""
    words = [[w for w in (re.sub(r"^[\W_]+|[\W_]+$", "", w) for w in (t or "").lower().split()) if w] for t in texts]
    documents = sum(map(bool, words))
    found_in = Counter(w for ws in words for w in set(ws))
    rarity = {w: 1 + min(1.0, math.log(documents / n) / math.log(1000)) for w, n in found_in.items()}
    bags = []
    for ws in words:
        n = min(5, len(ws))
        times = Counter(tuple(ws[i : i + n]) for i in range(len(ws) - n + 1)) if n else {}
        bags.append({s: k * sum(rarity[w] for w in s) / n for s, k in times.items()})
    return bags


def test_near_copies_match_all_pairs(spark):
    """Pairs within a hair of the threshold could fall on either side of it; the table has none."""
    docs = _documents(spark, "sf0.001")
    bags = _weighted_shingles([d.text for d in docs])
    weight = [sum(b.values()) for b in bags]
    least = {d.doc_id: d.doc_id for d in docs}
    links = []
    for i, j in combinations(range(len(docs)), 2):
        if weight[i] and weight[j] and min(weight[i], weight[j]) >= 0.79 * max(weight[i], weight[j]):
            shared = sum(min(w, bags[j].get(s, 0)) for s, w in bags[i].items())
            similar = shared / (weight[i] + weight[j] - shared)
            assert abs(similar - 0.8) > 1e-6
            if similar >= 0.8:
                links.append((docs[i].doc_id, docs[j].doc_id))
    assert links
    for _ in docs:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = near_text.near_duplicates_of_table(spark, os.path.join(DATA_ROOT, "sf0.001")).collect()
    assert {r.doc_id: r.class_id for r in got} == least


def _partitions(items):
    if not items:
        yield []
        return
    for rest in _partitions(items[1:]):
        yield [[items[0]], *rest]
        for i, part in enumerate(rest):
            yield [*rest[:i], [items[0], *part], *rest[i + 1 :]]


def test_packing_costs_little_more_than_the_best_one():
    """All ways to pack six pieces are tried; over many sets of pieces, best fit costs at most a twentieth more."""
    rng = np.random.default_rng(8)

    def least_cost(sizes):
        fits = [min((packing.cost(n) for n in packing.LENGTHS if n >= size), default=math.inf) for size in sizes]
        return sum(fits)

    ours = best = 0.0
    for _ in range(200):
        sizes = np.exp(rng.uniform(math.log(20), math.log(8192), 6)).astype(int).tolist()
        ours += sum(map(packing.cost, packing.pack(sizes)[2].tolist()))
        best += min(least_cost([sum(part) for part in parts]) for parts in _partitions(sizes))
    assert best <= ours <= 1.05 * best


def test_shards_are_nearly_as_even_as_possible():
    """All ways to place ten groups in two shards are tried."""
    rng = np.random.default_rng(9)
    ours = best = 0.0
    sides = np.array([[n >> i & 1 for i in range(10)] for n in range(512)])
    for _ in range(200):
        groups = rng.integers(1, 100, (10, 3)).astype(float)
        share = groups / groups.sum(0)
        ours += np.abs(sharding.place(groups, 2) @ share - 0.5).max()
        best += np.abs(sides @ share - 0.5).max(1).min()
    assert best <= ours <= best + 200 * 0.1
