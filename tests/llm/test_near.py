"""Near-duplicate texts and vectors against brute force, on small made-up rows."""

import numpy as np
import pandas as pd
import pytest

from tremor.llm.groups import components
from tremor.llm.near_text import Vocabulary, _meetings, candidate_links, near_duplicates, shingles, similar_pairs, weighted_samples
from tremor.llm.near_vectors import near_vectors, nearest_e8


def _words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 3000, n)]


def test_near_copies_are_grouped_and_others_left_alone(spark):
    rng = np.random.default_rng(0)
    rows, family = [], {}
    for g in range(40):
        base = _words(rng, 200)
        for copy in range(1 + g % 4):
            words = list(base)
            if copy:
                words[int(rng.integers(0, 200))] = "edited"
            rows.append((len(rows), " ".join(words), "x"))
            family[len(rows) - 1] = g
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "...", "x"), (None, "a b", "x"), (1003, "one two", "x"), (1004, "One, two!", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    for i, g in family.items():
        assert got[i].class_id == min(j for j, h in family.items() if h == g)
    assert [got[i].class_id for i in (1000, 1001, 1002, None, 1003, 1004)] == [1000, 1001, 1002, None, 1003, 1003]
    assert got[None].kept and not got[1004].kept


def _crowded_bucket():
    """60 unlike samples in one bucket, each of them twice."""
    samples = [x.tobytes() for x in np.random.default_rng(6).integers(0, 256, (60, 48)).astype(np.uint8)]
    return pd.DataFrame({"id": np.arange(120), "bucket": 7, "sample": samples * 2})


def test_few_texts_of_a_crowded_bucket_are_held_at_once():
    rows = _crowded_bucket()
    out = list(_meetings((rows[i : i + 10] for i in range(0, 120, 10)), 8))
    returned = [x for x in out if "sample" in x]
    assert sorted(pd.concat(returned)["id"]) == list(range(120))
    assert max(map(len, returned)) <= 18


def test_texts_of_a_crowded_bucket_meet_in_blocks(spark):
    rows = _crowded_bucket()
    sketches = spark.createDataFrame([(int(i), [7], s) for i, s in zip(rows["id"], rows["sample"], strict=True)], "id long, buckets array<long>, sample binary")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch, "10")
    try:
        found = components(candidate_links(sketches, most=8)).collect()
    finally:
        spark.conf.unset(batch)
    assert sorted(map(tuple, found)) == [(i + 60, i) for i in range(60)]


def test_no_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(1)
    vocabulary = Vocabulary({})
    agreed, similar = [], []
    for _ in range(60):
        a = _words(rng, 300)
        b = list(a)
        for i in rng.integers(0, 300, 12):
            b[i] = "other"
        bags = [shingles(vocabulary.words(" ".join(t)), vocabulary) for t in (a, b)]
        both = weighted_samples(
            np.concatenate([x[0] for x in bags]), np.concatenate([x[1] * x[2] for x in bags]), np.array([0, len(bags[0][0])])
        )
        agreed.append((both[0] == both[1]).mean())
        w = [dict(zip(x[0].tolist(), x[1] * x[2], strict=True)) for x in bags]
        low = sum(min(w[0].get(k, 0), w[1].get(k, 0)) for k in {*w[0], *w[1]})
        similar.append(low / (sum(w[0].values()) + sum(w[1].values()) - low))
        assert sum(len(i) for i, _ in similar_pairs(bags, similar[-1] - 1e-6)) == 1
        assert sum(len(i) for i, _ in similar_pairs(bags, similar[-1] + 1e-6)) == 0
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.03


def test_pairs_of_many_texts_come_in_pieces():
    """600 made-up texts, of which every third says the same as one of the first 100, a word aside."""
    rng = np.random.default_rng(5)
    vocabulary = Vocabulary({})
    texts = [_words(rng, 60) for _ in range(600)]
    want = set()
    for i in range(102, 600, 3):
        texts[i] = [*texts[i % 100][:-1], f"end{i}"]
        want |= {(j, i) for j in range(i) if j % 100 == i % 100 and (j < 100 or j % 3 == 0)}
    bags = [shingles(vocabulary.words(" ".join(t)), vocabulary) for t in texts]
    assert {(int(a), int(b)) for i, j in similar_pairs(bags, 0.8) for a, b in zip(i, j, strict=True)} == want


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).uniform(-2, 2, (500, 8))
    points = nearest_e8(x)
    assert ((points % 2 == 0).all(1) | (points % 2 == 1).all(1)).all()
    assert (points.sum(1) % 4 == 0).all()
    assert np.linalg.norm(x - points / 2, axis=1).max() <= 1 + 1e-9


@pytest.mark.parametrize("noise, number", [(0.02, "double"), (0.05, "double"), (0.05, "float")])
def test_vector_links_match_brute_force(spark, noise, number):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 64))
    x = np.vstack([base, base[:60] + noise * rng.standard_normal((60, 64)), base[:5], base[:1]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(500, None), (501, [0.0] * 64), (502, [float("nan")] * 64), (503, [None, 1.0]), (504, []), (None, base[0].tolist()), (505, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + [(*r, 0) for r in odd], f"vec_id long, embedding array<{number}>, id int")
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    for i in range(len(x)):
        assert got[i].n_links == near[i].sum() - 1
        assert got[i].component_id == np.flatnonzero(near[i]).min()
        assert got[i].kept == (got[i].component_id == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(500, 506))
    assert got[None].component_id is None


def test_vectors_that_share_an_id_are_told_apart(spark):
    """Made-up vectors: two different ones have id 1, and each has a near one of its own."""
    a, b = np.eye(8)[0], np.eye(8)[1]
    rows = [(1, a), (1, b), (2, a + 0.01 * b), (3, b + 0.01 * a), (3, b + 0.01 * a)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id, r.component_id) for r in near_vectors(frame).collect())
    assert got == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1)]
    assert near_vectors(frame.limit(0)).count() == 0
