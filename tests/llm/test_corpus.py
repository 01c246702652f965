"""Exact dedup, mixing, sharding, packing, token files and quality scores on small rows and tables."""

import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from comparison import DATA_ROOT
from tremor.llm import exact_index, mixing, packing, quality, sharding, token_files
from tremor.llm.encoding import Encoder, default_tokenizer, tokenizer_json
from tremor.sources.workspace import fresh_dir

ODD_ROWS = [(1, "a  b", "s"), (2, "a b", "s"), (2, "a b", None), (3, None, "t"), (None, "", "t"), (4, "long " * 9000, None)]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(DATA_ROOT, request.param)


def test_exact_duplicates_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(exact_index.EXACT_DUPLICATES_SQL).fetchall()
    got = exact_index.exact_duplicates_of_table(spark, folder).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_directory_splits_only_overfull_buckets():
    assert exact_index.directory({0: 90, 1 << 15: 3}, 93) == (1, [0, 0])
    assert exact_index.directory({0: 90, 1 << 15: 3}, 92) == (1, [0, 1])
    assert exact_index.directory({0: 90, 1 << 14: 5, 1 << 15: 3}, 92) == (2, [0, 1, 2, 2])
    assert exact_index.directory({0: 90}, 10)[0] == exact_index.MOST_BITS


def test_look_up_finds_texts_of_another_table(spark):
    index = fresh_dir(spark, "index")
    exact_index.write_index(spark.createDataFrame(ODD_ROWS, SCHEMA), index)
    found = exact_index.look_up(spark.createDataFrame([(9, "a\tb"), (10, "new")], "doc_id long, text string"), index)
    assert {r.id: r.keep_id for r in found.collect()} == {9: 1, 10: None}


def test_owners_compare_texts_whose_hashes_collide():
    """Made-up rows of two buckets, in which different texts share a hash, over several batches."""
    rows = [(0, 5, b"b", 7, 1), (0, 5, b"a", 3, 2), (0, 5, b"b", 4, 1), (0, 6, b"a", exact_index.NO_ID, 1), (1, 6, b"a", 2, 1)]
    frames = [pd.DataFrame(part, columns=["bucket", "hash", "text", "id", "n"]) for part in (rows[:2], rows[2:3], rows[3:])]
    found = pd.concat(exact_index._chained(frames)).drop(columns="text_sha256")
    assert found.astype(object).values.tolist() == [[0, 5, 0, 3, 2], [0, 5, 1, 4, 2], [0, 6, 0, exact_index.NO_ID, 1], [1, 6, 0, 2, 1]]


def test_texts_in_many_buckets_are_found(spark):
    docs = spark.createDataFrame([(i, f"text {i % 60}") for i in range(100)], "doc_id long, text string")
    index = fresh_dir(spark, "index")
    entries = exact_index.write_index(docs, index, capacity=5)
    assert entries.select("bucket").distinct().count() > 8
    assert all(r.keep_id == r.id % 60 and r.group_size == 1 + (r.keep_id < 40) for r in exact_index.look_up(docs, index).collect())


def test_mix_meets_targets_again_and_again(spark, folder):
    rows = mixing.mix_of_table(spark, folder).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    per = rows.groupby(["source_size", "target"], as_index=False).agg(taken=("taken", "sum"), words=("size", "sum"))
    assert (per.source_size == per.words).all()
    assert per.target.sum() == pytest.approx(rows["size"].sum())
    assert (np.abs(per.taken - per.target) <= 0.02 * per.target).all()
    again = mixing.mix_of_table(spark, folder).toPandas()
    assert rows.sort_values(["doc_id", "size", "taken"]).taken.tolist() == again.sort_values(["doc_id", "size", "taken"]).taken.tolist()


def test_rates_are_tilted_by_size(spark):
    sizes = {0: [1, 10, 100, 400], 1: [1, 10, 100, 400], 2: [5, 50]}
    targets = {0: 200.0, 1: 1100.0, 2: 165.0}
    rows = spark.createDataFrame([(s, n, 1) for s, ns in sizes.items() for n in ns], "source int, size long, n long")
    sources = [(s, sum(ns), len(ns), targets[s]) for s, ns in sizes.items()]
    found = mixing.balanced_rates(rows, spark.createDataFrame(sources, "source int, words long, documents long, target double"), 3.0)
    for r in found.collect():
        rates = np.minimum(3, np.exp(r.b * np.array(sizes[r.source]) / r.mean))
        assert rates @ sizes[r.source] == pytest.approx(targets[r.source], rel=1e-5)
        assert r.source == 2 or abs(rates[0] - rates[-1]) > 0.1


def test_mix_gives_back_a_document_too_large_for_its_source(spark):
    sizes = [2900, 700, 600, 500, 300, 200, 100, 90, 80, 30]
    docs = spark.createDataFrame([(0, 2000.0 - 2900, i, s, int(s == 2900)) for i, s in enumerate(sizes)], "source int, short double, row long, size long, copies long")
    for _ in range(mixing.EXCHANGES):
        docs = mixing._exchanged(docs, 3)
    rows = docs.collect()
    assert sum(r.copies * r["size"] for r in rows) == 2000 and {r.short for r in rows} == {0.0}
    assert all(0 <= r.copies <= 3 for r in rows)


def test_full_sources_pass_their_excess_on(spark):
    sources = spark.createDataFrame([("a", 100, 1), ("b", 100, 1), ("c", 10, 1), (None, 390, 1)], "source string, words long, documents long")
    got = {r.source: r.target for r in mixing.targets_by_rank(sources, (1.0, 2.0, 3.0), 3.0).collect()}
    assert got == pytest.approx({"a": 142.5, "b": 285.0, "c": 30.0, None: 142.5})


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = sharding.balanced_shards_of_table(spark, os.path.join(DATA_ROOT, "sf0.01")).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() <= 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert (rows.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()


def test_only_groups_larger_than_a_shard_are_cut(spark):
    """Made-up texts: 90 copies of one fill more than a quarter of the rows, 20 of another don't."""
    texts = ["many"] * 90 + ["some"] * 20 + [f"t{i:03}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(docs, 4).toPandas().sort_values("doc_id")
    assert rows.shard[rows.doc_id < 90].nunique() > 1
    assert rows.shard[rows.doc_id.between(90, 109)].nunique() == 1
    assert rows.groupby("shard")["size"].sum().max() <= 1.1 * rows["size"].sum() / 4


@pytest.mark.parametrize("sizes", [[], [1], [8192] * 3, [5000, 3000, 192, 700, 1]])
def test_pack_keeps_pieces_apart(sizes):
    bins, offsets, lengths = packing.pack(sizes)
    taken = {}
    for size, b, o in zip(sizes, bins, offsets, strict=True):
        places = set(range(o, o + size))
        assert o + size <= lengths[b] and not places & taken.setdefault(b, set())
        taken[b] |= places
    for b, places in taken.items():
        assert lengths[b] == min(n for n in packing.LENGTHS if n >= len(places))


def test_encoder_equals_the_tokenizer():
    """Texts made up of all kinds of white space, letters and a special token."""
    encoder = Encoder(tokenizer_json(default_tokenizer()))
    parts = [" ", "  ", "\n", "\t", "a", "B.", "é", "12", " ", "　", "'s", "<|endoftext|>", " x", "\x00", "日", "\x85"]
    rng = np.random.default_rng(4)
    for _ in range(2000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_encoder_equals_the_tokenizer_on_documents():
    encoder = Encoder(tokenizer_json(default_tokenizer()))
    path = os.path.join(DATA_ROOT, "odd", "documents.parquet")
    texts = [t for (t,) in duckdb.sql(f"SELECT DISTINCT text FROM read_parquet('{path}') WHERE text IS NOT NULL").fetchall()]
    for text, want in zip(texts, encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids


def test_token_files_give_each_document_its_place(spark):
    """Starts and checksums belong to the documents that they are returned for."""
    encoder = Encoder(tokenizer_json(default_tokenizer()))
    folder = os.path.join(DATA_ROOT, "sf0.001")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_files_of_table(spark, folder).collect()}
    start, want = 0, {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect():
        ids = encoder.encode(r.text) + np.array([2], "<u4").tobytes()
        want[r.doc_id] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert got == want


def test_token_files_round_trip(spark):
    definition = tokenizer_json(default_tokenizer())
    encoder = Encoder(definition)
    frames = token_files.write_tokens(spark.createDataFrame(ODD_ROWS, SCHEMA), fresh_dir(spark, "tokens"), definition)
    got = token_files.read_tokens(frames).toPandas().sort_values("start")
    assert got.start.tolist() == (got.n_tokens.cumsum() - got.n_tokens).tolist()
    end = np.array([2], "<u4").tobytes()
    want = sorted(zlib.crc32(encoder.encode(text) + end) for _, text, _ in ODD_ROWS)
    assert sorted(got.ids_crc32) == want
    (long,) = [t for r in frames.select("path").distinct().collect() for t in token_files.read_document(r.path, 4)]
    assert long.tobytes() == encoder.encode("long " * 9000) + end


def test_quality_is_learned(spark):
    rows = quality.score_quality_of_table(spark, os.path.join(DATA_ROOT, "sf0.1")).toPandas()
    labels = spark.read.parquet(os.path.join(DATA_ROOT, "sf0.1", "labels.parquet")).toPandas()
    unseen = rows[rows.held_out].merge(labels, on="doc_id")
    assert rows.score.between(0, 1).all() and len(rows) == 10_000
    assert (unseen.predicted == unseen.quality).mean() > 0.97


def test_quality_without_labels(spark):
    """Made-up rows: all documents with words pass while nothing is known, and none if all known ones are bad."""
    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = [(r.doc_id, r.predicted) for r in quality.score_quality(docs, none).collect()]
    assert scores == [(1, 1), (2, 1), (2, 1), (3, 0), (None, 0), (4, 1)]
    assert quality.score_quality(docs.limit(0), none).count() == 0
    unknown = spark.createDataFrame([(77, 1), (None, 1), (1, None)], none.schema)
    assert [r.predicted for r in quality.score_quality(docs, unknown).collect()] == [1, 1, 1, 0, 0, 1]
    bad = spark.createDataFrame([(i, 0) for i in range(5)], none.schema)
    assert {r.predicted for r in quality.score_quality(docs, bad).collect()} == {0}


def test_pipeline_on_odd_tables(spark):
    odd = os.path.join(DATA_ROOT, "odd")
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0


def test_near_copies_leave_other_texts_with_their_id(spark):
    """Made-up texts, of which two different ones share an id."""
    text = "one two three four five six seven"
    rows = [(5, text.upper(), "s"), (5, "a text of its own", "s"), (1, text, "s"), (None, text + "!", "s")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept)) == [rows[2], rows[1]]


def test_sources_are_mixed_without_ids(spark):
    """Made-up texts of ten words."""
    docs = spark.createDataFrame([(None, "word " * 10, s) for s in "ab" * 40], SCHEMA)
    taken = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in taken} == {"a": 27, "b": 53}


@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES if s[0] != "quality"], ids=lambda s: s[0])
def test_stages_take_odd_and_empty_rows(spark, stage):
    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    out = stage[1](spark, docs, "")
    assert out.count() > 0
    assert stage[0] == "pack" or out.columns == docs.columns
    assert stage[1](spark, docs.limit(0), "").count() == 0
