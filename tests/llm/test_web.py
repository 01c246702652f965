"""WARC archives and URL verdicts on small made-up pages and on tables."""

import base64
import gzip
import hashlib
import io
import os

import duckdb
import numpy as np
import pytest

from comparison import DATA_ROOT
from tremor.llm import storage, url_filter, warc
from tremor.sources.workspace import fresh_dir


def test_records_inside_payloads_are_no_records(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 300)
    inner = gzip.decompress(warc.record(9, "http://x/", b"inside", "1970-01-01T00:00:00Z")).decode()
    rows = [(1, "http://a/ b", inner * 3), (2, None, None), (3, "u", ""), (4, "u", "WARC/1.1\r\n" * 80), (5, "u", inner * 3), (None, "u", "q")]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_dir(spark, "warc"))
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert (got[1].record_type, got[1].refers_to, got[1].url) == ("revisit", 5, "http://a/%20b")
    assert (got[2].refers_to, got[4].payload, got[5].payload) == (3, "WARC/1.1\r\n" * 80, inner * 3)


def stored(payload, page_id):
    """A made-up record whose payload stands in the file as it is."""
    whole = gzip.decompress(warc.record(page_id, "http://x/", payload, "1970-01-01T00:00:00Z"))
    return gzip.compress(whole, 0, mtime=0)


def test_compressed_records_inside_payloads_are_no_records(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 400)
    inner = warc.record(9, "http://y/", b"inside", "1970-01-01T00:00:00Z")
    content = b"".join(stored(inner * i + b"\x1f\x8b\x08" * i, i) for i in (4, 0, 1, 7))
    path = f"{fresh_dir(spark, 'warc').removeprefix('file:')}.warc.gz"
    with open(path, "wb") as f:
        f.write(content)
    files = spark.createDataFrame([(path, len(content))], "path string, bytes long")
    got = {r.page_id: r.payload_bytes for r in warc.read_archives(files).collect()}
    assert got == {i: i * (len(inner) + 3) for i in (4, 0, 1, 7)}


def test_work_grows_with_the_payload(monkeypatch):
    """Of a payload full of record starts, twice the size takes twice the bytes to unpack."""
    start = gzip.compress(b"WARC/1.1\r\n" + bytes(80), 0)[:60]
    unpacked = []
    chunk = warc.Range._chunk
    monkeypatch.setattr(warc.Range, "_chunk", lambda self, at: unpacked.append(len(found := chunk(self, at))) or found)
    work = []
    for times in (2000, 4000):
        unpacked.clear()
        content = stored(start * times, 1)
        part = warc.Range(io.BytesIO(content), 0, len(content))
        places = [m.start() for m in warc._MEMBER.finditer(part.content)]
        assert len(places) > times and [p for p in places if part.record(p)] == [0]
        work.append(sum(unpacked))
    assert work[1] < 2.2 * work[0]


def test_stores_are_named_as_outside_spark():
    assert storage.store_uri("s3a://b/k") == "s3://b/k"
    assert [storage.store_uri(p) for p in ("/a/b", "file:/a", "hdfs://n/a")] == ["/a/b", "file:/a", "hdfs://n/a"]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_archives_match_sql(spark, name):
    folder = os.path.join(DATA_ROOT, name)
    con = duckdb.connect()
    con.create_function("payload_digest", warc.payload_digest, ["BLOB"], "VARCHAR")
    con.execute(f"CREATE VIEW pages AS SELECT page_id, html FROM read_parquet('{folder}/pages.parquet')")
    want = con.execute(warc.RECORDS_SQL).fetchall()
    got = warc.archives_of_table(spark, folder).collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(r) for r in want)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "warc"))).count() == 0
    assert url_filter.judge_urls(pages).count() == 0


def test_longest_rule_wins(spark):
    urls = {
        "http://Example.com/en/1": "block",
        "http://www.example.com/en/1": "allow",
        "http://www.example.com/fr/1": "allow",
        "https://a.b.net/es/?q=/fr/": "block",
        "https://a.other.org/en/": "allow",
        "example.com/en/": "allow",
        None: "allow",
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].verdict for i in range(len(urls))] == list(urls.values())
    assert (got[0].host, got[0].path, got[0].rule) == ("example.com", "/en/1", "example.com/en/")
    assert (got[5].host, got[5].path, got[5].rule) == ("", "", None)


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(spark):
    link = '<p><a class="x" href="https://{}/">there</a>'
    pages = spark.createDataFrame(
        [
            (1, "http://bad.net/es/", None),
            (2, "http://farm.org/", link.format("bad.net") * 3),
            (3, "http://good.com/", link.format("friend.org")),
            (4, "http://friend.org/", link.format("farm.org")),
            (5, "http://alone.org/", ""),
        ],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_unrelated_hosts_change_no_verdict(spark):
    """A made-up host that links to a trusted and to a blocked one, alone and in a web with many more trusted hosts."""
    links = "".join(f'<a href="http://{h}/">x</a>' for h in ("bad.net", "good.org", "good.org"))
    few = [(1, "http://bad.net/es/", None), (2, "http://seed.com/", '<a href="http://torn.org/">x</a>' * 2), (3, "http://torn.org/", links)]
    many = [(i, f"http://h{i}.com/", None) for i in range(10, 400)]
    verdicts = [
        {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        for rows in (few, few + many)
    ]
    assert {i: verdicts[1][i] for i in (1, 2, 3)} == verdicts[0] == {1: "block", 2: "allow", 3: "allow"}


def test_ranks_equal_pagerank_by_matrix(spark):
    rng = np.random.default_rng(8)
    hosts = [f"h{i}" for i in range(12)]
    count = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(count, 0)
    links = [(hosts[i], hosts[j], int(count[i, j])) for i, j in zip(*np.nonzero(count), strict=True)]
    seeds = {"h0": True, "h1": True, "h5": False}
    want = []
    for trusted, of in ((True, count), (False, count.T)):
        start = np.array([float(seeds.get(h) is trusted) for h in hosts])
        along = of / np.maximum(of.sum(1, keepdims=True), 1)
        want.append(np.linalg.solve(np.eye(12) - url_filter.DAMPING * along.T, (1 - url_filter.DAMPING) * start))
    ranked = url_filter.propagate(
        spark.createDataFrame(links, "source string, target string, links long"),
        spark.createDataFrame(list(seeds.items()), "host string, trusted boolean"),
    )
    got = {r.host: (r.trust, r.distrust) for r in ranked.collect()}
    for i, host in enumerate(hosts):
        assert got.get(host, (0, 0)) == pytest.approx((want[0][i], want[1][i]), abs=1e-3)


def test_digest_is_base32_sha1():
    assert warc.payload_digest(b"") == base64.b32encode(hashlib.sha1(b"").digest()).decode()
