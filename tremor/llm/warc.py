"""WARC archives: writing pages as records, and reading records back in parallel.

Every record is a gzip member of its own, as is usual for archives. A file has
no index, and a payload may itself hold what looks like the start of a
member. Tasks therefore read separate ranges of a file and note for every
candidate where the record after it would start. Beginning at the file's
start, those links are followed by pointer jumping: with each round the jumps
double in length. Only candidates that are reached this way are records; the
others lie inside payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.storage import existing_file, new_file, spread
from tremor.llm.texts import byte_length
from tremor.sources.tables import load_table
from tremor.sources.workspace import fresh_dir, materialize

VERSION = b"WARC/1.1\r\n"
_VERSIONS = (b"WARC/1.0\r\n", VERSION)

# How a gzip member starts.
_MEMBER = re.compile(rb"\x1f\x8b\x08")

# Bytes that are unpacked at once.
_CHUNK = 1 << 14

# Bytes of a file that one task searches for records.
RANGE_BYTES = 8 << 20

# A file is closed after so many bytes.
FILE_BYTES = 256 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One compressed response record, or a revisit record of the page ``refers_to``, which has the same payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    whole = VERSION + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"
    return gzip.compress(whole, 6, mtime=0)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every page to archives below ``folder``; returns (path, bytes) of each.

    Of the pages whose payloads are equal and have at least ``least_bytes``
    bytes, the one with the largest id is a response and the others revisit
    it. All other pages are responses, and so are pages without an id and
    rows that repeat the response's id. A null payload counts as empty.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    kept = (
        rows.where(byte_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.col("id") < F.col("kept"), F.col("kept")).alias("refers_to")

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = (f for f in frames if len(f))
        f = next(frames, None)
        while f is not None:
            with new_file(folder, ".warc.gz") as (path, out):
                size = 0
                while f is not None and size < FILE_BYTES:
                    for page, url, payload, refers_to in f.itertuples(index=False):
                        page, refers_to = (None if pd.isna(x) else int(x) for x in (page, refers_to))
                        size += out.write(record(page, url, payload.encode("utf-8", "surrogatepass"), date, refers_to))
                    f = next(frames, None)
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    return materialize(
        rows.join(kept, "digest", "left")
        .select(F.col("id").cast("string"), "url", "payload", refers.cast("string"))
        .mapInPandas(write, "path string, bytes long")
    )


class Range:
    """Part of an open file, read once; what a record has beyond it is read on demand."""

    def __init__(self, f, start: int, end: int):
        self.f, self.start = f, start
        f.seek(start)
        self.content = memoryview(f.read(end - start))

    def _chunk(self, at: int) -> bytes | memoryview:
        if at < self.start + len(self.content):
            return self.content[at - self.start :][:_CHUNK]
        self.f.seek(at)
        return self.f.read(_CHUNK)

    def record(self, at: int, keep: bool = True) -> tuple[bytes, int] | None:
        """The record at ``at`` (or just its start) and the place after its member; None if there is no whole record."""
        unpack = zlib.decompressobj(31)
        parts, head = [], b""
        while not unpack.eof:
            chunk = self._chunk(at)
            try:
                part = unpack.decompress(chunk)
            except zlib.error:
                return None
            if not len(chunk):
                return None
            at += len(chunk)
            if len(head) < len(VERSION):
                head = (head + part)[: len(VERSION)]
                if not any(v.startswith(head) for v in _VERSIONS):
                    return None
            if keep:
                parts.append(part)
        return (b"".join(parts) if keep else head, at - len(unpack.unused_data)) if head in _VERSIONS else None


def _candidates(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range of a file: every candidate in it, and the first place beyond the range its chain leads to."""
    for frame in frames:
        for path, start, end in zip(frame["path"], frame["start"], frame["end"], strict=True):
            with existing_file(path) as f:
                part = Range(f, start, end + 2)
                leaves: dict[int, int | None] = {}
                for at in reversed([start + m.start() for m in _MEMBER.finditer(part.content)]):
                    found = part.record(at, keep=False)
                    after = found and found[1]
                    leaves[at] = after if after is None or after >= end else leaves.get(after)
            places = sorted(leaves)
            yield pd.DataFrame({"path": path, "at": places, "beyond": pd.array([leaves[p] for p in places], "Int64")})


def record_starts(files: DataFrame) -> DataFrame:
    """(path, start, end, entry): for every range of the files of (path, bytes), its first real record.

    A range with no record start of its own is left out.
    """
    first = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(RANGE_BYTES).cast("long"))
    ranges = (
        files.where("bytes > 0")
        .select("path", "bytes", F.explode(first).alias("start"))
        .select("path", "start", F.least("bytes", F.col("start") + RANGE_BYTES).alias("end"))
    )
    found = materialize(
        spread(ranges, 2, "path", "start").mapInPandas(_candidates, "path string, at long, beyond long")
    )
    jumps = found.where("beyond is not null").select("path", "at", "beyond")
    reached = files.select("path", F.lit(0).cast("long").alias("at"))
    count = -1
    while True:
        reached = materialize(
            reached.union(reached.join(jumps, ["path", "at"]).select("path", F.col("beyond").alias("at"))).distinct()
        )
        before, count = count, reached.count()
        if count == before:
            break
        further = jumps.select("path", F.col("at").alias("beyond"), F.col("beyond").alias("next"))
        jumps = materialize(
            jumps.join(further, ["path", "beyond"], "left").select("path", "at", F.coalesce("next", "beyond").alias("beyond"))
        )
    real = reached.join(found.select("path", "at"), ["path", "at"], "left_semi")
    start = F.col("at") - F.col("at") % RANGE_BYTES
    return real.groupBy("path", start.alias("start")).agg(F.min("at").alias("entry")).withColumn("end", F.col("start") + RANGE_BYTES)


def read_archives(files: DataFrame) -> DataFrame:
    """One row for each record of the archives in (path, bytes).

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` (of the full payload, for revisits
    too) and ``payload`` (null for revisits).
    """

    def number(uri: str | None) -> int | None:
        digits = (uri or "").removeprefix("<urn:page:").rstrip(">")
        return int(digits) if re.fullmatch(r"-?\d+", digits) else None

    def records(path: str, at: int, end: int) -> Iterator[tuple]:
        with existing_file(path) as f:
            end = min(end, f.size())
            part = Range(f, at, end)
            while at < end:
                found = part.record(at)
                if found is None:
                    raise ValueError(f"no whole record at byte {at} of {path}")
                whole, at = found
                head, _, block = whole.partition(b"\r\n\r\n")
                lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
                fields = {name.strip().lower(): value.strip() for name, _, value in lines}
                http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                said = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                yield (
                    number(fields.get("warc-record-id")),
                    fields.get("warc-target-uri"),
                    fields["warc-type"],
                    number(fields.get("warc-refers-to")),
                    fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                    int(said[1]) if revisit and said else len(payload),
                    None if revisit else payload.decode("utf-8", "replace"),
                )

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def batch(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

        for frame in frames:
            for path, at, end in zip(frame["path"], frame["entry"], frame["end"], strict=True):
                rows, held = [], 0
                for row in records(path, at, end):
                    rows.append(row)
                    held += row[5]
                    if held > 4 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"
    )
    return spread(materialize(record_starts(files)), 2, "path", "start").mapInPandas(read, schema)


def archives_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all rows of the ``pages`` table, and describe each record as it was read back."""
    files = write_archives(load_table(spark, folder, "pages"), fresh_dir(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# ``payload_digest`` is a function to be registered: SHA-1 in upper-case base32.
RECORDS_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS b FROM pages)
SELECT page_id, octet_length(b) AS payload_bytes, payload_digest(b) AS payload_digest,
       CASE WHEN page_id < max(page_id) OVER w THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id < max(page_id) OVER w THEN max(page_id) OVER w END AS refers_to
FROM p WINDOW w AS (PARTITION BY b)
"""
