"""Cleaned readings against a plain Python count, and the export of a raw file without positions."""

import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tremor.plans import cleaning
from tremor.plans.export import ExportFolders, export_raw_csv
from tremor.sources.tables import participants, readings


def _norm(s):
    return "".join(unicodedata.normalize("NFKC", s).split()).upper()


def test_every_reading_is_cleaned_dropped_or_quarantined(spark, any_dir, tmp_path):
    ids = [r.pid for r in participants(spark, any_dir).collect() if r.pid is not None]
    norms = Counter(map(_norm, ids))
    by_norm = {_norm(i): i for i in ids if norms[_norm(i)] == 1}
    first, rejected = {}, {}
    for r in sorted(readings(spark, any_dir).collect(), key=lambda r: r.seq):
        pid = None if r.pid is None else r.pid if r.pid in ids else by_norm.get(_norm(r.pid))
        time = (r.time or "").strip(" \t")
        if pid is None:
            rejected[r.seq] = "participant"
        elif not re.fullmatch("[0-9]{1,15}", time):
            rejected[r.seq] = "time"
        elif not all(v is not None and math.isfinite(v) for v in (r.x, r.y, r.z)):
            rejected[r.seq] = "axis"
        else:
            first.setdefault((pid, int(time), r.x, r.y, r.z), r.seq)
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    cleaning.clean_readings(readings(spark, any_dir), cleaning.registered_ids(spark, any_dir), out, bad)
    rows = spark.read.parquet(out).withColumn("ms", F.unix_millis("read_at")).collect()
    assert {(r.pid, r.ms, r.x, r.y, r.z): r.seq for r in rows} == first and len(rows) == len(first)
    assert all(math.isclose(r.mag, math.sqrt(r.x**2 + r.y**2 + r.z**2), rel_tol=1e-12) for r in rows)
    assert {r.seq: r.reason for r in spark.read.parquet(bad).collect()} == rejected


def test_raw_file_is_exported_in_its_own_order(spark, tmp_path):
    """A raw file made up for the test, whose times fall."""
    raw = tmp_path / "raw.csv"
    lines = [f"{99 - i},{'ab'[i % 3 == 0]},{i},0,0" for i in range(20)]
    raw.write_text("\n".join(["time,pid,x,y,z", *lines]) + "\n")
    folders = ExportFolders.under(str(tmp_path / "out"))
    got = export_raw_csv(spark, str(raw), folders, keys=["a", "b", "none"], size=3).orderBy("pid", "pos").collect()
    for key, picked in (("a", [i for i in range(20) if i % 3]), ("b", range(0, 20, 3))):
        assert [tuple(r) for r in got if r.pid == key] == [(key, n, str(99 - i), float(i)) for n, i in enumerate(picked)]
    with pytest.raises(FileExistsError):
        export_raw_csv(spark, str(raw), folders)
