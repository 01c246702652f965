import glob
import os

import pytest

from comparison import assert_same
from tremor.plans import export, landing, magnitude as mag
from tremor.sources.tables import readings

KEYS_SQL = mag.PROJECT_COLUMNS_SQL + " WHERE pid IN ('AK4729', 'AL2648')"


def test_all_rows(spark, sf_dir, duck):
    assert_same(export.magnitude_export_all_rows(spark, sf_dir), duck, KEYS_SQL)


def test_restart_equals_uninterrupted(spark, sf_dir, duck):
    assert_same(export.magnitude_export_restart(spark, sf_dir), duck, KEYS_SQL)


def test_full_chunks(spark, sf_dir, duck):
    assert_same(export.magnitude_export_full_chunks(spark, sf_dir), duck, export.FULL_CHUNKS_SQL)


def test_aligned(spark, sf_dir, duck):
    assert_same(export.magnitude_export_aligned(spark, sf_dir), duck, export.ALIGNED_SQL)


def test_header_rows(spark, sf_dir, duck):
    assert_same(export.magnitude_export_header_rows(spark, sf_dir), duck, export.HEADER_ROWS_SQL)


def test_export_layout(spark, sf_dir, tmp_path):
    folders = export.ExportFolders.under(str(tmp_path))
    out = export.export_magnitudes(readings(spark, sf_dir), folders, size=500)
    assert out.count() > 0
    for i in (0, 1):
        parts = glob.glob(f"{folders.exports}/{i}/part-*")
        assert len(parts) == 1
    for path in glob.glob(f"{folders.chunks}/route=*/chunk=*/*.csv"):
        with open(path) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "time,pid,x,y,z" and 1 <= len(lines) - 1 <= 500
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        export.export_magnitudes(readings(spark, sf_dir), folders, size=500)


def test_header_only_file_when_count_is_a_multiple(spark, tmp_path):
    rows = [(i, str(i), "k", 1.0, 2.0, 2.0) for i in range(6)]
    df = spark.createDataFrame(rows, "seq long, time string, pid string, x float, y float, z float")
    folders = export.ExportFolders.under(str(tmp_path))
    out = export.export_magnitudes(df, folders, keys=["k", "none"], size=3, stream_header=False)
    files = sorted(glob.glob(f"{folders.chunks}/route=k/chunk=*/*.csv"))
    assert [os.path.basename(os.path.dirname(f)) for f in files] == ["chunk=0", "chunk=1", "chunk=2"]
    with open(files[-1]) as fh:
        assert fh.read().splitlines() == ["time,pid,x,y,z"]
    got = sorted((r.time, r.pid, r.mag) for r in out.collect())
    assert got.count(("time", "pid", None)) == 3 and len(got) == 9


def test_nested_paths_are_refused(spark, sf_dir, tmp_path):
    root = str(tmp_path)
    bad = export.ExportFolders(f"{root}/chunks", f"{root}/chunks/sinks", f"{root}/c", f"{root}/e")
    with pytest.raises(ValueError, match="overlap"):
        export.export_magnitudes(readings(spark, sf_dir), bad)


def test_corrupt_lines_match_python_csv(spark, sf_dir, duck):
    import csv
    import re

    number = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)")
    rows = duck.sql(
        "SELECT file_name, line_no, line FROM accel_lines l WHERE landed_at = "
        "(SELECT min(landed_at) FROM accel_lines m WHERE m.file_name = l.file_name)"
    ).fetchall()
    want = set()
    for f, n, line in rows:
        if line in ("", "time,pid,x,y,z"):
            continue
        fields = next(csv.reader([line]))
        axes = fields[2:5]
        if len(fields) != 5 or any(a != "" and not number.fullmatch(a) for a in axes):
            want.add((f, n, line))
    got = {tuple(r) for r in landing.corrupt_line_quarantine(spark, sf_dir).collect()}
    assert got == want and want


def test_one_stream_for_many_keys(spark, sf_dir, duck, tmp_path):
    folders = export.ExportFolders.under(str(tmp_path))
    keys = ["AK4729", "AL2648", "AM0567", "nobody"]
    out = export.export_magnitudes(readings(spark, sf_dir), folders, keys=keys, one_stream=True)
    assert_same(out, duck, mag.PROJECT_COLUMNS_SQL + " WHERE pid IN ('AK4729', 'AL2648', 'AM0567')")
    for key in keys[:3]:
        assert len(glob.glob(f"{folders.exports}/route={key}/part-*")) == 1


def test_aligned_export_is_empty_when_a_key_has_no_rows(spark, sf_dir, tmp_path):
    folders = export.ExportFolders.under(str(tmp_path))
    out = export.export_magnitudes(readings(spark, sf_dir), folders, keys=["AK4729", "nobody"], policy="aligned")
    assert out.count() == 0 and out.columns == ["time", "pid", "mag"]
    assert not glob.glob(f"{folders.chunks}/*")
