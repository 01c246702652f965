from pyspark.sql import functions as F
"""Landed-file reports and typed parsing, checked line by line against Python's csv module."""

import csv
import math
import os
import re
import struct

from comparison import duck_for
from tremor.functions.lines import raw_fields, unquoted
from tremor.plans import ingest, landing
from tremor.streaming.sources import read_files_as_lines

NUMBER = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)")
HEADER = "time,pid,x,y,z"


def _first_landing_lines(duck):
    return duck.sql(
        "SELECT file_name, line_no, line FROM accel_lines l WHERE landed_at = "
        "(SELECT min(landed_at) FROM accel_lines m WHERE m.file_name = l.file_name)"
    ).fetchall()


def _corrupt(fields):
    return len(fields) != 5 or any(a != "" and not NUMBER.fullmatch(a) for a in fields[2:5])


def test_manifest_matches_line_by_line_count(spark, any_dir):
    sf_dir, duck = any_dir, duck_for(any_dir)
    landings = {
        f: (n, lo, hi)
        for f, n, lo, hi in duck.sql(
            "SELECT file_name, count(DISTINCT landed_at), min(landed_at), max(landed_at) "
            "FROM accel_lines GROUP BY file_name"
        ).fetchall()
    }
    counts = {}
    for f, n, line in _first_landing_lines(duck):
        c = counts.setdefault(f, {"lines": 0, "has": False, "header": 0, "blank": 0, "data": 0, "bad": 0})
        c["lines"] += 1
        if n == 1 and line == HEADER:
            c["has"] = True
        if line == HEADER:
            c["header"] += 1
        elif line == "":
            c["blank"] += 1
        else:
            c["data"] += 1
            c["bad"] += _corrupt(next(csv.reader([line])))
    got = {r.file_name: r for r in landing.landed_file_manifest(spark, sf_dir).collect()}
    assert set(got) == set(counts)
    for f, c in counts.items():
        r = got[f]
        assert r.n_landings == landings[f][0]
        assert r.first_landed_at.replace(tzinfo=None) == landings[f][1].replace(tzinfo=None)
        assert (r.n_lines, r.has_header, r.n_header, r.n_blank, r.n_data, r.n_corrupt) == (
            c["lines"], c["has"], c["header"], c["blank"], c["data"], c["bad"]
        )


def _f32(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return struct.unpack(">f", struct.pack(">f", float(text)))[0] if math.isfinite(float(text)) else float(text)


def test_typed_lines_match_python_csv(spark, any_dir, tmp_path):
    duck = duck_for(any_dir)
    # Lay the first landings out as files, as a landing folder would hold them.
    root = tmp_path / "landing"
    by_file = {}
    for f, n, line in sorted(_first_landing_lines(duck)):
        by_file.setdefault(f, []).append(line)
    for f, lines in by_file.items():
        os.makedirs(root / os.path.dirname(f), exist_ok=True)
        (root / f).write_text("\n".join(lines) + "\n", encoding="utf-8")
    back = read_files_as_lines(spark, str(root))
    assert back.count() == sum(len(v) for v in by_file.values())
    got = {(r.file_name, r.line_no): r for r in ingest.read_typed_landing(spark, str(root)).collect()}
    n_data = 0
    for f, lines in by_file.items():
        for i, line in enumerate(lines, start=1):
            if line in ("", HEADER):
                assert (f, i) not in got
                continue
            n_data += 1
            fields = next(csv.reader([line]))
            r = got[(f, i)]
            padded = fields + [None] * 5
            assert (r.time, r.pid) == (padded[0], padded[1])
            for value, text in zip((r.x, r.y, r.z), padded[2:5]):
                want = _f32(text)
                assert (value is None and want is None) or value == want or (
                    math.isnan(value) and math.isnan(want)
                )
            assert r.corrupt == _corrupt(fields)
    assert len(got) == n_data


def test_landed_names_keep_spaces_and_plus_signs(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "A B").mkdir(parents=True)
    (root / "A B" / "x+y %1.csv").write_text("time,pid,x,y,z\n1,a,1,2,2\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_files_as_lines(spark, str(root)).collect())
    assert got == [("A B/x+y %1.csv", 1, "time,pid,x,y,z"), ("A B/x+y %1.csv", 2, "1,a,1,2,2")]


def test_only_a_quote_that_opens_a_field_quotes_it(spark):
    """Lines made up for the test, with quotes in odd places."""
    cases = {
        '1,a"b,3,4,12': ["1", 'a"b', "3", "4", "12"],
        '1,"a,b",3,4,12': ["1", "a,b", "3", "4", "12"],
        '1,"a""b",3,4,12': ["1", 'a"b', "3", "4", "12"],
        ',"",3,,': ["", "", "3", "", ""],
        '"': ['"'],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = df.select("line", F.transform(raw_fields("line"), unquoted).alias("f")).collect()
    assert {r.line: r.f for r in got} == cases
