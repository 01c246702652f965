"""Exports checked against their readings, and participants removed from all tables."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from comparison import DATA_ROOT, TABLES, normalized
from tremor.functions.readings import magnitude
from tremor.plans.reconcile import extra_lines, missing_lines, reconcile_export
from tremor.plans.withdrawal import participant_withdrawal, withdraw
from tremor.sources.csv import write_csv
from tremor.sources.tables import load_table, readings
from tremor.sources.workspace import fresh_dir


def test_lines_match_one_reading_each(spark):
    """Made-up readings: null, empty and repeated times, NaN and null magnitudes."""
    nan = float("nan")
    schema = "seq long, time string, pid string, x float, y float, z float"
    rows = [("1", "a", 3.0, 4.0), ("1", "a", 3.0, 4.0), ("", "a", nan, 0.0), (None, "a", None, 0.0), ("1", "b", 0.0, 0.0), ("1", None, 0.0, 0.0)]
    table = spark.createDataFrame([(i, *r, 0.0) for i, r in enumerate(rows)], schema)
    lines = [("1", "a", 5.0), ("", "a", nan), ("", "a", None), (None, "a", None), (None, "a", None), ("1", "c", 0.0)]
    work = fresh_dir(spark, "reconcile")
    write_csv(spark.createDataFrame(lines, "time string, pid string, mag double"), f"{work}/export", header=False)
    got = reconcile_export(table, f"{work}/export", f"{work}/lists").collect()
    assert {tuple(r) for r in got} == {("a", 4, 5, 1, 2), ("b", 1, 0, 1, 0), ("c", 0, 1, 0, 1)}
    assert normalized(missing_lines(spark, f"{work}/lists").collect()) == [("1", "a", 5.0), ("1", "b", 0.0)]
    assert normalized(extra_lines(spark, f"{work}/lists").collect()) == normalized([("", "a", None), (None, "a", None), ("1", "c", 0.0)])


def test_missing_lines_complete_an_export(spark, any_dir):
    """An export that lost a third of its lines is whole again once they are appended."""
    table, work = readings(spark, any_dir), fresh_dir(spark, "reconcile")
    kept = table.where("pid is not null and seq % 3 != 0").select("time", "pid", magnitude().alias("mag"))
    write_csv(kept, f"{work}/export", header=False)
    first = reconcile_export(table, f"{work}/export", f"{work}/first").agg(F.sum("n_missing"), F.sum("n_extra")).first()
    assert tuple(first) == (table.where("pid is not null").count() - kept.count(), 0)
    write_csv(missing_lines(spark, f"{work}/first"), f"{work}/export", header=False, mode="append")
    again = reconcile_export(table, f"{work}/export", f"{work}/again").collect()
    assert all((r.n_missing, r.n_extra) == (0, 0) and r.n_readings == r.n_lines for r in again)


def _removed(spark, folder, withdrawn):
    """Which rows have to go, row by row."""

    def norm(text):
        return "".join(unicodedata.normalize("NFKC", text).split()).upper()

    registered = {r.pid for r in load_table(spark, folder, "participants").collect()}

    def belongs(text):
        return text in withdrawn or text is not None and text not in registered and norm(text) in map(norm, withdrawn)

    def owner(table, row):
        if table in ("accel_readings", "participants"):
            return row.pid
        if table == "accel_lines":
            return row.file_name.split("/")[0] if "/" in (row.file_name or "") else None
        return row.sink[4:] if (row.sink or "").startswith("mag_") else None

    gone, left = [], {}
    for table in TABLES:
        rows = load_table(spark, folder, table).collect()
        flags = [belongs(owner(table, r)) for r in rows]
        gone += [(table, None if r[0] is None else str(r[0])) for r, f in zip(rows, flags, strict=True) if f]
        left[table] = sorted(repr(r) for r, f in zip(rows, flags, strict=True) if not f)
    return gone, left


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("withdrawn", [("AL2648",), ("AL2648", "AK4729", "nobody")])
def test_withdrawn_participants_leave_all_tables(spark, name, withdrawn):
    folder, target = os.path.join(DATA_ROOT, name), f"{fresh_dir(spark, 'withdrawal')}/tables"
    gone, left = _removed(spark, folder, withdrawn)
    assert len(gone) > 100
    assert sorted(map(repr, map(tuple, withdraw(spark, folder, target, withdrawn).collect()))) == sorted(map(repr, gone))
    assert {t: sorted(map(repr, load_table(spark, target, t).collect())) for t in TABLES} == left
    assert participant_withdrawal(spark, target, withdrawn).count() == 0


def test_only_small_tables_move(spark, sf_dir):
    plan = participant_withdrawal(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 5
