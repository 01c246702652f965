import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("accel_readings", "accel_lines", "participants", "sink_rows", "sink_log")


def duck_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9) if abs(v) < 1e15 else float(f"{v:.12g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, duck, sql):
    got = normalized(spark_df.collect())
    rel = duck.sql(sql)
    want = normalized(rel.fetchall())
    assert list(spark_df.columns) == list(rel.columns)
    assert len(got) == len(want)
    assert got == want
