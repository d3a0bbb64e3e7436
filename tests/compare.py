"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_lines", "sightings", "parcels", "shapes", "roads", "road_events", "districts"]


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def norm(v, digits=6, atol=1e-9):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if abs(v) < atol:
            return 0.0
        r = float(f"{v:.{digits + 3}g}")
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits, atol)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits, atol)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits, atol) for x in v)
    return v


def duck_rows(sql: str, folder: str, digits=6, atol=1e-9):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(x, digits, atol) for x in r) for r in rel.fetchall())


def spark_rows(df, digits=6, atol=1e-9):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c], digits, atol) for c in cols) for r in df.collect())


def assert_same(df, sql: str, folder: str, digits=6, atol=1e-9):
    scols, srows = spark_rows(df, digits, atol)
    dcols, drows = duck_rows(sql, folder, digits, atol)
    assert scols == dcols, (scols, dcols)
    missing, extra = drows - srows, srows - drows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
