"""Comparison helpers shared by the tests."""

import math
import os
from importlib import resources

import duckdb

TABLES = ("provider_payloads", "raw_basic_info", "raw_price_data", "raw_fundamentals", "raw_holders",
          "raw_upgrades_downgrades", "tracked_symbols")


def reference_sql(name: str) -> str:
    return resources.files("tickerforge.plans").joinpath(f"{name}.sql").read_text()


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if not isinstance(v, float) else
                  (0 if math.isnan(v) else v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: _key([_norm(x) for x in r]))
    b = sorted((tuple(r) for r in duck_rows), key=lambda r: _key([_norm(x) for x in r]))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if math.isnan(u):
                    assert isinstance(v, float) and math.isnan(v), (x, y)
                else:
                    assert math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert _norm(u) == _norm(v), (x, y)
