"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("place_listings", "delivery_stores", "tax_registry", "activity_codes")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'").fetchall()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')").fetchall()
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, source_dir: str, sql: str, drop: tuple[str, ...] = ()) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    keep = [c for c in spark_df.columns if c not in drop]
    assert keep == [c for c in cols if c not in drop], (keep, cols)
    idx = [cols.index(c) for c in keep]
    exp = multiset([tuple(r[i] for i in idx) for r in expected])
    got = multiset([tuple(r) for r in spark_df.select(*keep).collect()])
    missing, extra = exp - got, got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
