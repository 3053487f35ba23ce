"""Helpers that compare Spark rows with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> Counter:
    """Spark rows as a multiset of normalised tuples (session zone is UTC)."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, data_dir: str, tables) -> Counter:
    """Run ``sql`` in DuckDB over the named Parquet tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _sort_key(row):
    return tuple(
        (0, round(v, 3)) if isinstance(v, float) else (1, "") if v is None else (2, str(v))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _raw(rows):
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float) and math.isnan(v):
                v = "NaN"
            elif not isinstance(v, float):
                v = _norm(v)
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=_sort_key)


def assert_same_rows(df, sql: str, data_dir: str, tables) -> None:
    """Spark rows equal DuckDB's rows as multisets, doubles to 1e-9 relative."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = _raw(con.execute(sql).fetchall())
    got = _raw(df.collect())
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, bad[:3]
