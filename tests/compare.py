"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("archive_games", "scored_plies", "opening_book", "username_aliases", "archive_listings",
              "checked_archives", "player_profiles", "online_status", "game_positions")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except Exception:
            return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns):
    return rows([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(recs, columns)


def assert_same(df, con, sql: str, columns=None):
    """Compare on ``columns``, by default every column the SQL returns."""
    if columns is None:
        columns = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    missing = [c for c in columns if c not in df.columns]
    assert not missing, f"columns missing from the result: {missing}"
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6) \
                    or (x is None and y is None), f"{name}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{name}: {x!r} != {y!r} in {a} vs {b}"
