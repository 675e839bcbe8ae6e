"""Helpers to compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["channel_pages", "playlist_pages", "video_pages", "video_extract", "excluded_videos"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    # Floats keep nine significant digits for ordering only; None sorts first; types are kept apart.
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.9g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list, want: list) -> tuple[bool, str]:
    got = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want), key=_sort_key)
    if len(got) != len(want):
        return False, f"{len(got)} rows vs {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            return False, f"row {i}: got {g} expected {w}"
    return True, ""


def assert_same(spark_df, con, sql: str) -> None:
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    ok, why = same_rows([tuple(r) for r in spark_df.collect()], want)
    assert ok, why
