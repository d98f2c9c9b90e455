"""Helpers to compare a Spark result with rows from DuckDB or hand-written rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

LINE_TABLES = ["access_log", "search_log", "weather_records", "text_lines", "friend_lists",
               "page_links", "employees", "departments", "films", "ratings"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LINE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple], digits: int = 6,
              ordered: bool = False) -> None:
    a = [_norm(tuple(r), digits) for r in actual]
    e = [_norm(tuple(r), digits) for r in expected]
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def close_rows(actual, expected, rel=1e-9, ordered=False):
    """Like same_rows but floats compare with a relative tolerance."""
    def key(r):
        return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in r))
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=key), sorted(e, key=key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"


def text_parts(folder: str) -> list[str]:
    """Lines of a text output folder, part files taken in name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out
