"""Helpers shared by the tests: result comparison and DuckDB reference runs."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import duckdb

TABLES = (
    "plays", "plays_postal", "postal_loads", "track_history", "track_products", "track_resources", "artist_names",
    "postcode_regions", "zip_dma", "delivered_files",
)


def duckdb_rows(root: str, sql: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Runs reference SQL over the Parquet tables in ``root``, each a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        return int(v) if float(v).is_integer() and not isinstance(v, str) else v
    except (TypeError, ValueError):
        return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, v) for v in row)


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    return exact


def compare_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-7, abs_tol: float = 1e-9) -> str | None:
    """None if both are the same multiset of rows (floats within tolerance), else a description."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: (_sort_key(_split(r)), _sort_key(r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: (_sort_key(_split(r)), _sort_key(r)))
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y):
            return f"row {i} widths differ"
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
                    continue
                if not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
            elif u != w:
                return f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
    return None


def compare_with_sql(df, root: str, sql: str) -> str | None:
    """Compares a Spark result with reference SQL run by DuckDB, column names and order included."""
    cols, expected = duckdb_rows(root, sql)
    if list(df.columns) != cols:
        return f"columns differ:\n{df.columns}\n{cols}"
    actual = [tuple(r) for r in df.collect()]
    return compare_rows(actual, expected)
