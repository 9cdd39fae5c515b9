"""Compare a Spark result with a DuckDB result as multisets of rows.

Values are normalised first: decimals to floats, zoned timestamps to naive UTC, and
floats rounded to nine significant digits, so rows differing only in the last bits of a
floating-point sum still match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil

import duckdb

import quarry.jobs

TABLES = ("mkt_orders", "mkt_customers", "mkt_order_items", "mkt_payments", "mkt_reviews", "mkt_products",
          "mkt_sellers", "mkt_category_names", "retail_lines", "movie_titles", "movie_ratings", "log_lines",
          "events", "nation",
          "shop_products", "shop_order_lines")


def job_by_name(name: str):
    """The library job of that name, searched across the ``quarry.jobs`` modules."""
    for info in pkgutil.iter_modules(quarry.jobs.__path__):
        module = importlib.import_module(f"quarry.jobs.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the multisets match."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n      reference {y}")
            if len(problems) >= limit:
                break
    return problems
