"""Comparing Spark results with DuckDB results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("oltp_prod_order", "oltp_prod_order_item", "pedido", "item_pedido", "model_runs",
          "price_grid", "tracked_products", "oltp_prod_product", "oltp_prod_order_update")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_rows, duck_rows, ordered: bool = False, tol: float = 1e-7):
    """Assert two row lists are equal as multisets (or sequences when ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        for j, (u, w) in enumerate(zip(x, y)):
            assert _close(u, w, tol), f"row {i} column {j}: spark {x} vs duckdb {y}"
