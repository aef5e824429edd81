"""Shared helpers of the tests: the table folder, DuckDB reference runs and
order-insensitive comparison of results."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

SOURCE_TABLES = ["debtors", "brokers", "invoices", "debtors_history", "invoice_updates", "limit_proposals"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def run_duckdb(folder: str, sql: str):
    """Run reference SQL over views named after the source tables."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, bool, str, _dt.date)):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(columns, got_rows, want_rows, max_report: int = 5) -> list[str]:
    """Multiset comparison with float tolerance; returns a list of problems."""
    got = sorted([tuple(_norm(v) for v in r) for r in got_rows], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want_rows], key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for i, (g, w) in enumerate(zip(got, want)):
        bad = [columns[j] for j in range(len(columns)) if not _same(g[j], w[j])]
        if bad:
            problems.append(f"row {i}: columns {bad}: got {g} want {w}")
            if len(problems) >= max_report:
                break
    return problems


def spark_rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]
