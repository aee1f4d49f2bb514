"""Compare Spark results with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = [
    "fx_layers", "fx_stations", "fx_capabilities", "fx_responses",
    "obs_archive", "obs_drops", "obs_registry", "tel_stations", "tel_polls",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, tol: float):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v / tol) * tol if tol else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, float) or not math.isnan(x) else 0.0) for x in row)


def normalise(rows, tol: float = 1e-6):
    out = [tuple(_norm(v, tol) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, tables_dir: str, sql: str, tol: float = 1e-6) -> None:
    """Assert the Spark frame equals the SQL result as a bag of rows (floats to ``tol``)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalise(got, tol), normalise(expected, tol)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in spark: {only_g}; only in sql: {only_e}"
        )
