"""Helpers for tests: DuckDB over the snapshot tables and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from scigraph.sources.tables import SNAPSHOT_SCHEMAS, table_path


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SNAPSHOT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def same_rows(a: list[tuple], b: list[tuple], digits: int = 9) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only left {only_a}; only right {only_b}"
