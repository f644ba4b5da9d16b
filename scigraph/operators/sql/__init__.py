"""Reference SQL that states what some queries return, one file per result.

The statements run on DuckDB over views named like the snapshot tables and
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
