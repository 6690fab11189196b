"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, in DuckDB's dialect over views named after
the stored tables, what the Spark query of the same name returns. Tests run
both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
