"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes one query's expected rows in DuckDB
over the raw tables, registered as views under their own names
(``raw_results`` and so on).  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name → reference SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
