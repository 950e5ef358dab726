"""Reference SQL of the jobs for DuckDB, keyed by job name.

Each ``plans/sql/<name>.sql`` states what the job of that name returns, over
the input tables registered as views under their own names. Tests run both
and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_sql() -> dict[str, str]:
    """Every reference SQL statement, keyed by the job it describes."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()
