"""Jobs of the library, one function per result, plus their reference SQL.

``reference_sql(name)`` returns the DuckDB statement that states a job's
result over the same tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
