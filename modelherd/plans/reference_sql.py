"""Reference SQL of the queries whose result plain SQL can state, one file per query in ``sql/``.

They are written for DuckDB over the tables registered as views under their own
names, and serve as an independent statement of what each query returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
