"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/NAME.sql`` file holds DuckDB SQL over the crawl tables registered as
views under their table names. The tests run both the Spark job and the SQL on
the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file of the folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
