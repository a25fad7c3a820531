"""Reference SQL of the jobs over the register tables, one ``sql/<job>.sql`` file per job.

Each statement states in plain SQL what its job returns, over views named like the
tables. The test suite runs them in DuckDB and compares with the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
