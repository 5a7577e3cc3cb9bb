"""Plain SQL statements of what several jobs return, one file per job.

Each statement reads the parquet tables as views under their own names
(sales_extract, store_order, ...). They state results independently of the
Spark plans and serve as test expectations in any SQL engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str | None:
    """The SQL for job ``name``, or None when the job has none."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
