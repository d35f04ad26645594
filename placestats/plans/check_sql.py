"""DuckDB SQL that states the result of a job independently of its Spark plan.

Each ``sql/<job>.sql`` file runs over views named after the tables
(``photos``, ``places``, ...) and returns the job's rows; tests compare the
two.  Jobs whose result cannot be stated exactly (estimates, models) have none.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def check_sql(name: str) -> str | None:
    """The SQL text for job ``name``, or None."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_check_sql() -> dict[str, str]:
    """Every job name with its SQL text."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
