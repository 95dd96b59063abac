"""Independent SQL statements of job results, kept beside the jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
