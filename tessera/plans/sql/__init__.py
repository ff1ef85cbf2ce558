"""Plain SQL statements of what the table questions compute, one file per question.

They read tables registered as views under their own names (``flights``, ``airlines``,
``airports``, ``text_lines``, ``songs``) and are written for DuckDB, which the tests use
as an independent second engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
