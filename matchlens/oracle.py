"""DuckDB statements that state what some jobs return, over the input tables registered as views.

Each statement is a `.sql` file next to the code of its job, named after the
job; the test suite runs it in DuckDB and compares the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_PACKAGE.rglob("*.sql"))}
