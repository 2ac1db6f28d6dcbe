"""DuckDB statements of what some jobs return, used to test the Spark plans.

Each ``sql/{name}.sql`` states one job's result over the stored tables,
registered as views under their table names.  A statement may use another
one as a subquery by writing ``{{other_name}}``; names starting with ``_``
are shared subqueries rather than job results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_REF = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(" + statement(m.group(1)) + ")", text)


def names() -> list[str]:
    """Statements of job results; files starting with '_' are shared subqueries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
