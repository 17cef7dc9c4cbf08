"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<name>.sql`` file (``streaming/sql`` for the final tables of the
streaming jobs) states in plain SQL (DuckDB dialect, over views
named like the raw tables) what the job of the same name returns. A line
``--include other`` stands for the text of ``sql/other.sql``, so that reports
built on the sales fact or the partner scores restate them in one statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
STREAMING_SQL_DIR = Path(__file__).parent.parent / "streaming" / "sql"
_INCLUDE = re.compile(r"--include (\w+)")

# Files that only serve as building blocks of other statements.
FRAGMENTS = {"roster_with_export_time"}


def _sql_file(name: str) -> Path:
    for folder in (SQL_DIR, STREAMING_SQL_DIR):
        if (folder / f"{name}.sql").exists():
            return folder / f"{name}.sql"
    raise FileNotFoundError(f"no reference SQL named {name}")


def reference_sql(name: str) -> str:
    """The self-contained reference statement of a job."""
    text = _sql_file(name).read_text()
    return _INCLUDE.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)


def reference_sql_names() -> list[str]:
    """Batch jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)


def streaming_reference_sql_names() -> list[str]:
    """Streaming jobs whose final table has a reference statement."""
    return sorted(p.stem for p in STREAMING_SQL_DIR.glob("*.sql"))
