"""Reference SQL (DuckDB dialect) stating what several jobs return, one file per job.

Each file reads the tables as views named after them. They are used to check the Spark jobs
against an independent formulation on small data; they are not part of any job.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
