"""Jobs: each takes a Spark session and the folder holding the tables.

Modules: :mod:`feeds` (staging and feed profiles), :mod:`quality` (rule hits,
quarantines, audit reports), :mod:`runs` (run log), :mod:`star` (reports and
measures), :mod:`warehouse_jobs` (loads and refreshes) and :mod:`replay`
(batch-by-batch replays). Where SQL can state a job's result, a DuckDB
reference query sits beside the code as ``<job name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL of job ``name`` (tables registered as views)."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
