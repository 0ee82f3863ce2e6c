"""Reference SQL for the reports, one ``sql/<query>.sql`` file per report.

Each file states, in plain SQL over the operational tables, what its report
returns; the test suite runs it in DuckDB and compares the rows with the
Spark job's. Reports without a fixed result (approximate sketches, fitted
models) have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files("tillroll.plans") / "sql"
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
