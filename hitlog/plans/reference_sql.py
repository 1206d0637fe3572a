"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
in :mod:`hitlog.plans.table_jobs`, in plain single-node SQL over the stored
tables registered as views by their names.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in the package."""
    folder = resources.files("hitlog.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
