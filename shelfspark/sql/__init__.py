"""Reference SQL (DuckDB dialect) stating what some jobs return over the raw tables.

Each file is named for the job whose result it computes; tests compare the
Spark job with it.
"""

from __future__ import annotations

from importlib import resources

NAMES = ("typed_stored_catalog", "late_captures", "migrate_legacy_catalog")


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
