"""Reference SQL of queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the plans states, in standard SQL over views
named after the logs, what the query returns; the test suite runs it in
DuckDB and compares.  The SQL favours clarity over speed (whole-table window
functions), which is fine for the small test tables it runs on.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
