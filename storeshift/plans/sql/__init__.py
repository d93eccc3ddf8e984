"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job name>.sql`` file reads the export tables as views named after them
(``catalog_rows``, ``site_users``, ...) and returns the job's rows for site 1 where
the job takes a site. Tests run the file and the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
