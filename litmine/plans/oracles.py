"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` computes the query of the same name over the input
tables registered as views under their table names.  Tests compare the Spark
query with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _load() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out


ORACLES: dict[str, str] = _load()
