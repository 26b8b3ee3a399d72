"""Reference SQL for the operators whose result plain SQL can state.

Each ``sql/<name>.sql`` file is a DuckDB query over the twelve tables registered as
views under their own names, with the default parameters written in. The tests
run it beside the Spark operator and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()
