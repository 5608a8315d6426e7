"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside the jobs reads the logs as views named after
them and returns the same rows as the job of that name; tests run both.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
