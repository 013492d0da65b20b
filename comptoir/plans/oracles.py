"""SQL statements (DuckDB dialect) that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` reads the shop tables as views named after them and takes
the ``as_of`` instant as a ``{as_of}`` placeholder ('yyyy-MM-dd HH:mm:ss').
"""

from __future__ import annotations

import os

from comptoir import DEFAULT_AS_OF

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def oracle(name: str, as_of: str = DEFAULT_AS_OF) -> str:
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        return fh.read().replace("{as_of}", as_of)


def default_oracles() -> dict[str, str]:
    return {name: oracle(name) for name in available()}
