"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``*.sql`` file beside a module's code is named for the query it states;
the tables are visible as views under their own names.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for base, _dirs, files in os.walk(_ROOT):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(base, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out


ORACLE_SQL = _load()
