"""Table-building jobs and reports.

Each module holds DataFrame-in, DataFrame-out builders plus job functions of
``(spark, folder)`` that read the raw tables from ``folder`` and run them.
Where a result can be stated as plain SQL, the SQL sits in ``plans/sql`` under
the job's name and the tests compare the two.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statement_sql(name: str) -> str:
    """SQL text that states what job ``name`` returns, over the raw tables as views."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def statement_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
