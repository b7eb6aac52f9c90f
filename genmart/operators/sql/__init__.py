"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the landed tables as views
of their own names. A name in braces stands for the statement of that name. The tests run these statements with DuckDB over the same
Parquet tables and compare the results with the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of one query."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]\w*)\}", lambda inner: reference_sql(inner[1]).rstrip().rstrip(";"), text)
