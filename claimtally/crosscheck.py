"""Reference SQL for cross-checking query results against DuckDB.

Each SQL file is named after its query and stored in the ``sql`` folder of the query's package. The statements
favour simplicity over scalability, and may reference the relations defined in ``crosscheck.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable[..., object]) -> str | None:
    """Return self-contained SQL over the table views, or None if the query has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_path := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    shared_sql = (files("claimtally") / "crosscheck.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
