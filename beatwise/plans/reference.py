"""Reference SQL of the queries, for checking the Spark jobs against another engine.

``sql/warehouse.sql`` defines the warehouse tables as a chain of named subqueries in
DuckDB SQL over the raw extracts; ``sql/NAME.sql`` holds the final SELECT of query
NAME.  A query's full reference SQL is the two joined.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Full reference SQL of every query that has one, by query name."""
    chain = (SQL_DIR / "warehouse.sql").read_text()
    return {
        p.stem: chain + "\n" + p.read_text()
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem != "warehouse"
    }
