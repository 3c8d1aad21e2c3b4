"""Reference SQL for the queries whose result can be stated exactly.

Each ``sql/<query>.sql`` file answers one query in DuckDB's dialect over the raw
tables registered as views under their own names; ``sql/_base.sql`` holds the
shared relations (accepted feed rows, calendar keys and models) written
directly from the stated rules.  They are an independent statement of what the
Spark plans compute and are used to test them.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


#: Queries over both deliveries of files that came twice.
_BOTH_DELIVERIES = {"audit_counts_history", "entity_key_register", "republish_after_reload"}


def reference_sql(name: str) -> str:
    """Complete statement for ``name``: shared relations, then the query."""
    return with_shared_relations((_DIR / f"{name}.sql").read_text(), name in _BOTH_DELIVERIES)


def with_shared_relations(body: str, both_deliveries: bool = False) -> str:
    """Complete statement for a query body, over the first or both deliveries of files that came twice."""
    shared = ["_deliveries.sql"] * both_deliveries + ["_base.sql"]
    relations = "".join((_DIR / name).read_text() for name in shared)
    return f"WITH\n{relations}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS result"
