"""Assembles reference SQL: staging and mart CTEs followed by one query.

DuckDB inlines CTEs a query does not reference, so every statement carries
the full chain and reads only the raw tables it needs.
"""

from __future__ import annotations

from cinemart.plans.ingest import STAGING_SQL
from cinemart.plans.marts import MART_SQL


def with_chain(select: str) -> str:
    ctes = {**STAGING_SQL, **MART_SQL}
    body = ",\n".join(f"{name} AS ({sql.strip()})" for name, sql in ctes.items())
    return f"WITH {body}\n{select.strip()}"


def mart_select(mart: str) -> str:
    return with_chain(f"SELECT * FROM {mart}")
