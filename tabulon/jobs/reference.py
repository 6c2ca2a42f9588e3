"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables registered
as views under their names. Used to test the Spark jobs; each file is named for the job it states."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def _composed() -> dict[str, str]:
    from tabulon.jobs import ingest_sql, layouts_sql, loads_sql, reports_sql, search_sql

    return {
        **ingest_sql.QUERIES,
        **loads_sql.QUERIES,
        **reports_sql.QUERIES,
        **search_sql.QUERIES,
        **layouts_sql.QUERIES,
    }


def reference_sql(name: str) -> str:
    composed = _composed()
    if name in composed:
        return composed[name]
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted({f[:-4] for f in os.listdir(HERE) if f.endswith(".sql")} | set(_composed()))
