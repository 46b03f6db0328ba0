"""DuckDB reference queries for validating plan results against a second engine.

Each file is named after its plan and queries the tables in the data directory or the views in
``_documents.sql``. The library itself never runs these queries.
"""

from __future__ import annotations

from importlib.resources import files


def load_plan_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each plan with a query file in this package."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    views_sql = queries.pop("_documents")
    return {
        name: f"{views_sql}SELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
