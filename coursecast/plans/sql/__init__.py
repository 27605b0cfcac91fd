"""Unoptimized DuckDB reference queries for the jobs with exact results, at default settings.

`<job>.sql` may use the input tables and the relations defined in `_shared.sql`.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    sql_files = [
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return sorted(
        name.removesuffix(".sql") for name in sql_files if not name.startswith("_")
    )


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs to a query to form a self-contained statement."""
    shared_sql = files(__name__).joinpath("_shared.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query}\n)"


def statement(job: str) -> str:
    return with_shared_relations(
        files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
    )
