"""DuckDB SQL reference implementations that the tests compare each query against.

A query's reference SQL is in ``sql/<name>.sql`` next to its module and may use the views in ``sources/sql/inputs.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_definition(query: Callable) -> str | None:
    """Return the query's reference SQL as one statement over the input tables, or None for estimates and models."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        prepend_shared_views(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_views(statement: str) -> str:
    views_file = files("tillroll.sources") / "sql" / "inputs.sql"
    return f"{views_file.read_text('utf-8')}select * from (\n{statement})"
