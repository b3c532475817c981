"""Reference SQL definitions of the queries.

If a query can be expressed in SQL, its statement is stored in the ``sql`` folder of the query's
package. Statements target DuckDB and favour clarity over scalability; the tests compare each query
against its statement. Common views are defined in ``shared_views.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from inspect import getfile
from pathlib import Path


def get_definition_path(query: Callable) -> Path:
    """Return the path of a query function's SQL definition. The file may not exist."""
    return Path(getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def read_sql_definition(query: Callable) -> str:
    """Return a single SQL statement over a data folder's tables, equivalent to ``query``."""
    return with_shared_views(get_definition_path(query).read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a statement self-contained."""
    views = (files("reelstats") / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement})"
