"""Reference SQL for each query, written for DuckDB and not optimised for scale.

A query's spec is `sql/<query>.sql` in the query's package and reads the input tables by name. A `$fragment`
placeholder expands to the shared file `chartlake/sql/<fragment>.sql`. The tests compare each query with its spec.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_spec(query: Callable) -> str:
    """Return the fully expanded reference SQL for a query."""
    package = query.__module__.rpartition(".")[0]
    return _read_sql(package, query.__name__)


def expand(statement: str) -> str:
    """Replace the placeholders in a statement with their shared SQL fragments."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: _read_sql(__package__, match[1]), statement
    )


def _read_sql(package: str, name: str) -> str:
    return expand(
        files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
