"""Load the reference SQL that defines a query's expected result independently of its Spark code.

The SQL is stored next to the query as ``<name>.sql``, uses the DuckDB dialect and references tables by
name. An ``-- include <path>`` line inlines a shared fragment, with the path relative to this package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def expected_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(
        lambda match: _expand_includes(Path(__file__).parent / match[1]), sql
    )
