"""Reference SQL for the queries, in the DuckDB dialect.

Each SQL file is named after its query and stored in the ``sql`` directory next to the query's
module. It is not optimized for scale, so it serves as both a concise specification and an
independent check of the result. Shared common table expressions (CTEs) are stored in this
package's own ``sql`` directory and included with a header line such as ``-- uses: bars``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return prepend_shared_ctes(path.read_text()) if path.exists() else None


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, directly or transitively."""
    ctes = _resolve_cte_dependencies(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement}\n)"


def _resolve_cte_dependencies(statement: str) -> dict[str, str]:
    ctes = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
            ctes |= {**_resolve_cte_dependencies(cte_sql), name: cte_sql}
    return ctes
