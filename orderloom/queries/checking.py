"""DuckDB reference SQL that the queries are tested against.

In a ``.sql`` file, ``{{name}}`` expands to the statement in ``name.sql``. ``{{name argument}}`` also
substitutes the argument for that file's ``{{}}`` placeholders.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE = re.compile(r"\{\{(\w+)(?: ([^{}]+))?\}\}")


def render_reference_sql(name: str, argument: str | None = None) -> str:
    """Render a query's SQL with all includes expanded. The SQL expects views named after the shop's tables."""
    sql = SQL_FILES[name].read_text(encoding="utf-8").replace("{{}}", f"({argument})")
    return _INCLUDE.sub(
        lambda match: f"(\n{render_reference_sql(*match.groups())})", sql
    )
