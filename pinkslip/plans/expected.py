"""Expected query results, defined independently as DuckDB SQL over the input tables.

Each file under ``sql`` is named for what it computes. A ``$name`` placeholder expands to the file of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries do not."""
    return name in _find_sql_files()


def expected_sql(name: str) -> str:
    """Return a query's reference SQL with all placeholders expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{expected_sql(match[1])})", template)
