"""Reference queries that define each job's output in DuckDB SQL over its input tables.

The queries favour clarity over speed and are independent of the Spark code. They specify the exact
expected results, and the tests compare each job's output with that of its query.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``{{other}}`` with that file's SQL as a subquery."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
