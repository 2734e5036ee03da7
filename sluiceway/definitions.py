"""Reference SQL queries that define each job's expected output.

Each ``.sql`` file is stored next to the job it describes. The queries are written for DuckDB,
favoring clarity over scalability, and the tests compare the Spark jobs against them. ``{{name}}``
includes another such file.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes. It queries views named after source tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]), path.read_text(encoding="utf-8")
    )
