"""Reference SQL for each job's expected output, stored next to its code in ``sql/`` folders.

The queries run on DuckDB over views named after the source tables and favour clarity over speed.
Tests compare the Spark jobs against them. A ``{{name}}`` placeholder references another query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_expected_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding its placeholders into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
