"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each query is named after its job and stored in the ``sql`` directory next to it. The queries are written for
clarity rather than scale, and the tests compare job output against them.
"""

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements by job name. They expect the input tables as views and assume default parameters."""
    files = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
