"""Jobs: functions that take a session and an input directory and apply operators to stored tables.

Jobs that write also take an `output_dir`. They never modify their input, and they publish all their
tables atomically.

`sql/<job>.sql` defines a job's expected result in DuckDB SQL, and the tests check the job against
it. A query can reference another job's query, or one from `sql/shared/`, as `{{name}}`.
"""

import re
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def equivalent_sql() -> dict[str, str]:
    """Map each job name to a DuckDB query equivalent to the job with its default parameters."""
    sql_dir = files(__name__) / "sql"
    job_queries, shared_queries = (
        {
            path.name.removesuffix(".sql"): path.read_text("utf-8")
            for path in paths
            if path.name.endswith(".sql")
        }
        for paths in (sql_dir.iterdir(), (sql_dir / "shared").iterdir())
    )

    def expand_query(name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"(\n{expand_query(match[1])})",
            (job_queries | shared_queries)[name],
        )

    return {name: expand_query(name) for name in sorted(job_queries)}
