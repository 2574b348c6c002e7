"""Reference implementations of the jobs in DuckDB SQL, for independent checks and documentation.

Each query is a file in the `sql` directory next to its job. A `-- needs: a, b AS c` line declares
dependencies on other queries, which are included as CTEs.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

PACKAGES = ("shelfcast.plans", "shelfcast.streaming")
NEEDS_PATTERN = re.compile(r"^-- needs: (.*)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (files(package) / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_reference_queries() -> set[str]:
    """Return the names of all reference queries, for both jobs and their shared steps."""
    return set(_find_sql_files())


def build_reference_sql(name: str) -> str:
    """Build a query with its dependencies as CTEs. Input tables must exist under their own names."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        dep.split(" AS ")
        for line in NEEDS_PATTERN.findall(query)
        for dep in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{dep[-1]} AS MATERIALIZED (\n{build_reference_sql(dep[0])})"
        for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
