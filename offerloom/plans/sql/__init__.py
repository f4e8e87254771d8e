"""DuckDB reference queries that the tests use to verify job output.

The queries read input tables by name and favour readability over scalability. A
``-- uses: a, b`` directive makes the queries in ``a.sql`` and ``b.sql`` available as CTEs.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the SQL for the named query, including its transitive dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})"
        for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(table for dep in deps for table in _resolve_dependencies(dep)), name]
        )
    )
