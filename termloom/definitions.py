"""Reference definitions of the job results, as plain DuckDB SQL over the input tables.

The queries live in the ``sql`` directories next to the jobs. They are simple, unoptimized
implementations that the tests compare the jobs against. A ``-- uses: a, b`` directive includes
other queries as named CTEs. A ``-- anew: a`` directive inlines a query with all its dependencies,
so that its table names resolve to any CTEs that shadow them at that point.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_ANEW_DIRECTIVE = re.compile(r"^ *-- anew: (\w+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_DIRECTIVE.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        sql = _ANEW_DIRECTIVE.sub(lambda match: sql_definition(match[1]), sql)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
