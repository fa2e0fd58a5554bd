"""DuckDB reference SQL that the queries are tested against.

A file declares its dependencies with a directive such as ``-- uses: lines, month_sums``.
An alias such as ``changed_raw_lines as raw_lines`` overrides that input for everything after it.
Dependencies listed in ``-- uses apart:`` are resolved in isolation, so each can have its own input.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists. Estimates and fitted models are tested in other ways."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, inlining its dependencies as CTEs."""
    dependency_sql: dict[str, str] = {}

    def load_with_dependencies(file_stem: str) -> str:
        sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        for isolated, dependencies in re.findall(
            r"^-- uses( apart)?: (.+)$", sql, re.MULTILINE
        ):
            for dependency in dependencies.split(", "):
                source, _, alias = dependency.partition(" as ")
                if (alias or source) not in dependency_sql:
                    dependency_sql[alias or source] = (
                        load_statement(source)
                        if isolated
                        else load_with_dependencies(source)
                    )
        return sql

    result_sql = load_with_dependencies(name)
    ctes = [
        f"{alias} AS (\n{sql})"
        for alias, sql in {**dependency_sql, "result": result_sql}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
