"""Reference SQL for validating query results with DuckDB.

Each package stores one file per result in its `sql` directory. The statements favour clarity over
performance and share no logic with the Spark code. A `-- uses: a, b` line declares dependencies.
A `-- given: a = b` line substitutes b for a in all direct and transitive dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlStatements:
    """Registry of SQL statements from this package and any extra directories with the same layout."""

    def __init__(self, *extra_roots: Path) -> None:
        roots = (Path(__file__).parent, *extra_roots)
        self._files = {
            file.stem: file
            for root in roots
            for file in sorted(root.glob("*/sql/*.sql"))
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def compose(self, name: str) -> str:
        """Build a self-contained query over the input tables, with its dependencies as CTEs."""
        query = self._text(name)
        overrides = dict(re.findall(r"^-- given: (\w+) = (\w+)$", query, re.MULTILINE))
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._steps(query, overrides).items()
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def _steps(self, query: str, overrides: dict[str, str]) -> dict[str, str]:
        """Resolve a query's transitive dependencies to CTEs, in topological order."""
        ctes: dict[str, str] = {}
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", query, re.MULTILINE))
        ):
            sql = self._text(overrides.get(name, name))
            ctes |= (
                {name: self.compose(name)}
                if "-- given:" in sql
                else self._steps(sql, overrides) | {name: sql}
            )
        return ctes
