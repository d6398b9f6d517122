"""Reference SQL definitions of job results, in the DuckDB dialect.

A `.sql` file next to each job's code defines its expected result as directly as possible, without
regard for scale. Tests compare each job's output against it. A `-- uses: a, b` directive makes the
definitions `a.sql` and `b.sql` available as CTEs; `a as t` substitutes `a` for table `t`.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_ctes(name: str, alias: str) -> dict[str, str]:
    ctes = {}
    for line in _USES_PATTERN.findall(_texts()[name]):
        for entry in line.split(", "):
            dependency, _, dependency_alias = entry.partition(" as ")
            ctes |= _resolve_ctes(dependency, dependency_alias or dependency)
    return ctes | {alias: _texts()[name]}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _texts()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that computes the result `name` from the input tables."""
    ctes = [f"{alias} AS (\n{sql})" for alias, sql in _resolve_ctes(name, name).items()]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
