"""Reference DuckDB queries that define each plan's expected output from the input tables.

The queries favour readability over scalability, and the tests compare the plans against them. A
`-- uses: a, b` directive includes the named files from `shared` as CTEs.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_equivalent_sql() -> dict[str, str]:
    """Return the complete reference query for each plan that has one, keyed by plan name."""
    resources = sorted(files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): prepend_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in resources
        if file.name.endswith(".sql")
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes = _resolve_shared_ctes(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve a statement's shared CTEs and return them in dependency order."""
    ctes = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = (
                files(__name__)
                .joinpath("shared", f"{name}.sql")
                .read_text(encoding="utf-8")
            )
            ctes |= _resolve_shared_ctes(sql) | {name: sql}
    return ctes
