"""Build the SQL statements that define the expected output of each built-in job."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_NESTED_PATTERN = re.compile(r"<<(\w+)>>")


def has_statement(name: str) -> bool:
    """Return whether NAME.sql exists. Jobs with approximate results have no SQL file."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the query in NAME.sql, prepending the dependencies listed in its ``-- uses:`` lines as CTEs.

    ``<<OTHER>>`` expands to the full statement for OTHER.sql as a subquery, which uses its own CTE definitions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            _NESTED_PATTERN.sub(lambda match: f"({build_statement(match[1])})", sql),
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
