"""DuckDB SQL reference queries for the jobs with their default settings.

The queries use calendars, joins and windows instead of the jobs' packed series, so they provide an independent check.
They expect each table in the data directory to be registered as a view of the same name. A query can select from other
queries by name if it declares them on its first line as ``-- uses: <name>, <name>``. To run another query on different
input, redefine the input tables and use the placeholder ``${<name>}``, which expands to that full query as a subquery.
"""

import re
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` as a self-contained query, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    sql = re.sub(r"\$\{(\w+)}", lambda match: f"({load_sql_definition(match[1])})", sql)
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_DEPENDENCY_PREFIX):
        return {name: sql}
    statements: dict[str, str] = {}
    for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
        statements |= _resolve_dependencies(dependency.strip())
    return statements | {name: body}
