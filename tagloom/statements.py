"""DuckDB reference queries for validating the deterministic Spark jobs.

Each ``<name>.sql`` sits next to its Spark implementation and favors clarity over scalability.
A ``-- uses: a, b`` line declares the statements it depends on.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the datasets."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
