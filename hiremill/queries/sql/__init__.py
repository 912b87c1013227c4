"""What the queries compute, stated in plain DuckDB SQL with no regard for scale.

Each statement is a second, independent definition of a query's result, and the tests hold the two
against each other. A first line ``-- uses: a, b`` names other statements that it builds on.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read(name).partition("\n")[0]
    used = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        *(part for other in used for part in _resolve_dependencies(other.strip())),
        name,
    ]


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def get_equivalent_sql(name: str) -> str:
    """A self-contained statement over the crawler's tables that returns the rows of the named query."""
    parts = [
        f"{part} AS (\n{_read(part)})"
        for part in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
