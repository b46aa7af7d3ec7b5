"""Reference DuckDB queries for validating job results against a second engine.

Each query is stored next to its job's code as ``sql/<job>.sql`` and reads input tables by name.
A first line of ``-- uses: a, b`` declares dependencies on views in ``plans/sql/views``.
"""

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Return whether a job has a reference query; SQL cannot express training or estimates."""
    return _get_sql_path(job).is_file()


def build_job_sql(job: Callable) -> str:
    """Build a self-contained query that returns the same rows as ``job`` with default arguments."""
    query = _get_sql_path(job).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return a query's transitive view dependencies in topological order."""
    views = {}
    first_line = query.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for name in map(str.strip, first_line.removeprefix(_USES_DIRECTIVE).split(",")):
            view_path = (
                resources.files("holdfast.plans") / "sql" / "views" / f"{name}.sql"
            )
            view_sql = view_path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
