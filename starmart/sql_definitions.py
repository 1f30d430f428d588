"""DuckDB reference queries over the input tables, which the tests compare against each job's output.

A job's query is stored in ``sql/<job>.sql`` in its package. Two header directives are supported:

``-- uses: a, b``  the query reads the results of ``a.sql`` and ``b.sql`` as tables
``-- omits: x``    the job also returns column ``x``, whose exact values are unspecified (row numbers, estimates)
"""

import inspect
import re
from collections.abc import Callable, Sequence
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _get_job_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8")


def _parse_header(path: Path, directive: str) -> list[str]:
    lines = re.findall(rf"^-- {directive}: (.+)$", _read_sql(path), re.MULTILINE)
    return [name for line in lines for name in line.split(", ")]


def prepend_ctes(query: str, cte_names: Sequence[str]) -> str:
    """Prepend the named SQL definitions and their transitive dependencies to a query as CTEs."""
    sql_files = _find_sql_files()
    dependencies = {}
    pending = list(cte_names)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_header(sql_files[name], "uses")
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    ctes = [
        f"{name} AS (\n{_read_sql(sql_files[name])})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query with its dependencies inlined, or None if the job has no query."""
    path = _get_job_sql_path(job)
    return (
        prepend_ctes(_read_sql(path), _parse_header(path, "uses"))
        if path.exists()
        else None
    )


def get_omitted_columns(job: Callable) -> list[str]:
    """Return the job's output columns that its reference query omits."""
    return _parse_header(_get_job_sql_path(job), "omits")


def get_full_result_sql(job: Callable) -> str | None:
    """Return a job's reference query if it covers every output column, otherwise None."""
    sql = get_job_sql(job)
    return sql if sql and not get_omitted_columns(job) else None
