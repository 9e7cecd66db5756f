"""Plain-SQL statements of what some jobs compute, used to cross-check them in tests.

Each ``sql/<name>.sql`` file is standard SQL over the project's tables registered as views under
their own names (it runs on DuckDB).
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("tidewatch.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files("tidewatch.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load_sql(name) for name in sql_names()}
