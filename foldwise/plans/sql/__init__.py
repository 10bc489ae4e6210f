"""SQL statements of what the jobs return, one ``<job name>.sql`` file each.

Each file states, in plain SQL over the input tables (one view per table, under
its name), what the job of the same name returns.  The tests run them with
DuckDB and compare; the library itself never executes them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL statement of job ``name``'s result."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
