"""Plain SQL statements that state what a query returns, for checking it.

Each ``<name>.sql`` file is written in DuckDB's dialect over views named like
the tables, independently of the DataFrame code, so a test can run both and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every stored statement."""
    return sorted(
        entry.name[:-4]
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )
