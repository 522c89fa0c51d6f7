"""Plain SQL statements of what several analyses return.

Each ``<name>.sql`` file states, in portable SQL over the tables named as
views, the result of the analysis of the same name. They are used to check
the Spark plans with an independent engine; Spark never runs them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all analyses with a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
