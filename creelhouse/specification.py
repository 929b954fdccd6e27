"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these specs in its ``sql`` directory. They favour clarity over performance and
share no code with the Spark implementations. The tests compare the results of the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def load_sql_spec(package: str, name: str) -> str:
    """Load SQL spec ``name`` from ``package``. It runs on views named after the source tables."""
    definitions = (
        files(__package__).joinpath("definitions.sql").read_text(encoding="utf-8")
    )
    statement = (
        files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return f"{definitions}\nSELECT * FROM (\n{statement})"


def load_sql_spec_for_query(query: Callable[..., object]) -> str:
    """Load the SQL spec with the same package and name as the query function."""
    return load_sql_spec(query.__module__.rpartition(".")[0], query.__name__)
