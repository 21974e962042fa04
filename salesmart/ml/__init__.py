"""Revenue model: modeling table, features, forest training, scoring and metrics."""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """DuckDB SQL stating what the model step ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_check_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
