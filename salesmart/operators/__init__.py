"""Operators: functions from DataFrames to lazy DataFrames."""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """DuckDB SQL stating what the operator ``name`` returns over the star
    tables, kept beside the operator as an independent check of it."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_check_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
