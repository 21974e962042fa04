"""Keep a caller's columns apart from those an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, **used: Column) -> DataFrame:
    """``rows`` with all its columns in the struct ``given``, beside the
    columns ``used``, whose names can then clash with nothing."""
    given = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    return rows.select(given.alias("given"), *[column.alias(name) for name, column in used.items()])


def bring_back(worked: DataFrame, *added: str) -> DataFrame:
    """The columns in ``given``, then ``added``; an added column takes the
    place of a given one of the same name in whatever case."""
    taken = {name.lower() for name in added}
    kept = [n for n in worked.schema["given"].dataType.names if n.lower() not in taken]
    return worked.select(*[F.col("given")[n].alias(n) for n in kept], *added)
