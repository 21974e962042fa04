"""Column expressions shared by the operators that count words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of white-space separated words, as a long."""
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")
