"""Headed CSV extracts, bound to a schema by header name.

Spark applies a CSV schema by position; extracts put columns in their own
order (the fact extract has revenue last), so the text is read as strings
under the file's own header and each column is cast by name. Any field that
does not parse fails the whole read instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CsvHeaderMismatch(ValueError):
    pass


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files at ``path`` into ``schema``, by header name.

    An empty field is NULL; every other field must parse as its column's
    type ('NA' included), otherwise the read fails. A missing or unknown
    header fails the read, as does a line with the wrong number of fields.
    Only strings may hold line breaks; Spark splits files without strings
    over many tasks.
    """
    strings = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    raw = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", strings)
        .option("escape", '"')
        .csv(path)
    )
    header = raw.columns
    expected = schema.names
    missing = sorted(set(expected) - set(header))
    unknown = sorted(set(header) - set(expected))
    if missing or unknown or len(header) != len(set(header)):
        raise CsvHeaderMismatch(f"missing {missing}, unknown {unknown}, header {header}")
    cols, checks = [], []
    for f in schema.fields:
        text = F.col(f.name)
        value = text.try_cast(f.dataType)
        bad = text.isNotNull() & value.isNull()
        message = F.concat(F.lit(f"unparsable {f.name}: "), text)
        checks.append(F.when(bad, F.raise_error(message).cast("boolean")))
        cols.append(value.alias(f.name))
    # A filter reads every column, so no query over some of them skips a check.
    return raw.filter(F.coalesce(*checks, F.lit(True))).select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV part files: columns in table order, an
    empty field for NULL, decimals with their scale. Spaces, quotes and line
    breaks inside a string are kept."""
    writer = df.write.mode(mode).option("header", True).option("nullValue", "").option("escape", '"')
    for side in ("Leading", "Trailing"):
        writer = writer.option(f"ignore{side}WhiteSpace", False)
    writer.csv(path)
