"""Model input: monthly segment aggregates, lag features, encoding, splits.

The modeling table has one row per month and segment, so its size is set
by the calendar and the number of segment values, not by the facts; its
windows (lags within a region or a segment) are small. Row positions for
the ordered splits come from the distributed position helper, not from a
window over all rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.measures import mean
from salesmart.functions.ordering import with_position

TIME = ["year", "quarter", "month"]
SEGMENT = ["region", "market_potential", "category", "performance_tier"]
GRAIN = TIME + SEGMENT
CATEGORICAL = SEGMENT
MEASURES = [
    "transaction_count",
    "total_revenue",
    "total_quantity",
    "avg_discount",
    "total_marketing",
    "unique_doctors",
]
LAGS = ["revenue_lag1", "revenue_lag2"]
LABEL_SOURCE = "total_revenue"
DEFAULT_EXCLUDED = ("total_revenue", "total_quantity", "transaction_count")
REGION_ORDER = ["region", "year", "quarter", "month", "market_potential", "category", "performance_tier"]
TIME_ORDER = GRAIN


def _asc(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def modeling_table(
    fact: DataFrame, date: DataFrame, territory: DataFrame, product: DataFrame, rep: DataFrame,
    unique_ids: bool = True,
) -> DataFrame:
    """Monthly aggregates per region, market potential, product category and
    rep tier; a fact missing any of the four dimensions drops out."""
    sales = fact.select(
        "sale_id", "date_key", "territory_key", "product_key", "rep_key", "doctor_key",
        "revenue", "quantity_sold", "discount_percent", "marketing_spend",
    )
    joined = (
        sales.join(date.select("date_key", *TIME), "date_key")
        .join(territory.select("territory_key", "region", "market_potential"), "territory_key")
        .join(product.select("product_key", "category"), "product_key")
        .join(rep.select("rep_key", "performance_tier"), "rep_key")
    )
    count = F.count("sale_id") if unique_ids else F.countDistinct("sale_id")
    return joined.groupBy(*GRAIN).agg(
        count.alias("transaction_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
        mean("discount_percent").alias("avg_discount"),
        F.sum("marketing_spend").alias("total_marketing"),
        F.countDistinct("doctor_key").alias("unique_doctors"),
    )


def _with_lags(table: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    window = W.partitionBy(*partition).orderBy(*_asc(order))
    complete = reduce_and([F.col(c).isNotNull() for c in partition])
    return table.select(
        *table.columns,
        *[
            F.when(complete, F.lag(LABEL_SOURCE, n).over(window)).alias(f"revenue_lag{n}")
            for n in (1, 2)
        ],
    )


def reduce_and(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def lag_features(table: DataFrame) -> DataFrame:
    """Revenue of the previous one and two rows of the same region, in
    (year, quarter, month, potential, category, tier) order. Usually another
    segment of the same month; NULL region rows get NULL lags."""
    return _with_lags(table, ["region"], GRAIN[:3] + SEGMENT[1:])


def segment_lag_features(table: DataFrame) -> DataFrame:
    """Revenue of the segment's previous one and two months with sales."""
    return _with_lags(table, SEGMENT, TIME)


def drop_incomplete(table: DataFrame) -> DataFrame:
    """Rows with a value in every column."""
    return table.na.drop("any")


@dataclass(frozen=True)
class Vocabulary:
    """Sorted indicator values per categorical column, fitted on the rows
    being encoded and stored with the model."""

    values: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str] = CATEGORICAL) -> "Vocabulary":
        # one row of sorted value sets; its size is the number of distinct
        # category values, not the number of rows
        row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
        return cls({c: list(row[c] or []) for c in columns})

    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c, vs in self.values.items() for v in vs]

    def to_json(self) -> str:
        return json.dumps(self.values)

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        return cls(json.loads(text))


def one_hot(df: DataFrame, vocabulary: Vocabulary, keep_original: bool = False) -> DataFrame:
    """Replace each categorical column with ``<column>_<value>`` 0/1
    indicators, appended after the other columns; unseen values give all
    zeros. ``keep_original`` keeps the categorical columns as well."""
    kept = [c for c in df.columns if keep_original or c not in vocabulary.values]
    indicators = [
        F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}")
        for c, vs in vocabulary.values.items()
        for v in vs
    ]
    return df.select(*kept, *indicators)


def feature_columns(encoded_columns: list[str], excluded=DEFAULT_EXCLUDED, keys=()) -> list[str]:
    """Every encoded column except the excluded ones and any key columns."""
    return [c for c in encoded_columns if c not in excluded and c not in keys]


def assemble(encoded: DataFrame, features: list[str], keep: list[str] = ()) -> DataFrame:
    """``label`` (total_revenue as double) and ``features``, a vector of the
    given columns in order, plus any ``keep`` columns."""
    inputs = [f"_f{i}" for i in range(len(features))]
    # By place, because two indicators may have names that differ only in case.
    place = {c: f"_c{i}" for i, c in enumerate(encoded.columns)}
    as_double = encoded.toDF(*place.values()).select(
        *[F.col(place[c]).alias(c) for c in keep],
        F.col(place[LABEL_SOURCE]).cast("double").alias("label"),
        *[F.col(place[c]).cast("double").alias(n) for c, n in zip(features, inputs)],
    )
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    return assembler.transform(as_double).select(*keep, "features", "label")


def ordered_split(rows: DataFrame, order: list[str] = REGION_ORDER, fraction: float = 0.8) -> DataFrame:
    """Add ``split``: the first floor(fraction x n) rows in ``order`` are
    'train', the rest 'test'. No shuffling: positions come from a
    distributed running count."""
    placed = with_position(rows, _asc(order), "_pos")
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return (
        placed.crossJoin(F.broadcast(n))
        .withColumn("split", F.when(F.col("_pos") <= cut, F.lit("train")).otherwise(F.lit("test")))
        .drop("_pos", "_n")
    )
