"""Forecast the next quarter, and measure how good such forecasts were.

A forecast may use only what is known when the last quarter ends. So every
feature of a month is an average over quarters before the one it lies in,
taken with a window whose range stops one quarter short, for past and future
months alike. The forest then learns from months that it sees the way it will
see the months to come.

History has one row per month and market segment: its size is set by the
calendar and the segments, not by the number of sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.ml import features as fx
from salesmart.ml import forest

REVENUE = fx.LABEL_SOURCE
QUARTER = "_quarter"

#: Rows a leaf holds at least: months of small segments are mostly noise.
LEAF_ROWS = 5


def sales_history(table: DataFrame) -> DataFrame:
    """The grain and revenue of the modeling table's rows that lack neither."""
    return table.select(*fx.GRAIN, REVENUE).na.drop("any")


def _quarter_number() -> Column:
    return F.col("year") * 4 + F.col("quarter") - 1


def months_of(segments: DataFrame, quarter: int) -> DataFrame:
    """A row without revenue per segment and month of ``quarter``, which
    counts quarters from year 0."""
    year, place = divmod(quarter, 4)
    months = F.explode(F.array(*[F.lit(3 * place + i) for i in (1, 2, 3)]))
    return segments.select(
        F.lit(year).alias("year"), F.lit(place + 1).alias("quarter"), months.alias("month"), *fx.SEGMENT,
        F.lit(None).cast("decimal(22,2)").alias(REVENUE),
    )


def with_known_features(rows: DataFrame) -> DataFrame:
    """Add what was known of each row's segment before the row's quarter.

    Mean monthly revenue over all earlier quarters, over the last four, two
    and one, and of the same month a year before; months with sales so far
    and in the last four quarters. A mean without rows falls back to the next
    wider one, and to 0 for a segment not seen before.
    """
    rows = rows.withColumn(QUARTER, _quarter_number())
    revenue = F.col(REVENUE).cast("double")

    def before(first: int, last: int = -1, by: tuple[str, ...] = ()) -> W:
        return W.partitionBy(*fx.SEGMENT, *by).orderBy(QUARTER).rangeBetween(first, last)

    ever = before(W.unboundedPreceding)
    mean = F.coalesce(F.avg(revenue).over(ever), F.lit(0.0))
    known = {
        "mean_revenue": mean,
        "months_sold": F.count(revenue).over(ever),
        "months_sold_in_year": F.count(revenue).over(before(-4)),
    }
    for quarters in (4, 2, 1):
        mean = F.coalesce(F.avg(revenue).over(before(-quarters)), mean)
        known[f"mean_revenue_{quarters}q"] = mean
    known["revenue_year_ago"] = F.coalesce(F.avg(revenue).over(before(-4, -4, ("month",))), known["mean_revenue"])
    return rows.select("*", *[column.alias(name) for name, column in known.items()]).drop(QUARTER)


def forecast_quarter(history: DataFrame, quarter: int) -> DataFrame:
    """``predicted_revenue`` for every segment of ``history`` and month of
    ``quarter``, from a forest fitted on ``history``, whose rows must all be
    earlier."""
    months = months_of(history.select(*fx.SEGMENT).distinct(), quarter)
    rows = materialize(with_known_features(history.unionByName(months)))
    past, future = (rows.filter(wanted) for wanted in (F.col(REVENUE).isNotNull(), F.col(REVENUE).isNull()))
    fitted = forest.fit(
        past, fx.Vocabulary.fit(past), excluded=(REVENUE, "year", "quarter"), leaf_rows=LEAF_ROWS
    )
    return fitted.predict(future).select(*fx.GRAIN, F.col("prediction").alias("predicted_revenue"))


def next_quarter_forecast(table: DataFrame) -> DataFrame:
    """Forecast the calendar quarter after the latest one in the modeling
    table. A table without a complete row gives an empty forecast."""
    history = materialize(sales_history(table))
    latest = history.agg(F.max(_quarter_number())).first()[0]
    if latest is None:
        return history.select(*fx.GRAIN, F.col(REVENUE).cast("double").alias("predicted_revenue"))
    return forecast_quarter(history, latest + 1)


def backtest(table: DataFrame, least_quarters: int = 4) -> DataFrame:
    """One row per quarter with at least ``least_quarters`` earlier ones in
    the history: the quarter is forecast from those alone and compared with
    what was sold, and so is always guessing their mean (``baseline_mae``).

    Quarters are few, so a loop over them fits one forest after the other.
    """
    history = materialize(sales_history(table).withColumn(QUARTER, _quarter_number()))
    quarters = sorted(r[0] for r in history.select(QUARTER).distinct().collect())
    found = [_one_quarter(history, quarter) for quarter in quarters[least_quarters:]]
    schema = "year int, quarter int, history_rows long, test_rows long, mae double, rmse double, r2 double, baseline_mae double"
    return reduce(DataFrame.unionByName, found, history.sparkSession.createDataFrame([], schema))


def _one_quarter(history: DataFrame, quarter: int) -> DataFrame:
    earlier = history.filter(F.col(QUARTER) < quarter).drop(QUARTER)
    sold = history.filter(F.col(QUARTER) == quarter).select(*fx.GRAIN, F.col(REVENUE).cast("double").alias("label"))
    predicted = forecast_quarter(earlier, quarter).withColumnRenamed("predicted_revenue", "prediction")
    scored = materialize(sold.join(predicted, fx.GRAIN))
    labels = earlier.select(F.col(REVENUE).cast("double").alias("label"))
    metrics = forest.regression_metrics(scored).filter("n_rows > 0")
    baseline = forest.mean_predictor_mae(labels, scored)
    count = labels.agg(F.count(F.lit(1)).alias("history_rows"))
    year, place = divmod(quarter, 4)
    return materialize(
        metrics.crossJoin(F.broadcast(baseline)).crossJoin(F.broadcast(count)).select(
            F.lit(year).alias("year"), F.lit(place + 1).alias("quarter"), "history_rows",
            F.col("n_rows").alias("test_rows"), "mae", "rmse", "r2", "baseline_mae",
        )
    )
