"""Forecasts of quarters ahead: what they cover, what they may know, how good they are."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from salesmart.ml import features as fx
from salesmart.ml import forecast, forest
from salesmart.plans import forecasting

ROWS = "year int, quarter int, month int, region string, market_potential string, category string, performance_tier string, total_revenue decimal(22,2)"


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up segments of steady size over six quarters, to the end of a year."""
    r = random.Random(3)
    segments = list(itertools.product(("East", "West"), ("High", "Low"), ("Oncology", "Diabetes"), ("Top",)))
    rows = [
        (2023 + (n + 6) // 12, (n + 6) % 12 // 3 + 1, (n + 6) % 12 + 1, *segment, round((i + 1) * 1000 * r.uniform(0.9, 1.1), 2))
        for n in range(18) for i, segment in enumerate(segments)
    ]
    rows.append((2023, 3, 7, None, "High", "Oncology", "Top", 5.0))
    return spark.createDataFrame([(*row[:7], str(row[7])) for row in rows], ROWS.replace("decimal(22,2)", "string")).withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(22,2)")
    )


def test_known_features_by_hand(spark):
    revenue = {(2023, 1): 10, (2023, 2): 20, (2023, 5): 60, (2024, 2): 8, (2024, 4): None}
    rows = [(y, (m - 1) // 3 + 1, m, "E", "H", "C", "T", v) for (y, m), v in revenue.items()]
    table = spark.createDataFrame(rows, ROWS.replace("decimal(22,2)", "int"))
    got = {
        (r.year, r.month): (r.mean_revenue, r.months_sold, r.months_sold_in_year, r.mean_revenue_4q, r.mean_revenue_1q, r.revenue_year_ago)
        for r in forecast.with_known_features(table).collect()
    }
    assert got == {
        (2023, 1): (0, 0, 0, 0, 0, 0),
        (2023, 2): (0, 0, 0, 0, 0, 0),
        (2023, 5): (15, 2, 2, 15, 15, 15),
        (2024, 2): (30, 3, 3, 30, 30, 20),
        (2024, 4): (24.5, 4, 2, 34, 8, 24.5),
    }


def test_next_quarter_has_three_months_per_segment(sales):
    rows = forecast.next_quarter_forecast(sales).collect()
    assert {(r.year, r.quarter, r.month) for r in rows} == {(2025, 1, 1), (2025, 1, 2), (2025, 1, 3)}
    assert len(rows) == len({tuple(r)[:7] for r in rows}) == 8 * 3
    for r in rows:
        size = 1000 * (1 + 4 * (r.region == "West") + 2 * (r.market_potential == "Low") + (r.category == "Diabetes"))
        assert abs(r.predicted_revenue - size) < 0.25 * size
    empty = forecast.next_quarter_forecast(sales.limit(0))
    assert empty.columns == [*fx.GRAIN, "predicted_revenue"] and empty.count() == 0


def test_no_later_row_enters_a_backtest(sales):
    tested = forecast.backtest(sales, least_quarters=4).orderBy("year", "quarter").collect()
    assert [(r.year, r.quarter, r.history_rows, r.test_rows) for r in tested] == [(2024, 3, 96, 24), (2024, 4, 120, 24)]
    assert all(r.mae <= r.rmse and r.mae < r.baseline_mae for r in tested)
    last = (F.col("year") == 2024) & (F.col("quarter") == 4)
    changed = sales.withColumn("total_revenue", F.when(last, F.col("total_revenue") * 50).otherwise(F.col("total_revenue")))
    changed = changed.withColumn("total_revenue", F.col("total_revenue").cast("decimal(22,2)"))
    again = forecast.backtest(changed, least_quarters=4).orderBy("year", "quarter").collect()
    assert again[0] == tested[0] and again[1].mae > tested[1].mae
    assert forecast.backtest(sales, least_quarters=6).count() == 0


def test_withheld_quarters_beat_the_mean(spark, sf001):
    tested = forecasting.forecast_backtest(spark, sf001, least_quarters=7).collect()
    assert [(r.year, r.quarter) for r in tested] == [(2024, 4)]
    assert tested[0].mae < 0.7 * tested[0].baseline_mae


def test_one_hot_marks_each_row_once_per_category(spark, sf0001):
    rows = forecasting.drop_incomplete(spark, sf0001)
    encoded = forecasting.one_hot(spark, sf0001)
    kept = [c for c in rows.columns if c not in fx.CATEGORICAL]
    assert encoded.columns[: len(kept)] == kept and encoded.count() == rows.count()
    for column in fx.CATEGORICAL:
        counts = dict(rows.groupBy(column).count().collect())
        marks = [f"{column}_{value}" for value in sorted(counts)]
        assert [c for c in encoded.columns if c.startswith(f"{column}_")] == marks
        sums = encoded.agg(*[F.sum(m) for m in marks]).first()
        assert list(sums) == [counts[value] for value in sorted(counts)]
        assert encoded.filter(sum(F.col(m) for m in marks) != 1).isEmpty()


def test_training_saves_a_model_that_scores_alike(spark, sf0001, tmp_path):
    result = forecasting.demand_forecast_training(spark, sf0001, str(tmp_path)).first()
    assert spark.read.parquet(f"{tmp_path}/metrics").first() == result
    split = forecasting.ordered_split(spark, sf0001).groupBy("split").count()
    assert dict(split.collect()) == {"train": result.train_rows, "test": result.test_rows}
    top = spark.read.parquet(f"{tmp_path}/top_features").collect()
    assert len(top) == 10 and [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)
    saved = forest.Forecaster.load(spark, f"{tmp_path}/model")
    assert len(saved.features) == result.num_features
    rows = fx.ordered_split(forecasting.drop_incomplete(spark, sf0001)).filter("split = 'test'").drop("split")
    again = forest.regression_metrics(saved.predict(rows)).first()
    assert again.n_rows == result.test_rows and abs(again.mae - result.mae) < 1e-6 * result.mae
