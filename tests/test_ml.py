"""Model steps: SQL checks for the deterministic ones, small frames for the rest."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from salesmart.ml import features as fx
from salesmart.ml import forest
from salesmart.plans import forecasting as jobs

DETERMINISTIC = [
    "modeling_table",
    "lag_features",
    "segment_lag_features",
    "drop_incomplete",
    "ordered_split",
    "chronological_split",
]


def grain_row(month, potential, revenue, region="North"):
    return (2024, (month - 1) // 3 + 1, month, region, potential, "Oncology", "Top",
            1, revenue, 1, 0.0, 10.0, 1)


TABLE_SCHEMA = (
    "year int, quarter int, month int, region string, market_potential string, category string, "
    "performance_tier string, transaction_count bigint, total_revenue double, total_quantity bigint, "
    "avg_discount double, total_marketing double, unique_doctors bigint"
)


def test_region_lags_run_over_segments_of_the_same_month(spark):
    table = spark.createDataFrame(
        [grain_row(1, "High", 10.0), grain_row(1, "Low", 20.0), grain_row(1, "Medium", 30.0),
         grain_row(1, "High", 99.0, region=None)],
        TABLE_SCHEMA,
    )
    rows = fx.lag_features(table).collect()
    medium = [r for r in rows if r.market_potential == "Medium"][0]
    assert (medium.revenue_lag1, medium.revenue_lag2) == (20.0, 10.0)
    assert [r for r in rows if r.region is None][0].revenue_lag1 is None
    kept = fx.drop_incomplete(fx.lag_features(table)).collect()
    assert [r.market_potential for r in kept] == ["Medium"]


def test_segment_lags_use_previous_months_with_sales(spark):
    table = spark.createDataFrame(
        [grain_row(1, "High", 10.0), grain_row(3, "High", 30.0), grain_row(7, "High", 70.0)],
        TABLE_SCHEMA,
    )
    rows = {r.month: r for r in fx.segment_lag_features(table).collect()}
    assert (rows[7].revenue_lag1, rows[7].revenue_lag2) == (30.0, 10.0)
    assert rows[1].revenue_lag1 is None and rows[3].revenue_lag2 is None


def test_unseen_category_encodes_as_zeros(spark):
    table = spark.createDataFrame([grain_row(1, "High", 1.0)], TABLE_SCHEMA)
    vocab = fx.Vocabulary.fit(table)
    other = spark.createDataFrame([grain_row(1, "Unknown", 1.0)], TABLE_SCHEMA)
    row = fx.one_hot(other, vocab).first()
    assert row["market_potential_High"] == 0
    assert vocab.indicator_names() == [
        "region_North", "market_potential_High", "category_Oncology", "performance_tier_Top"
    ]


def test_default_features_exclude_target_and_volume(spark):
    table = spark.createDataFrame([grain_row(1, "High", 1.0)], TABLE_SCHEMA)
    table = table.withColumn("revenue_lag1", F.lit(1.0)).withColumn("revenue_lag2", F.lit(1.0))
    encoded = fx.one_hot(table, fx.Vocabulary.fit(table))
    names = fx.feature_columns(encoded.columns)
    assert names[:8] == ["year", "quarter", "month", "avg_discount", "total_marketing",
                         "unique_doctors", "revenue_lag1", "revenue_lag2"]
    assert not {"total_revenue", "total_quantity", "transaction_count"} & set(names)


def test_nine_rows_split_seven_and_two(spark):
    rows = spark.createDataFrame([grain_row(m, "High", float(m)) for m in range(1, 10)], TABLE_SCHEMA)
    split = {r.month: r.split for r in fx.ordered_split(rows, fx.TIME_ORDER).collect()}
    assert [m for m, s in sorted(split.items()) if s == "train"] == list(range(1, 8))


def test_metrics_are_exact_on_fixed_predictions(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    m = forest.regression_metrics(scored).first()
    assert m.n_rows == 3 and math.isclose(m.mae, 2 / 3)
    assert math.isclose(m.rmse, math.sqrt(4 / 3)) and math.isclose(m.r2, -1.0)
    exact = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "label double, prediction double")
    assert forest.regression_metrics(exact).first().r2 == 1.0
    assert forest.regression_metrics(off).first().r2 == 0.0


def test_step_label_feature_ranks_first_and_beats_mean(spark, tmp_path):
    rows = []
    for i in range(200):
        potential = ["High", "Low", "Medium"][i % 3]
        month = 1 + i % 12
        discount = float(i % 17)
        revenue = 1000.0 if discount > 8 else 10.0
        rows.append((2023 + i % 2, (month - 1) // 3 + 1, month, "North", potential, "Oncology", "Top",
                     1, revenue, 1, discount, float(i % 5), 1, float(i % 7), float(i % 11)))
    schema = TABLE_SCHEMA + ", revenue_lag1 double, revenue_lag2 double"
    table = spark.createDataFrame(rows, schema)
    vocab = fx.Vocabulary.fit(table)
    split = fx.ordered_split(table, fx.TIME_ORDER)
    train = split.filter("split = 'train'").drop("split")
    test = split.filter("split = 'test'").drop("split")
    model = forest.fit(train, vocab, num_trees=20, max_depth=4)
    importance = forest.feature_importance(spark, model).collect()
    assert importance[0].feature == "avg_discount"
    assert math.isclose(sum(r.importance for r in importance), 1.0)
    scored = model.predict(test)
    mae = forest.regression_metrics(scored).first().mae
    baseline = forest.mean_predictor_mae(model.encode(train), model.encode(test)).first()[0]
    assert mae < baseline
    path = str(tmp_path / "model")
    model.save(path)
    reloaded = forest.Forecaster.load(spark, path)
    again = reloaded.predict(test).orderBy(*fx.GRAIN).collect()
    assert [r.prediction for r in again] == [r.prediction for r in scored.orderBy(*fx.GRAIN).collect()]


def test_forest_on_the_star_beats_mean_predictor(spark, sf001):
    run = jobs.Training(spark, sf001)
    assert run.train_rows == math.floor(0.8 * (run.train_rows + run.test_rows))
    mae = forest.regression_metrics(run.scored()).first().mae
    baseline = forest.mean_predictor_mae(
        run.forecaster.encode(run.train), run.forecaster.encode(run.test)
    ).first()[0]
    assert mae < baseline
    summary = forest.forest_summary(run.forecaster, run.train_rows)
    assert summary[0] == 100 and summary[1] <= 10 and summary[2] == len(run.forecaster.features)
