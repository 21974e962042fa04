"""Revenue model jobs over a folder of star tables.

The end-to-end job (``demand_forecast_training``) builds the monthly segment
table, adds lags, drops incomplete rows, encodes the segments with a saved
value list, splits 80/20 in order, fits the forest, scores the holdout and
reports metrics and the top features. The other functions expose each step.

Same-period doctor counts and marketing spend are features, so the holdout
metrics overstate forecasting skill, and the scores are of existing rows.
``next_quarter_forecast`` looks ahead instead, from features known when the
last quarter ends, and ``forecast_backtest`` measures how well that works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.ordering import materialize
from salesmart.ml import features as fx
from salesmart.ml import forecast, forest
from salesmart.session import run_folder
from salesmart.star import Star


def _table(star: Star) -> DataFrame:
    return fx.modeling_table(
        star.fact_sales, star.dim_date, star.dim_territory, star.dim_product, star.dim_sales_rep
    )


def _rows(star: Star) -> DataFrame:
    """Model rows: the modeling table with region lags, complete rows only."""
    return fx.drop_incomplete(fx.lag_features(_table(star)))


def modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    return _table(Star.read(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return fx.lag_features(_table(Star.read(spark, folder)))


def segment_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return fx.segment_lag_features(_table(Star.read(spark, folder)))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(Star.read(spark, folder))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The complete model rows with a 0/1 column per region, market potential,
    category and tier in place of the four texts."""
    rows = materialize(_rows(Star.read(spark, folder)))
    return fx.one_hot(rows, fx.Vocabulary.fit(rows))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(Star.read(spark, folder))
    vocabulary = fx.Vocabulary.fit(rows)
    encoded = fx.one_hot(rows, vocabulary)
    return fx.assemble(encoded, fx.feature_columns(encoded.columns))


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(Star.read(spark, folder))
    return fx.ordered_split(rows, fx.REGION_ORDER).select(*fx.GRAIN, "split")


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(Star.read(spark, folder))
    return fx.ordered_split(rows, fx.TIME_ORDER).select(*fx.GRAIN, "split")


class Training:
    """One training run: split rows, the fitted forecaster and its counts."""

    def __init__(self, spark: SparkSession, folder: str, order=fx.REGION_ORDER):
        # model rows feed the vocabulary, the split and the counts
        rows = materialize(_rows(Star.read(spark, folder)))
        # the vocabulary is fitted on all complete rows, before the split
        self.vocabulary = fx.Vocabulary.fit(rows)
        self.split = materialize(fx.ordered_split(rows, order))
        self.train = self.split.filter(F.col("split") == "train").drop("split")
        self.test = self.split.filter(F.col("split") == "test").drop("split")
        self.train_rows = self.train.count()
        self.test_rows = self.test.count()
        self.forecaster = forest.fit(self.train, self.vocabulary)

    def scored(self) -> DataFrame:
        return self.forecaster.predict(self.test)


def fit_forest(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the forest; one row describing it."""
    run = Training(spark, folder)
    run.forecaster.save(model_path or run_folder(spark, "forest"))
    schema = "num_trees int, max_depth_reached int, num_features int, train_rows bigint"
    return spark.createDataFrame([forest.forest_summary(run.forecaster, run.train_rows)], schema)


def predict_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return Training(spark, folder).scored()


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return forest.regression_metrics(Training(spark, folder).scored())


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return forest.feature_importance(spark, Training(spark, folder).forecaster)


TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("num_features", T.IntegerType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def demand_forecast_training(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The end-to-end job: fit, save the model with its value list, score
    the holdout, write the metrics and the top 10 features under ``out``."""
    out = out or run_folder(spark, "forecast")
    run = Training(spark, folder)
    run.forecaster.save(f"{out}/model")
    metrics = materialize(forest.regression_metrics(run.scored()))
    forest.feature_importance(spark, run.forecaster).limit(10).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out}/top_features")
    m = metrics.first()
    row = (run.train_rows, run.test_rows, len(run.forecaster.features), m.mae, m.rmse, m.r2)
    result = spark.createDataFrame([row], TRAINING_SCHEMA)
    result.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    return result


def next_quarter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of every segment in the quarter after the latest one."""
    return forecast.next_quarter_forecast(_table(Star.read(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str, least_quarters: int = 4) -> DataFrame:
    """Forecasts of past quarters, each from earlier ones only, against their sales."""
    return forecast.backtest(_table(Star.read(spark, folder)), least_quarters)
