"""Revenue regression forest: training, scoring, metrics and importances.

MLlib trains the trees across executors on binned features; only the model
and a handful of scalars reach the driver. The train rows are hash
partitioned on their grain and sorted before fitting, so the same data
always gives the same partitions and, with the fixed seed, the same forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.ml import features as fx
from salesmart.session import shared_dir

NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42


@dataclass
class Forecaster:
    """A fitted forest with the vocabulary and feature list it was fitted on."""

    model: RandomForestRegressionModel
    vocabulary: fx.Vocabulary
    features: list[str]

    def encode(self, rows: DataFrame, keep: list[str] = ()) -> DataFrame:
        """Encode model rows with the stored vocabulary and assemble them."""
        encoded = fx.one_hot(rows, self.vocabulary, keep_original=True)
        return fx.assemble(encoded, self.features, list(keep))

    def predict(self, rows: DataFrame, keep: list[str] = fx.GRAIN) -> DataFrame:
        """Score model rows: the kept columns, label and prediction."""
        scored = self.model.transform(self.encode(rows, keep))
        return scored.select(*keep, "label", "prediction")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/forest")
        spark = SparkSession.getActiveSession()
        meta = spark.createDataFrame(
            [(self.vocabulary.to_json(), self.features)],
            "vocabulary string, features array<string>",
        )
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/encoding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        model = RandomForestRegressionModel.load(f"{path}/forest")
        meta = spark.read.json(f"{path}/encoding").first()
        return cls(model, fx.Vocabulary.from_json(meta.vocabulary), list(meta.features))


def fit(
    train_rows: DataFrame,
    vocabulary: fx.Vocabulary,
    excluded=fx.DEFAULT_EXCLUDED,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    partitions: int = 4,
    leaf_rows: int = 1,
) -> Forecaster:
    """Fit the forest on model rows (grain, measures and lags).

    Bagging draws per partition, so ``partitions`` is part of the model: the
    same rows, seed and ``partitions`` give the same forest under any cluster
    setting. Model rows are monthly segment totals, few at any fact count.
    Node ids are cached between levels. A leaf holds ``leaf_rows`` or more.
    """
    encoded_columns = fx.one_hot(train_rows, vocabulary).columns
    features = fx.feature_columns(encoded_columns, excluded, keys=())
    features = [c for c in features if c not in fx.CATEGORICAL and c != "split"]
    shared_dir(train_rows.sparkSession)
    # hash partitioning and a sort fix each partition's rows and their order
    # (range bounds would come from a sample that differs run to run), and
    # bagging draws per partition, so the same rows give the same forest
    fixed = train_rows.repartition(partitions, *fx.GRAIN).sortWithinPartitions(*fx.GRAIN)
    assembled = fx.assemble(fx.one_hot(fixed, vocabulary), features)
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        minInstancesPerNode=leaf_rows,
    )
    return Forecaster(forest.fit(assembled), vocabulary, features)


def regression_metrics(scored: DataFrame) -> DataFrame:
    """n_rows, mae, rmse and r2 over (label, prediction) rows. With constant
    labels r2 is 1 for an exact fit and 0 otherwise."""
    mean_label = scored.agg(F.avg("label").alias("_mean"))
    err = F.col("label") - F.col("prediction")
    sums = scored.crossJoin(F.broadcast(mean_label)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col("label") - F.col("_mean")) ** 2).alias("_sst"),
    )
    r2 = (
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .when(F.col("n_rows") > 0, F.lit(0.0))
    )
    return sums.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
        r2.alias("r2"),
    )


def mean_predictor_mae(train_labels: DataFrame, test_labels: DataFrame) -> DataFrame:
    """One row: the test MAE of always predicting the mean train label."""
    m = train_labels.agg(F.avg("label").alias("_m"))
    return test_labels.crossJoin(F.broadcast(m)).agg(
        F.avg(F.abs(F.col("label") - F.col("_m"))).alias("baseline_mae")
    )


def feature_importance(spark: SparkSession, forecaster: Forecaster) -> DataFrame:
    """(feature, importance), descending, ties by feature. The importances
    are the forest's impurity-based values, normalised to sum to 1."""
    values = forecaster.model.featureImportances.toArray().tolist()
    rows = list(zip(forecaster.features, [float(v) for v in values]))
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema).orderBy(F.desc("importance"), F.asc("feature"))


def forest_summary(forecaster: Forecaster, train_rows: int) -> tuple[int, int, int, int]:
    model = forecaster.model
    depth = max((t.depth for t in model.trees), default=0)
    return (model.getNumTrees, depth, model.numFeatures, train_rows)
