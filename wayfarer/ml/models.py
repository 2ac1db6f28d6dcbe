"""Journey-time and crowd forests on MLlib: training, saving, loading and scoring.

Training data is a DataFrame of ``features`` arrays; MLlib trains the forest
distributed over the cluster, and only the fitted model and a few metrics
reach the driver. Each row's node in every tree is kept from level to level,
so that rows don't go down the trees again from the root.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.text import CROWD_LABELS
from wayfarer.ml.features import DURATION_FEATURES

DURATION_MODEL = "duration_rf"
CROWD_MODEL = "crowd_rf"
MODEL_VERSION = "rf_v1"

#: Rows that one task can take at every level of a forest before others should share them.
ROWS_PER_TASK = 20_000


def vectors(df: DataFrame) -> DataFrame:
    """Rows with their ``features`` as the vector that the models read."""
    return df.withColumn("fv", array_to_vector(F.col("features")))


def shared_out(rows: DataFrame) -> DataFrame:
    """Training rows dealt evenly over the cores, since a forest reads them once per level of its trees.

    Stored rows come in as few tasks as they fill files, however many cores there are. More
    tasks than cores would only add statistics to merge. Rows with like features lie together,
    so that one after another meets the same nodes. Forests draw their samples by partition
    and row order, which this fixes. A few rows stay as they are.
    """
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, *rows.columns).sortWithinPartitions("features", *rows.columns) if tasks > 1 else rows


def fit_duration_model(rows: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42) -> PipelineModel:
    rf = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
                               featureSubsetStrategy="all", cacheNodeIds=True)
    return Pipeline(stages=[rf]).fit(vectors(shared_out(rows)))


def fit_crowd_model(rows: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42) -> PipelineModel:
    rf = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
                                featureSubsetStrategy="sqrt", cacheNodeIds=True)
    return Pipeline(stages=[rf]).fit(vectors(shared_out(rows)))


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(name, float(v / total)) for name, v in zip(DURATION_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def crowd_training_report(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per class: training rows and the share the model assigns back to the class, null without rows."""
    pred = model.transform(vectors(rows))
    names = F.element_at(F.array(*[F.lit(c) for c in CROWD_LABELS]), F.col("label").cast("int") + 1)
    g = pred.groupBy(names.alias("crowd")).agg(
        F.count("*").alias("train_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_recall"))
    classes = rows.sparkSession.createDataFrame([(c,) for c in CROWD_LABELS], "crowd string")
    return classes.join(g, "crowd", "left").fillna(0, ["train_rows"])


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_minutes(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(vectors(features))
    return out.select("option_id", F.greatest(F.lit(0), F.bround(F.col("prediction"))).cast("int").alias("predicted_min"))


def predict_crowd(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(vectors(features))
    code = F.element_at(F.array(*[F.lit(c) for c in CROWD_LABELS]), F.col("prediction").cast("int") + 1)
    return out.select("option_id", code.alias("predicted_crowd"))


__all__ = ["fit_duration_model", "fit_crowd_model", "feature_importances", "crowd_training_report", "save", "load",
           "predict_minutes", "predict_crowd", "vector_to_array"]
