"""The link classifier: an MLlib random forest over the four pair features."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.operators.features import FEATURE_COLUMNS

# Forest settings of the classification job: 30 trees of depth at most 5,
# Gini impurity and bootstrap sampling, 32 bins per feature.
NUM_TREES = 30
MAX_DEPTH = 5
DEFAULT_SEED = 207336481


def assemble(features: DataFrame, output_col: str = "features") -> DataFrame:
    """Pack the four feature columns, in order, into one vector column."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=output_col).transform(features)


def train_forest(labelled: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 seed: int = DEFAULT_SEED) -> RandomForestClassificationModel:
    """Fit the forest on rows with a non-null ``label`` and the four features.

    Callers should hand in a materialised table (a written table or a
    checkpoint): the forest scans its input once per tree level.
    """
    rows = assemble(labelled.where(F.col("label").isNotNull()))
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", bootstrap=True, seed=seed,
    )
    return forest.fit(rows.select(F.col("label").cast("double").alias("label"), "features"))


def predict(model: RandomForestClassificationModel, features: DataFrame) -> DataFrame:
    """Add ``probability`` (chance of a citation) and ``prediction`` (probability > 0.5)."""
    scored = model.transform(assemble(features, "__features").withColumnRenamed("__features", "features"))
    probability = F.element_at(vector_to_array(F.col("probability")), 2)
    out = scored.drop("features", "rawPrediction", "prediction").withColumn("__p", probability)
    return out.drop("probability").select(
        *[c for c in features.columns],
        (F.col("__p") > 0.5).cast("int").alias("prediction"),
        F.col("__p").alias("probability"),
    )


def save_forest(model: RandomForestClassificationModel, path: str) -> str:
    model.write().save(path)
    return path


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def feature_importances(model: RandomForestClassificationModel) -> list[tuple[str, float]]:
    return list(zip(FEATURE_COLUMNS, [float(x) for x in model.featureImportances.toArray()]))
