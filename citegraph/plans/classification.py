"""The classification job: featurise pairs, train the link forest, predict.

Text weights are fitted on all papers; pairs naming an unknown paper drop
out at the endpoint joins; the forest trains on every usable training row
(repeats and self pairs kept). Feature tables are written before training,
which cuts the lineage the forest would otherwise recompute on every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.operators import features, models, sampling
from citegraph.operators.evaluation import binary_metrics, label_pairs
from citegraph.session import new_run_dir, replace_output, write_table
from citegraph.sources import citations, tables


def _feature_table(spark: SparkSession, tables_dir: str, run: str, with_candidates: bool = True,
                   side: DataFrame | None = None) -> DataFrame:
    papers = tables.papers(spark, tables_dir)
    candidates = (
        tables.test_pairs(spark, tables_dir) if with_candidates else spark.createDataFrame([], tables.TEST_PAIRS_SCHEMA)
    )
    feats = features.build_pair_features(papers, tables.train_pairs(spark, tables_dir), candidates, side)
    return write_table(feats, f"{run}/pair_features", partition_by=["pair_set"])


def build_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four features of every usable training and test pair, written as a table."""
    run = new_run_dir(spark, "build_pair_features")
    table = _feature_table(spark, tables_dir, run)
    return table.select("pair_set", "pair_id", "src", "dst", "label", *features.FEATURE_COLUMNS)


def pair_extra_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared author entries and year gap of every usable training pair."""
    return features.pair_extra_features(tables.papers(spark, tables_dir), tables.train_pairs(spark, tables_dir))


def train_and_save(spark: SparkSession, tables_dir: str, run: str, seed: int = models.DEFAULT_SEED,
                   with_candidates: bool = False, side: DataFrame | None = None):
    """Fit the forest on all usable training rows and save it below ``run``; ``side`` is the paper side where it exists already."""
    table = _feature_table(spark, tables_dir, run, with_candidates, side)
    model = models.train_forest(table.where(F.col("pair_set") == "train"), seed=seed)
    path = models.save_forest(model, f"{run}/link_forest")
    return table, model, path


def train_link_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the link forest; one row per feature with its importance,
    the saved model's path and the number of training rows."""
    run = new_run_dir(spark, "train_link_classifier")
    table, model, path = train_and_save(spark, tables_dir, run)
    n_train = table.where(F.col("pair_set") == "train").count()
    rows = [(name, imp, path, n_train, model.getNumTrees) for name, imp in models.feature_importances(model)]
    return spark.createDataFrame(
        rows, "feature string, importance double, model_path string, training_rows bigint, num_trees int"
    )


def classify_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict for each usable test pair whether a citation links it.
    ``src, dst, prediction, probability``, written as the predictions table, in place of that of the last run."""
    run = new_run_dir(spark, "classify_candidate_pairs")
    table, model, _ = train_and_save(spark, tables_dir, run, with_candidates=True)
    test = table.where(F.col("pair_set") == "test")
    scored = models.predict(model, test).select("src", "dst", "prediction", "probability")
    predictions = write_table(scored, f"{run}/predictions")
    replace_output(spark, "classify_candidate_pairs", tables_dir, run)
    return predictions


def evaluate_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, positive-class precision/recall/F1 and class-weighted
    F1 of the test predictions against the ground truth."""
    predictions = classify_candidate_pairs(spark, tables_dir)
    edges = citations.ingest_citations(tables.citation_lines(spark, tables_dir))
    truth = label_pairs(predictions, edges)
    return binary_metrics(truth)


def split_training_pairs(spark: SparkSession, tables_dir: str, seed: int = 18) -> DataFrame:
    """Seeded 70/30 split of every training row into 'train' and 'validation'."""
    split = sampling.random_split(tables.train_pairs(spark, tables_dir), (0.7, 0.3), seed)
    return write_table(split, f"{new_run_dir(spark, 'split_training_pairs')}/split_pairs")


def validate_classifier_holdout(spark: SparkSession, tables_dir: str, seed: int = 18) -> DataFrame:
    """Train on the 70% side of the split and score the 30% side with its labels."""
    run = new_run_dir(spark, "validate_classifier_holdout")
    split = write_table(
        sampling.random_split(tables.train_pairs(spark, tables_dir), (0.7, 0.3), seed), f"{run}/split_pairs"
    )
    papers = tables.papers(spark, tables_dir)
    feats = write_table(
        features.pair_features(split.select("src", "dst", "label", "split"), features.paper_side(papers)),
        f"{run}/split_features",
    )
    model = models.train_forest(feats.where(F.col("split") == "train"))
    scored = models.predict(model, feats)
    split = F.col("split")
    return binary_metrics(
        scored,
        mask=split == "validation",
        extra=(
            F.count_if(split == "train").alias("train_rows"),
            F.count_if(split == "validation").alias("validation_rows"),
        ),
    )
