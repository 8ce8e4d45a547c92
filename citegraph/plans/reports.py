"""Reports that set discovered links beside the classifier and the ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.functions.pairs import positive_links
from citegraph.operators import features, models, sampling
from citegraph.operators.evaluation import match_ground_truth
from citegraph.plans.classification import classify_candidate_pairs, train_and_save
from citegraph.plans.discovery import discover_links
from citegraph.session import new_run_dir, write_table
from citegraph.sources import citations, tables


def discover_links_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered same-era links with the link forest's probability, the likeliest ranked first."""
    run = new_run_dir(spark, "discover_links_scored")
    links = positive_links(discover_links(spark, tables_dir)).select("src", "dst", "jaccard_distance")
    _, _, model_path = train_and_save(spark, tables_dir, run)
    described = features.pair_features(links, features.paper_side(tables.papers(spark, tables_dir)))
    scored = models.predict(models.load_forest(model_path), described)
    return sampling.with_rank(scored.select("src", "dst", "jaccard_distance", "probability"), "probability")


def citation_degrees(papers: DataFrame, edges: DataFrame, links: DataFrame, predicted: DataFrame) -> DataFrame:
    """Per paper, how many edges, discovered links, links that are edges, and predicted partners it has.

    All but ``papers`` have ``src`` and ``dst``; ``edges`` and ``links`` hold no row twice.
    """
    def ends(pairs: DataFrame, source: str, target: str) -> DataFrame:
        return pairs.select(F.explode(F.array(
            F.struct(F.col("src").alias("paper_id"), F.lit(source).alias("what")),
            F.struct(F.col("dst").alias("paper_id"), F.lit(target).alias("what")))).alias("end")).select("end.*")

    partners = predicted.select("src", "dst").union(predicted.select("dst", "src")).distinct()
    counted = (
        ends(edges, "cites", "cited_by")
        .union(ends(links, "discovered_cites", "discovered_cited_by"))
        .union(ends(match_ground_truth(links, edges), "found_cites", "found_cited_by"))
        .union(partners.select("src", F.lit("predicted_links")))
    )
    names = ["cites", "cited_by", "discovered_cites", "discovered_cited_by", "found_cites", "found_cited_by", "predicted_links"]
    counts = counted.groupBy("paper_id").agg(*[F.count_if(F.col("what") == name).alias(name) for name in names])
    return papers.select("paper_id").join(counts, "paper_id", "left").fillna(0, names)


def citation_degree_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations of every paper beside its discovered and predicted links, to see what discovery misses."""
    edges = write_table(
        citations.ingest_citations(tables.citation_lines(spark, tables_dir)).select("src", "dst"),
        f"{new_run_dir(spark, 'citation_degree_report')}/edges")
    links = positive_links(discover_links(spark, tables_dir)).select("src", "dst")
    predicted = classify_candidate_pairs(spark, tables_dir).where("prediction = 1")
    return citation_degrees(tables.papers(spark, tables_dir), edges, links, predicted)
