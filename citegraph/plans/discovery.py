"""The discovery job: propose citations from the papers alone.

Papers with similar hashed title bucket sets (Jaccard distance below 0.7,
stop words kept) are linked; the newer paper cites the older one and papers
of the same year link both ways. A link is labelled 1 when both papers fall
in the same publication era. The ground-truth file is never read here; the
evaluation jobs below compare the proposals with it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.functions.pairs import cited_id, citing_id, positive_links, same_cluster
from citegraph.operators import clustering, similarity
from citegraph.operators.clustering import YearEras
from citegraph.operators.evaluation import discovery_metrics, match_ground_truth
from citegraph.session import new_run_dir, replace_output, write_table
from citegraph.sources import citations, tables

LINK_COLUMNS = ["src", "dst", "jaccard_distance", "src_era", "dst_era", "label"]


def orient_links(pairs: DataFrame, eras: YearEras) -> DataFrame:
    """Directed, era-labelled links from unordered similar pairs with years.

    Pairs of different years give one link (newer cites older); same-year
    pairs give one link each way. Both directions come from one projection
    (an exploded array), so the pair plan runs once; pairs are distinct and
    unordered, so the links come out distinct without a de-duplication shuffle.
    """
    ya, yb, a, b = F.col("year_a"), F.col("year_b"), F.col("paper_a"), F.col("paper_b")

    def link(src, dst, src_year, dst_year):
        return F.struct(src.alias("src"), dst.alias("dst"), src_year.alias("src_year"), dst_year.alias("dst_year"))

    forward = link(citing_id(ya, yb, a, b), cited_id(ya, yb, a, b),
                   F.greatest(ya, yb), F.least(ya, yb))
    backward = link(b, a, yb, ya)
    directions = F.when(ya == yb, F.array(forward, backward)).otherwise(F.array(forward))
    links = pairs.select(F.explode(directions).alias("l"), "jaccard_distance").select("l.*", "jaccard_distance")
    src_era = eras.era(F.col("src_year"))
    dst_era = eras.era(F.col("dst_year"))
    return links.select(
        "src", "dst", "jaccard_distance",
        src_era.alias("src_era"), dst_era.alias("dst_era"),
        same_cluster(src_era, dst_era).alias("label"),
    )


def _links(spark: SparkSession, tables_dir: str, method: str, era_method: str = "exact") -> DataFrame:
    papers = tables.papers(spark, tables_dir)
    sets = similarity.title_bucket_sets(papers)
    if method == "exact":
        pairs = similarity.similar_paper_pairs(sets)
    else:
        pairs = similarity.similar_paper_pairs_minhash(sets)
    if era_method == "exact":
        eras = clustering.exact_year_split(clustering.year_histogram(papers))
    else:
        eras = clustering.kmeans_year_split(papers)
    return orient_links(pairs, eras).select(*LINK_COLUMNS)


def discover_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed links between papers with similar titles, labelled by era,
    found by the exact similarity join; written as the links table, in place of that of the last run."""
    run = new_run_dir(spark, "discover_links")
    links = write_table(_links(spark, tables_dir, "exact"), f"{run}/links")
    replace_output(spark, "discover_links", tables_dir, run)
    return links


def discover_links_lsh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same links found through a 45-table min-hash join; written as a table."""
    run = new_run_dir(spark, "discover_links_lsh")
    return write_table(_links(spark, tables_dir, "minhash"), f"{run}/links")


def similar_title_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All unordered paper pairs with title Jaccard distance below 0.7, exact;
    written as the similar pair table."""
    pairs = similarity.similar_title_pairs(tables.papers(spark, tables_dir))
    return write_table(pairs, f"{new_run_dir(spark, 'similar_title_pairs')}/similar_pairs")


def similar_title_pairs_lsh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar title pairs from the 45-table min-hash join (may miss a few)."""
    return similarity.similar_title_pairs_lsh(tables.papers(spark, tables_dir))


def title_minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 45 min-hash values of each paper's title bucket set."""
    return similarity.title_minhash_signatures(tables.papers(spark, tables_dir))


def year_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three publication eras from k-means (k = 3, seed 1) on the year."""
    return clustering.year_clusters(tables.papers(spark, tables_dir))


def year_clusters_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three publication eras from the least-squared-error split of the years."""
    return clustering.year_clusters_exact(tables.papers(spark, tables_dir))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.ingest_citations(tables.citation_lines(spark, tables_dir))


def evaluate_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the label-1 links against distinct edges."""
    links = _links(spark, tables_dir, "exact")
    return discovery_metrics(links, _edges(spark, tables_dir), distinct=True)


def evaluate_discovery_double_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery scores counted link row by link row and edge line by edge
    line: every similar pair in both orders, different-year pairs giving the
    same link twice."""
    papers = tables.papers(spark, tables_dir)
    pairs = similarity.similar_paper_pairs(similarity.title_bucket_sets(papers))
    eras = clustering.exact_year_split(clustering.year_histogram(papers))
    same_era = same_cluster(eras.era(F.col("year_a")), eras.era(F.col("year_b")))
    ya, yb, a, b = F.col("year_a"), F.col("year_b"), F.col("paper_a"), F.col("paper_b")
    # Both orders of each pair from one projection: (a, b) then (b, a), where
    # the first paper cites the second unless it is the older one.
    orders = F.array(
        F.struct(citing_id(ya, yb, a, b).alias("src"), cited_id(ya, yb, a, b).alias("dst")),
        F.struct(citing_id(yb, ya, b, a).alias("src"), cited_id(yb, ya, b, a).alias("dst")),
    )
    link_rows = pairs.select(F.explode(orders).alias("l"), same_era.alias("label")).select(
        "l.src", "l.dst", "label"
    )
    edge_lines = citations.edge_lines(tables.citation_lines(spark, tables_dir))
    return discovery_metrics(link_rows, edge_lines, distinct=False)


def confirmed_discovered_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-1 links that the ground truth has in the same direction."""
    links = positive_links(_links(spark, tables_dir, "exact"))
    return match_ground_truth(links, _edges(spark, tables_dir)).select(
        "src", "dst", "jaccard_distance", "copies"
    )


def missing_citation_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-1 links whose papers the ground truth links in neither direction,
    with both raw titles; written as the candidate table."""
    papers = tables.papers(spark, tables_dir)
    links = positive_links(_links(spark, tables_dir, "exact"))
    keys = citations.undirected_edge_keys(_edges(spark, tables_dir))
    unlinked = links.join(
        keys,
        (F.least(links["src"], links["dst"]) == keys["lo"]) & (F.greatest(links["src"], links["dst"]) == keys["hi"]),
        "left_anti",
    )
    titles = papers.select("paper_id", "title")
    out = unlinked.join(
        titles.select(F.col("paper_id").alias("src"), F.col("title").alias("src_title")), "src", "left"
    ).join(
        titles.select(F.col("paper_id").alias("dst"), F.col("title").alias("dst_title")), "dst", "left"
    ).select("src", "dst", "jaccard_distance", "src_title", "dst_title")
    return write_table(out, f"{new_run_dir(spark, 'missing_citation_candidates')}/candidates")
