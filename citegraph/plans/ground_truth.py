"""Jobs built on the ground-truth citation file and the pair tables.

The ground truth is for evaluation only: none of these outputs feed the
classifier's training or the discovery of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.operators import sampling
from citegraph.operators.evaluation import label_pairs
from citegraph.operators.skew import hot_keys, join_on_hot_keys
from citegraph.session import new_run_dir, replace_output, write_table
from citegraph.sources import citations, tables


def ingest_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges with line counts, written as the edges table;
    malformed lines are written to a quarantine table with their raw text. Both replace those of the last run."""
    lines = tables.citation_lines(spark, tables_dir)
    run = new_run_dir(spark, "ingest_citations")
    parsed = write_table(citations.parse_citation_lines(lines), f"{run}/parsed_lines")
    write_table(parsed.where(F.col("kind") == "malformed").select("line"), f"{run}/malformed_lines")
    edges = parsed.where(F.col("kind") == "edge").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("copies")
    )
    written = write_table(edges, f"{run}/edges")
    replace_output(spark, "ingest_citations", tables_dir, run)
    return written


def label_test_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct test pairs labelled 1 when the ground truth links them either way."""
    edges = citations.ingest_citations(tables.citation_lines(spark, tables_dir))
    pairs = tables.test_pairs(spark, tables_dir).select("src", "dst").distinct()
    return label_pairs(pairs, edges)


def training_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows whose label disagrees with the ground truth, with row counts."""
    edges = citations.ingest_citations(tables.citation_lines(spark, tables_dir))
    grouped = tables.train_pairs(spark, tables_dir).groupBy("src", "dst", "label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    truth = label_pairs(grouped.select("src", "dst", "label", "rows").withColumnRenamed("label", "given"), edges)
    return truth.where(F.col("given") != F.col("label")).select(
        "src", "dst", F.col("given").alias("label"), F.col("label").alias("truth"), "rows"
    )


def validate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training and test row with a status: unknown_paper, self_pair,
    conflict (training pair seen elsewhere with the other label) or ok.

    Accepted rows (ok) and quarantined rows are written as two tables.
    """
    papers = tables.papers(spark, tables_dir).select("paper_id")
    train = tables.train_pairs(spark, tables_dir)
    test = tables.test_pairs(spark, tables_dir)
    # Labels seen per unordered training pair; a pair with both labels conflicts.
    labels_per_pair = train.groupBy(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).agg(F.countDistinct("label").alias("__labels"))
    rows = train.select(F.lit("train").alias("pair_set"), "src", "dst", "label").unionByName(
        test.select(F.lit("test").alias("pair_set"), "src", "dst", F.lit(None).cast("int").alias("label"))
    )
    known_src = papers.select(F.col("paper_id").alias("src"), F.lit(True).alias("__src_ok"))
    known_dst = papers.select(F.col("paper_id").alias("dst"), F.lit(True).alias("__dst_ok"))
    # A landmark paper can be an endpoint of many rows: split hot ids off.
    hot_src, hot_dst = hot_keys(rows, "src", "dst")
    flagged = join_on_hot_keys(join_on_hot_keys(rows, known_src, "src", how="left", hot=hot_src),
                               known_dst, "dst", how="left", hot=hot_dst)
    checked = (
        flagged
        .join(labels_per_pair,
              (F.least(F.col("src"), F.col("dst")) == F.col("lo"))
              & (F.greatest(F.col("src"), F.col("dst")) == F.col("hi"))
              & (F.col("pair_set") == "train"),
              "left")
    )
    status = (
        F.when(F.col("__src_ok").isNull() | F.col("__dst_ok").isNull(), "unknown_paper")
        .when(F.col("src") == F.col("dst"), "self_pair")
        .when((F.col("pair_set") == "train") & (F.col("__labels") > 1), "conflict")
        .otherwise("ok")
    )
    result = checked.select("pair_set", "src", "dst", "label", status.alias("status"))
    run = new_run_dir(spark, "validate_pairs")
    written = write_table(result, f"{run}/checked_pairs")
    write_table(written.where(F.col("status") == "ok"), f"{run}/accepted_pairs")
    write_table(written.where(F.col("status") != "ok"), f"{run}/quarantined_pairs")
    return written


def holdout_test_pairs(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """A balanced test set drawn from the ground truth: withheld citations and
    as many random non-citations. Writes the test pairs and the citation
    edges without the withheld pairs."""
    papers = tables.papers(spark, tables_dir)
    edges = citations.ingest_citations(tables.citation_lines(spark, tables_dir))
    run = new_run_dir(spark, "holdout_test_pairs")
    edges = write_table(edges, f"{run}/all_edges")
    test, remaining = sampling.holdout_pairs(papers, edges, fraction, seed)
    written = write_table(test, f"{run}/test_pairs")
    write_table(remaining, f"{run}/training_edges")
    return written


def holdout_by_year(spark: SparkSession, tables_dir: str, years: int = 2, seed: int = 7) -> DataFrame:
    """A balanced test set about the papers of the latest ``years``: their citations and as many random non-citations.
    Also writes the training pairs that name no such paper, so that a classifier can be measured on papers it cannot know."""
    edges = citations.ingest_citations(tables.citation_lines(spark, tables_dir))
    run = new_run_dir(spark, "holdout_by_year")
    edges = write_table(edges, f"{run}/all_edges")
    test, training = sampling.holdout_by_year(tables.papers(spark, tables_dir), edges, tables.train_pairs(spark, tables_dir), years, seed)
    written = write_table(test, f"{run}/test_pairs")
    write_table(training, f"{run}/training_pairs")
    replace_output(spark, "holdout_by_year", tables_dir, run)
    return written
