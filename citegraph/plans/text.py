"""Jobs over the paper table alone: normalisation, tokens and TF-IDF tables.

Every job takes the Spark session and the folder holding the tables, and
returns a DataFrame. Jobs that publish a table write it below the shared
work folder (see :mod:`citegraph.session`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.operators import features, tfidf
from citegraph.session import new_run_dir, write_table
from citegraph.sources import tables


def normalize_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers with lower-cased title, authors and journal."""
    return features.normalize_papers(tables.papers(spark, tables_dir))


def paper_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and abstract tokens per paper, with and without stop words."""
    return tfidf.paper_tokens(tables.papers(spark, tables_dir))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequencies per (paper, field, bucket) of 1000."""
    return tfidf.hashed_term_counts(tables.papers(spark, tables_dir))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF of every bucket of the four text variants, fitted on all papers."""
    return tfidf.idf_weights(tables.papers(spark, tables_dir))


def paper_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and abstract TF-IDF weights (stop words removed, 1000 buckets),
    written as the paper vector table."""
    papers = features.normalize_papers(tables.papers(spark, tables_dir))
    vectors = tfidf.paper_vectors(papers, ["title", "abstract"])
    long = tfidf.explode_vector(vectors, "title").select(
        "paper_id", F.lit("title").alias("field"), "bucket", "weight"
    ).unionByName(
        tfidf.explode_vector(vectors, "abstract").select(
            "paper_id", F.lit("abstract").alias("field"), "bucket", "weight"
        )
    )
    return write_table(long, f"{new_run_dir(spark, 'paper_vectors')}/paper_vectors")


def title_vectors_all_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title TF-IDF weights with stop words kept: the vectors discovery compares."""
    return tfidf.tfidf_table(tables.papers(spark, tables_dir), "title_all_words")


def abstract_vectors_10_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstract TF-IDF weights over 10 buckets, stop words removed."""
    return tfidf.tfidf_table(tables.papers(spark, tables_dir), "abstract_10")
