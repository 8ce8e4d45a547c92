"""Documents to training batches: each stage takes the documents its predecessor kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.llm import jaccard_join, jobs, mixing, packing, personal_data, toxicity
from citegraph.llm.columns import unused
from citegraph.session import new_run_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic by the models learnt from the labels."""
    model, score = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels")), unused(docs, "toxicity")
    return toxicity.score(docs, model, into=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts, that with the smallest id.

    Rows without an id give way to similar texts that have one. Rows with one id but different texts are texts of their own. Texts
    without words are similar to no other; of rows with equal ids and such texts one stays.
    """
    row = unused(docs, "row")
    text = F.coalesce("text", F.lit(""))
    named = docs.withColumn(row, F.xxhash64("doc_id", text))
    groups = jaccard_join.similar_texts(named.select(F.col(row).alias("doc_id"), "text"), shingle_words=5, percent=80)
    ids = named.select(F.col(row).alias("row"), "doc_id").distinct()
    members = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias(row))
    # Equal rows meet in this join, so that dropping their repeats moves no text again.
    return named.join(first.select(row), row, "left_semi").dropDuplicates([row]).drop(row)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; the length follows the new text."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents to reach the usual mixture of languages and quality."""
    return mixing.draw(jobs.with_mixing_rates(docs, jobs.read(spark, sf_dir, "labels"))).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document into a batch of texts with about as many tokens; each has one more for the end."""
    return packing.pack(jobs.with_token_counts(docs).withColumn("n_tokens", F.col("n_tokens") + 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
