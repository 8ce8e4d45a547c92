"""The operators over the tables of a folder, each with its usual settings.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.llm import (
    edit_fingerprints, jaccard_join, mixing, packing, personal_data, ranked_search, repeated_lines, repeated_passages,
    text_likelihood, token_counts, toxicity, vector_search,
)
from citegraph.session import checkpoint_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, counted and located."""
    return personal_data.span_report(read(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.nearest(vectors.where("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch of every document by its tokens, with one more for the end."""
    counted = with_token_counts(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return packing.pack(counted.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 90 per cent equal three-word shingles."""
    return jaccard_join.similar_texts(read(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def in_fold(fold: int) -> Column:
    """Whether a document belongs to one of five folds that its id decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``documents`` with the columns of ``labels``, for about ``rows`` labels that a hash of the id chooses (all, if there are fewer).

    The chosen labels go to the documents, so no text is shuffled for those that are not chosen.
    """
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    return documents.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt from at most about TOXICITY_LABELS labels."""
    return toxicity.train(labelled_sample(documents.select("doc_id", "text"), labels.select("doc_id", "toxic"), TOXICITY_LABELS))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity_model(documents, labels.where(~in_fold(0)))
    scored = toxicity.score(documents.select("doc_id", in_fold(0).alias("held_out"), "text"), model, into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def with_token_counts(documents: DataFrame) -> DataFrame:
    """Documents with ``n_tokens``, the length of their text for the usual tokenizer."""
    spark = documents.sparkSession
    tokenizer = token_counts.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return token_counts.count_tokens(documents, tokenizer, f"{checkpoint_root(spark)}/citegraph/token_counts")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return with_token_counts(documents).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without runs of 13 words that an earlier one has."""
    left = repeated_passages.remove_repeats(read(spark, tables_dir, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the lines that an earlier one has."""
    left = repeated_lines.remove_repeated_lines(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from four fifths of them."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", (~in_fold(1)).alias("learn"))
    return text_likelihood.score_texts(documents).withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    found = edit_fingerprints.fingerprint_with_edits(read(spark, tables_dir, "documents"))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


# Labels that the classifiers learn from, at most; many texts can be copies, of which only one counts.
TOXICITY_LABELS = 50_000
MIXING_LABELS = 4 * mixing.TRAINING_ROWS

# Shares of all tokens: good texts by language, and texts labelled as poor.
MIXTURE = {"en": 0.55, "de": 0.13, "fr": 0.13, "es": 0.13, "poor": 0.06}


def with_mixing_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with the rates that bring them to the usual mixture of languages and quality."""
    labelled = labelled_sample(documents.select("doc_id", "text", "lang"), labels.select("doc_id", "quality"), MIXING_LABELS)
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, F.col("lang"))
    return mixing.mixing_rates(documents, labelled.select("text", domain.alias("domain")), MIXTURE)


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should occur in the training mixture."""
    return with_mixing_rates(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select("doc_id", "rate")
