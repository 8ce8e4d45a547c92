"""TF-IDF over hashed buckets for paper titles and abstracts.

Text variants used by the jobs:

=================  =========  ==========  =======
variant            field      stop words  buckets
=================  =========  ==========  =======
title              title      removed     1000
abstract           abstract   removed     1000
title_all_words    title      kept        1000
abstract_10        abstract   removed     10
=================  =========  ==========  =======

Term counts come from one projection over the paper table (tokenise, drop
stop words, hash). Document frequencies are a grouped count per bucket,
combined map-side, so at most one row per bucket and task crosses the
shuffle. The IDF table has one row per bucket, a size fixed by the hashing
width whatever the data, which is what lets it travel to every task as a
literal array when the per-paper vectors are weighted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.functions.text import fill_missing_text, hashed_counts, remove_stop_words, tokenize
from citegraph.functions.vectors import weighted_vector


@dataclass(frozen=True)
class TextVariant:
    name: str
    field: str
    remove_stop_words: bool
    num_features: int

    @property
    def terms_col(self) -> str:
        return f"{self.field}_terms" if self.remove_stop_words else f"{self.field}_tokens"


VARIANTS = {
    "title": TextVariant("title", "title", True, 1000),
    "abstract": TextVariant("abstract", "abstract", True, 1000),
    "title_all_words": TextVariant("title_all_words", "title", False, 1000),
    "abstract_10": TextVariant("abstract_10", "abstract", True, 10),
}


def paper_tokens(papers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per paper: title and abstract tokens, with and without stop words.

    Columns ``paper_id, title_tokens, title_terms, abstract_tokens, abstract_terms``
    after the ``keep`` columns of the paper table, which pass through unchanged.
    """
    kept = [c for c in keep if c not in ("paper_id", "title", "abstract")]
    df = fill_missing_text(papers.select("paper_id", "title", "abstract", *kept), ["title", "abstract"])
    df = tokenize(df, "title", "title_tokens")
    df = remove_stop_words(df, "title_tokens", "title_terms")
    df = tokenize(df, "abstract", "abstract_tokens")
    df = remove_stop_words(df, "abstract_tokens", "abstract_terms")
    return df.select("paper_id", *kept, "title_tokens", "title_terms", "abstract_tokens", "abstract_terms")


def term_count_vectors(papers: DataFrame, variants: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Per paper, one ``struct<indices, counts>`` column per requested variant,
    after the ``keep`` columns of the paper table."""
    kept = [c for c in keep if c != "paper_id"]
    df = paper_tokens(papers, tuple(kept))
    for name in variants:
        v = VARIANTS[name]
        df = hashed_counts(df, v.terms_col, name, v.num_features)
    return df.select("paper_id", *kept, *variants)


def explode_counts(vectors: DataFrame, name: str) -> DataFrame:
    """Long form of one variant: ``paper_id, bucket, tf``."""
    entry = F.explode(F.arrays_zip(F.col(f"{name}.indices").alias("bucket"),
                                   F.col(f"{name}.counts").alias("tf")))
    return vectors.select("paper_id", entry.alias("e")).select(
        "paper_id",
        F.col("e.bucket").alias("bucket"),
        F.col("e.tf").cast("bigint").alias("tf"),
    )


def hashed_term_counts(papers: DataFrame) -> DataFrame:
    """``paper_id, field, bucket, tf`` for title and abstract terms (1000 buckets)."""
    vectors = term_count_vectors(papers, ["title", "abstract"])
    parts = [
        explode_counts(vectors, name).select(
            "paper_id", F.lit(name).alias("field"), "bucket", "tf"
        )
        for name in ("title", "abstract")
    ]
    return parts[0].unionByName(parts[1])


def document_frequencies(vectors: DataFrame, variants: list[str]) -> DataFrame:
    """``variant, bucket, doc_freq``: in how many papers each bucket occurs, from one pass over their count vectors.

    The row of the variant ``papers`` counts all papers. At most one row per bucket and task is shuffled.
    """
    def named(variant: str, buckets: Column) -> Column:
        return F.transform(buckets, lambda b: F.struct(F.lit(variant).alias("variant"), b.cast("int").alias("bucket")))

    entries = F.concat(named("papers", F.array(F.lit(-1))), *[named(name, F.col(f"{name}.indices")) for name in variants])
    return vectors.select(F.explode(entries).alias("e")).groupBy("e.variant", "e.bucket").agg(F.count(F.lit(1)).alias("doc_freq"))


def idf_weights(papers: DataFrame, variants: list[str] | None = None) -> DataFrame:
    """``variant, bucket, papers, doc_freq, idf`` with one row for every bucket.

    ``idf = ln((papers + 1) / (doc_freq + 1))`` over all papers, including
    those with null or empty text; a bucket found in every paper gets 0.
    """
    variants = variants or list(VARIANTS)
    # A row per bucket, whatever the number of papers; kept, so that the papers are read once.
    found = document_frequencies(term_count_vectors(papers, variants), variants).checkpoint()
    counted = found.where("variant = 'papers'").first()
    n_papers = counted["doc_freq"] if counted else 0
    widths = F.array(*[F.struct(F.lit(name).alias("variant"), F.lit(VARIANTS[name].num_features).alias("width")) for name in variants])
    grid = papers.sparkSession.range(1, numPartitions=1).select(F.explode(widths).alias("v")).select(
        "v.variant", F.explode(F.sequence(F.lit(0), F.col("v.width") - 1)).alias("bucket"))
    doc = F.coalesce("doc_freq", F.lit(0)).cast("bigint")
    return grid.join(F.broadcast(found), ["variant", "bucket"], "left").select(
        "variant",
        "bucket",
        F.lit(n_papers).cast("bigint").alias("papers"),
        doc.alias("doc_freq"),
        F.log((F.lit(n_papers) + 1.0) / (doc + 1.0)).alias("idf"),
    )


def idf_from_counts(vectors: DataFrame, variants: list[str]) -> dict[str, list[float]]:
    """IDF weights of the given variants from per-paper count vectors; one row per bucket reaches the driver."""
    found = {(r["variant"], r["bucket"]): r["doc_freq"] for r in document_frequencies(vectors, variants).collect()}
    n_papers = found.get(("papers", -1), 0)
    return {name: [math.log((n_papers + 1.0) / (found.get((name, b), 0) + 1.0)) for b in range(VARIANTS[name].num_features)]
            for name in variants}


def weight_counts(vectors: DataFrame, variants: list[str], idf: dict[str, list[float]],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn count vectors into TF-IDF ``map<int,double>`` columns, a projection."""
    kept = [c for c in keep if c != "paper_id"]
    cols = [
        weighted_vector(F.col(f"{name}.indices"), F.col(f"{name}.counts"), idf[name]).alias(name)
        for name in variants
    ]
    return vectors.select("paper_id", *kept, *cols)


def paper_vectors(
    papers: DataFrame, variants: list[str], idf: dict[str, list[float]] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per paper, one TF-IDF ``map<int,double>`` column per variant, after the
    ``keep`` columns of the paper table.

    Without given weights the text is tokenised and hashed once: the count
    vectors are checkpointed, the IDF is fitted from them and the weighting
    is a projection over them. Other paper columns ride along instead of
    being joined back.
    """
    kept = tuple(c for c in keep if c != "paper_id")
    counts = term_count_vectors(papers, variants, kept)
    if idf is None:
        counts = counts.checkpoint()
        idf = idf_from_counts(counts, variants)
    return weight_counts(counts, variants, idf, kept)


def explode_vector(vectors: DataFrame, name: str) -> DataFrame:
    """Long form of one weighted variant: ``paper_id, bucket, weight``."""
    return vectors.select("paper_id", F.explode(F.col(name)).alias("bucket", "weight"))


def tfidf_table(papers: DataFrame, variant: str) -> DataFrame:
    """``paper_id, bucket, weight`` for one variant, non-zero weights only."""
    return explode_vector(paper_vectors(papers, [variant]), variant)
