"""Pair features for link classification.

Per pair of papers (src, dst):

* ``abstract_dot``, ``title_dot``: inner products of the two papers' TF-IDF
  vectors (stop words removed, 1000 buckets), not normalised;
* ``shares_author``: 1 when the lower-cased author lists share an entry;
* ``same_journal``: 1 when both lower-cased journals are present and equal.

Each paper's vectors, author entries and journal are computed once in a
paper-side table; pairs then pick up both endpoints with two joins on the
paper id. A landmark paper can be an endpoint of a large share of all
pairs, so both joins split frequent ids off into a bounded broadcast join.
What the first join adds travels once per pair, so it holds term counts in short
arrays; all weights come with the second paper, which meets its pairs where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.functions.authors import author_entries, shared_author_count, shares_author
from citegraph.functions.pairs import pair_key, same_journal, year_gap
from citegraph.functions.vectors import count_dot, literal_array
from citegraph.operators.skew import hot_keys, join_on_hot_keys
from citegraph.operators.tfidf import idf_from_counts, term_count_vectors

FEATURE_COLUMNS = ["abstract_dot", "title_dot", "shares_author", "same_journal"]
TEXT_VARIANTS = ["abstract", "title"]


def normalize_papers(papers: DataFrame) -> DataFrame:
    """Lower-case title, authors and journal; nothing is trimmed; nulls stay null."""
    return papers.withColumns(
        {c: F.lower(F.col(c)) for c in ("title", "authors", "journal")}
    )


def paper_side(papers: DataFrame, idf: dict[str, list[float]] | None = None,
               materialize: bool = True) -> DataFrame:
    """``paper_id, authors_list, journal`` and per text its ``_counts`` and ``_weights``, for each paper.

    A weight is the count times the squared IDF weight, so that the inner product of one paper's counts and another's
    weights is that of their TF-IDF vectors. IDF weights are fitted on all papers unless given.
    """
    normalized = normalize_papers(papers)
    counts = term_count_vectors(normalized, TEXT_VARIANTS, ("authors", "journal"))
    if materialize:
        # Tokenise once: the IDF fit and both endpoint joins read these counts.
        counts = counts.checkpoint()
    idf = idf or idf_from_counts(counts, TEXT_VARIANTS)
    vectors = []
    for name in TEXT_VARIANTS:
        squares = literal_array([w * w for w in idf[name]])
        indices, n = F.col(f"{name}.indices"), F.col(f"{name}.counts")
        short = indices.cast("array<smallint>").alias("indices")
        weights = F.zip_with(indices, n, lambda i, c: c * F.element_at(squares, i + 1))
        vectors += [F.struct(short, n.cast("array<int>").alias("counts")).alias(f"{name}_counts"),
                    F.struct(short, weights.alias("weights")).alias(f"{name}_weights")]
    return counts.select("paper_id", author_entries(F.col("authors")).alias("authors_list"), "journal", *vectors)


def _endpoint(side: DataFrame, prefix: str, key: str, without: str) -> DataFrame:
    return side.select(
        F.col("paper_id").alias(key),
        *[F.col(c).alias(f"{prefix}_{c}") for c in side.columns if c != "paper_id" and not c.endswith(without)],
    )


def attach_endpoints(pairs: DataFrame, side: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Inner-join both endpoints' paper-side columns (``s_*`` without weights and ``d_*`` without counts).

    Pairs naming an unknown paper drop out; repeated pairs stay.
    """
    # Both lists come from the narrow pairs, before either join.
    hot_src, hot_dst = hot_keys(pairs, "src", "dst", share=hot_share)
    with_src = join_on_hot_keys(pairs, _endpoint(side, "s", "src", "_weights"), "src", hot=hot_src)
    return join_on_hot_keys(with_src, _endpoint(side, "d", "dst", "_counts"), "dst", hot=hot_dst)


def pair_features(pairs: DataFrame, side: DataFrame, hot_share: float | None = None) -> DataFrame:
    """The pairs' own columns plus ``pair_id`` and the four features."""
    keep = [c for c in pairs.columns]
    joined = attach_endpoints(pairs, side, hot_share)
    return joined.select(
        *keep,
        pair_key(F.col("src"), F.col("dst")).alias("pair_id"),
        count_dot(F.col("s_abstract_counts"), F.col("d_abstract_weights")).alias("abstract_dot"),
        count_dot(F.col("s_title_counts"), F.col("d_title_weights")).alias("title_dot"),
        shares_author(F.col("s_authors_list"), F.col("d_authors_list")).alias("shares_author"),
        same_journal(F.col("s_journal"), F.col("d_journal")).alias("same_journal"),
    )


def labelled_and_candidate_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """``pair_set, src, dst, label`` over both pair tables (test labels null)."""
    return train.select(F.lit("train").alias("pair_set"), "src", "dst", F.col("label").cast("int")).unionByName(
        test.select(F.lit("test").alias("pair_set"), "src", "dst", F.lit(None).cast("int").alias("label"))
    )


def build_pair_features(papers: DataFrame, train: DataFrame, test: DataFrame, side: DataFrame | None = None, **kw) -> DataFrame:
    """Features of every usable training and test pair; ``side`` is the paper side of ``papers`` where the caller has it.

    ``pair_set, pair_id, src, dst, label, abstract_dot, title_dot, shares_author, same_journal``.
    """
    pairs = labelled_and_candidate_pairs(train, test)
    feats = pair_features(pairs, paper_side(papers) if side is None else side, **kw)
    return feats.select("pair_set", "pair_id", "src", "dst", "label", *FEATURE_COLUMNS)


def pair_extra_features(papers: DataFrame, train: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Shared author entry count (raw case) and year gap for every usable training pair."""
    side = papers.select("paper_id", "year", author_entries(F.col("authors")).alias("authors_list"))
    joined = attach_endpoints(train.select("src", "dst", "label"), side, hot_share)
    return joined.select(
        "src",
        "dst",
        "label",
        shared_author_count(F.col("s_authors_list"), F.col("d_authors_list")).alias("shared_author_count"),
        year_gap(F.col("s_year"), F.col("d_year")).alias("year_gap"),
    )
