"""Jaccard similarity joins over hashed title bucket sets.

The bucket set of a paper is the set of buckets with a non-zero weight in
its title TF-IDF vector (stop words kept, 1000 buckets). Two papers are
similar when both sets are non-empty and their Jaccard distance
``1 - |A & B| / |A | B|`` is strictly below a cut (0.7 by default).

The exact join never compares all pairs:

1. papers with identical sets are collapsed to one row per distinct set
   (equal titles, stock titles such as "Erratum"); pairs inside such a group
   all have distance 0 and are produced by a blocked self-join;
2. distinct sets are compared by prefix filtering (Bayardo, Ma and Srikant,
   *Scaling Up All Pairs Similarity Search*, WWW 2007): with buckets ordered rarest first, two sets above the
   similarity threshold have their first common bucket among the first few of each, so a set is sent to the
   groups of these buckets only. Each group looks for two more common buckets before it counts all;
   a pair is kept only at its first common ones, so no de-duplication shuffle is needed;
3. similar set pairs are expanded back to their member papers.

The min-hash variant groups the sets by the buckets that give their 45 min-hash
values instead of by prefixes (a pair is a candidate when any table collides), then verifies them
the same way, so it can miss pairs but never returns a wrong one.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.functions.vectors import literal_array
from citegraph.operators.set_join import LARGE_SET, PAIR_SCHEMA, match_sets
from citegraph.operators.skew import pairs_within_groups
from citegraph.operators.tfidf import VARIANTS, idf_from_counts, term_count_vectors

TITLE_SET_VARIANT = "title_all_words"
TITLE_BUCKETS = VARIANTS[TITLE_SET_VARIANT].num_features
DEFAULT_MAX_DISTANCE = 0.7
DEFAULT_HASH_TABLES = 45
DEFAULT_HASH_SEED = 328749633
# Min-hash functions are h(x) = ((1 + x) * a + b) mod p over bucket x, with
# p the prime below used by MLlib's MinHashLSH, a in [1, p) and b in [0, p).
HASH_PRIME = 2038074743
# A bucket's group is dealt into one more share for each so many sets.
SHARE_SETS = 2_000_000


def similarity_threshold(max_distance: float) -> Fraction:
    """The similarity ``1 - max_distance`` as an exact fraction."""
    return 1 - Fraction(str(max_distance)).limit_denominator(10**6)


def title_bucket_sets(papers: DataFrame) -> DataFrame:
    """``paper_id, year, buckets`` (sorted, non-empty) per paper."""
    found = F.struct(F.col(f"{TITLE_SET_VARIANT}.indices")).alias(TITLE_SET_VARIANT)
    sets = term_count_vectors(papers, [TITLE_SET_VARIANT], ("year",)).select("paper_id", "year", found).checkpoint()
    # Only buckets that every title has weigh nothing; so no vector is needed to leave them out.
    idf = idf_from_counts(sets, [TITLE_SET_VARIANT])[TITLE_SET_VARIANT]
    everywhere = [bucket for bucket, weight in enumerate(idf) if weight == 0.0]
    buckets = F.array_except(f"{TITLE_SET_VARIANT}.indices", literal_array(everywhere, "int"))
    return sets.select("paper_id", "year", buckets.alias("buckets")).where(F.size("buckets") > 0)


def _bucket_ranks(sets: DataFrame, num_buckets: int) -> list[int]:
    """Rank of every bucket, rarest first over the distinct sets.

    One row per bucket comes back to the driver: bounded by the hash width.
    """
    freq = (
        sets.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    counts = {r["bucket"]: r["n"] for r in freq}
    order = sorted(range(num_buckets), key=lambda b: (counts.get(b, 0), b))
    ranks = [0] * num_buckets
    for rank, bucket in enumerate(order):
        ranks[bucket] = rank
    return ranks


def _ranked(distinct_sets: DataFrame, num_buckets: int) -> tuple[DataFrame, list[int]]:
    """The sets with ``ranks``, their buckets as sorted ranks (rarest first), and the bucket of every rank."""
    ranks = _bucket_ranks(distinct_sets, num_buckets)
    rank_of = literal_array(ranks, "int")
    ranked = F.array_sort(F.transform("buckets", lambda b: F.element_at(rank_of, b + 1).cast("smallint")))
    bucket_of = sorted(range(num_buckets), key=ranks.__getitem__)
    return distinct_sets.select("paper_id", "year", "several", ranked.alias("ranks")), bucket_of


def _compare_groups(ranked: DataFrame, common: Column, t: Fraction, bucket_of: list[int], hashes: np.ndarray | None = None) -> DataFrame:
    """Similar pairs of sets that have one of their buckets ``common`` in common.

    The group of a bucket is dealt into shares where there are very many sets, by the next bucket that two sets have in common.
    """
    shares = ranked.count() // SHARE_SETS + 1
    next_ones = F.filter("ranks", lambda r: r > F.col("common")) if hashes is None else F.col("ranks")
    share = F.array_distinct(F.concat(F.transform(next_ones, lambda r: (r % shares).cast("int")), F.when(
        (F.size("ranks") * t.numerator < t.denominator) | (F.size("ranks") * t.denominator > LARGE_SET * t.numerator), F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))))
    sent = ranked.withColumn("common", F.explode(common)).withColumn("share", F.explode(share) if shares > 1 else F.lit(0))
    # The work grows with the square of a group while its rows are small: a fixed number of partitions keeps it spread.
    parts = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = sent.repartition(parts, "common", "share").groupBy("common", "share").applyInArrow(
        match_sets(t, bucket_of, shares, hashes), PAIR_SCHEMA)
    return pairs.withColumns({side: F.array_sort(side) for side in ("a_buckets", "b_buckets")})


def distinct_set_pairs_prefix(
    distinct_sets: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE, num_buckets: int = TITLE_BUCKETS,
) -> DataFrame:
    """Similar pairs among distinct sets, exact, each found at the rarest bucket that both have.

    Input ``buckets`` (distinct sorted arrays), ``paper_id`` and ``year`` of one paper with it, and whether it has ``several``. Output
    these for ``a_`` and ``b_``, with ``shared`` and ``union_size``; buckets only where one of both sets has several papers.
    """
    t = similarity_threshold(max_distance)
    ranked, bucket_of = _ranked(distinct_sets, num_buckets)
    # Of n buckets, a similar set has more than t * n; so the first common one is not among the last of them.
    prefix = F.slice("ranks", 1, (F.size("ranks") - F.floor(F.size("ranks") * t.numerator / t.denominator)).cast("int"))
    return _compare_groups(ranked, prefix, t, bucket_of)


def _in_order(pairs: DataFrame, x: str, x_year: str, y: str, y_year: str) -> DataFrame:
    swap = F.col(x) > F.col(y)
    return pairs.select(
        F.when(swap, F.col(y)).otherwise(F.col(x)).alias("paper_a"),
        F.when(swap, F.col(y_year)).otherwise(F.col(x_year)).alias("year_a"),
        F.when(swap, F.col(x)).otherwise(F.col(y)).alias("paper_b"),
        F.when(swap, F.col(x_year)).otherwise(F.col(y_year)).alias("year_b"),
        "shared",
        "union_size",
    )


def expand_set_pairs(set_pairs: DataFrame, members: DataFrame, block_rows: int = 2048) -> DataFrame:
    """Paper pairs from similar distinct-set pairs plus pairs inside each set.

    ``members``: ``paper_id, year, buckets``. Output
    ``paper_a, year_a, paper_b, year_b, shared, union_size`` with
    ``paper_a < paper_b``.
    """
    # Two large groups make very many pairs: cut both into blocks, so that each pair of blocks is a key of its own.
    blocks = members.groupBy("buckets").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    placed = members.join(blocks, "buckets").withColumn(
        "block", F.pmod(F.xxhash64("paper_id"), F.col("blocks")).cast("int"))
    block_pairs = (
        set_pairs.join(blocks.toDF("a_buckets", "a_blocks"), "a_buckets").join(blocks.toDF("b_buckets", "b_blocks"), "b_buckets")
        .withColumn("a_block", F.explode(F.sequence(F.lit(0), F.col("a_blocks") - 1)))
        .withColumn("b_block", F.explode(F.sequence(F.lit(0), F.col("b_blocks") - 1)))
        .drop("a_blocks", "b_blocks").checkpoint()
    )
    keys = ["a_buckets", "a_block", "b_buckets", "b_block"]
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = block_pairs.join(
        placed.select(F.col("buckets").alias("a_buckets"), F.col("block").alias("a_block"),
                      F.col("paper_id").alias("x"), F.col("year").alias("x_year")), ["a_buckets", "a_block"])
    right = block_pairs.select(*keys).join(
        placed.select(F.col("buckets").alias("b_buckets"), F.col("block").alias("b_block"),
                      F.col("paper_id").alias("y"), F.col("year").alias("y_year")), ["b_buckets", "b_block"])
    across = left.repartition(parts, *keys).join(right.repartition(parts, *keys), keys)
    across = _in_order(across, "x", "x_year", "y", "y_year")
    within = pairs_within_groups(
        members.select("buckets", "paper_id", "year"), key="buckets", order="paper_id",
        block_rows=block_rows,
    ).select(
        F.col("a_paper_id").alias("paper_a"),
        F.col("a_year").alias("year_a"),
        F.col("b_paper_id").alias("paper_b"),
        F.col("b_year").alias("year_b"),
        F.size("a_buckets").alias("shared"),
        F.size("a_buckets").alias("union_size"),
    )
    return across.unionByName(within)


def with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "jaccard_distance",
        F.lit(1.0) - F.col("shared").cast("double") / F.col("union_size").cast("double"),
    )


def _materialised_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    # The sets feed several joins; keep them once in the checkpoint folder.
    sets = sets.checkpoint()
    first = F.min(F.struct("paper_id", "year")).alias("first")
    distinct = sets.groupBy("buckets").agg(first, (F.count(F.lit(1)) > 1).alias("several"))
    return sets, distinct.select("buckets", "first.*", "several").checkpoint()


def _paper_pairs(set_pairs: DataFrame, sets: DataFrame, block_rows: int) -> DataFrame:
    """Paper pairs of similar sets; only sets with several papers are joined with their papers again."""
    set_pairs = set_pairs.checkpoint()
    expanded = expand_set_pairs(
        set_pairs.where("a_buckets is not null").select("a_buckets", "b_buckets", "shared", "union_size"), sets, block_rows)
    alone = _in_order(set_pairs.where("a_buckets is null"), "a_paper_id", "a_year", "b_paper_id", "b_year")
    return with_distance(alone.unionByName(expanded))


def similar_paper_pairs(
    sets: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE, block_rows: int = 2048
) -> DataFrame:
    """Exact similar pairs with years: ``paper_a, year_a, paper_b, year_b,
    shared, union_size, jaccard_distance``."""
    sets, distinct_sets = _materialised_sets(sets)
    return _paper_pairs(distinct_set_pairs_prefix(distinct_sets, max_distance), sets, block_rows)


def similar_title_pairs(papers: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """``paper_a, paper_b, shared, union_size, jaccard_distance``, exact."""
    pairs = similar_paper_pairs(title_bucket_sets(papers), max_distance)
    return pairs.select("paper_a", "paper_b", "shared", "union_size", "jaccard_distance")


# --- min-hash ---------------------------------------------------------------

def hash_coefficients(num_tables: int, seed: int) -> list[tuple[int, int]]:
    """``(a, b)`` of each min-hash function, drawn from ``seed``."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, HASH_PRIME, size=num_tables)
    b = rng.integers(0, HASH_PRIME, size=num_tables)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def minhash_signature(buckets: Column, num_tables: int = DEFAULT_HASH_TABLES,
                      seed: int = DEFAULT_HASH_SEED) -> Column:
    """``array<bigint>``: per table, the minimum of ``((1 + x) * a + b) mod p`` over the set."""
    body = ",".join(f"named_struct('a', {a}L, 'b', {b}L)" for a, b in hash_coefficients(num_tables, seed))
    coefficients = F.expr(f"array({body})")
    prime = F.lit(HASH_PRIME).cast("bigint")
    return F.transform(
        coefficients,
        lambda c: F.array_min(F.transform(buckets, lambda x: F.pmod((x.cast("bigint") + 1) * c["a"] + c["b"], prime))),
    )


def minhash_signatures(sets: DataFrame, num_tables: int = DEFAULT_HASH_TABLES,
                       seed: int = DEFAULT_HASH_SEED) -> DataFrame:
    """Adds ``signature``: the min-hash values of each non-empty bucket set."""
    return sets.withColumn("signature", minhash_signature(F.col("buckets"), num_tables, seed))


def distinct_set_pairs_minhash(
    distinct_sets: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE,
    num_tables: int = DEFAULT_HASH_TABLES, seed: int = DEFAULT_HASH_SEED, num_buckets: int = TITLE_BUCKETS,
) -> DataFrame:
    """Similar pairs among distinct sets whose signatures collide in some table.

    Equal min-hash values come from the same bucket, since no two buckets have one value in a table. So a set
    is sent once to each bucket that gives it a value, not once per table. Columns as in :func:`distinct_set_pairs_prefix`.
    """
    t = similarity_threshold(max_distance)
    ranked, bucket_of = _ranked(distinct_sets, num_buckets)
    hashes = np.array([[((1 + x) * a + b) % HASH_PRIME for x in bucket_of] for a, b in hash_coefficients(num_tables, seed)])
    # The order of all buckets by their values in each table; the first one that a set has gives its value.
    # Place and rank are one number, so that the least one tells the rank.
    places = F.array(*[literal_array((np.argsort(np.argsort(h)) * num_buckets + np.arange(num_buckets)).tolist(), "int") for h in hashes])
    chosen = F.array_distinct(F.transform(places, lambda place: (F.array_min(F.transform(
        "ranks", lambda r: F.element_at(place, r + 1))) % num_buckets).cast("smallint")))
    return _compare_groups(ranked, chosen, t, bucket_of, hashes)


def similar_paper_pairs_minhash(
    sets: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE,
    num_tables: int = DEFAULT_HASH_TABLES, seed: int = DEFAULT_HASH_SEED, block_rows: int = 2048,
) -> DataFrame:
    sets, distinct_sets = _materialised_sets(sets)
    return _paper_pairs(distinct_set_pairs_minhash(distinct_sets, max_distance, num_tables, seed), sets, block_rows)


def similar_title_pairs_lsh(
    papers: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE,
    num_tables: int = DEFAULT_HASH_TABLES, seed: int = DEFAULT_HASH_SEED,
) -> DataFrame:
    pairs = similar_paper_pairs_minhash(title_bucket_sets(papers), max_distance, num_tables, seed)
    return pairs.select("paper_a", "paper_b", "shared", "union_size", "jaccard_distance")


def title_minhash_signatures(
    papers: DataFrame, num_tables: int = DEFAULT_HASH_TABLES, seed: int = DEFAULT_HASH_SEED
) -> DataFrame:
    """``paper_id, signature``: the min-hash values of each paper's title set.

    Papers whose title set is empty get no signature (min-hash is undefined).
    """
    sets = title_bucket_sets(papers).select("paper_id", "buckets")
    return minhash_signatures(sets, num_tables, seed).select("paper_id", "signature")
