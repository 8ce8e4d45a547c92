"""Seeded splits, balanced hold-out test sets, and row numbers and ranks over many tasks.

Random draws that must stay fixed when a task is retried are either taken
right after the scan (``rand`` depends on the partition and the row's
position in it, both fixed for a file split) and written out before any
shuffle, or derived from a seeded hash of the row's own key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citegraph.operators.skew import hot_keys, join_on_hot_keys
from citegraph.session import new_run_dir, write_table
from citegraph.sources.citations import undirected_edge_keys

_UNIT = float(2**63)


def unit_hash(seed: int, *cols: Column) -> Column:
    """A seeded hash of the columns mapped to [0, 1): a per-key uniform draw."""
    return F.abs(F.xxhash64(F.lit(seed), *cols).cast("double")) / F.lit(_UNIT)


def random_split(df: DataFrame, weights: tuple[float, ...] = (0.7, 0.3), seed: int = 18,
                 names: tuple[str, ...] = ("train", "validation"), col: str = "split") -> DataFrame:
    """Tag every row with one of ``names``, independently with chance ``weights``.

    Rows with equal content are drawn independently. Apply directly to a
    scanned table and write the result before any shuffle so that a
    recomputation draws the same numbers.
    """
    total = float(sum(weights))
    draw = F.rand(seed)
    expr = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w / total
        expr = F.when(draw < bound, F.lit(name)) if expr is None else expr.when(draw < bound, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(col, expr)


def running_total(ordered: DataFrame, order: Column, amount: str, into: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows before each one of a sorted table; ``order`` is what it is sorted by.

    Only the sum of each partition (one small row per partition) visits the driver; it is broadcast back as an offset.
    The input is checkpointed first to the shared checkpoint folder, so both passes see the same partitions.
    """
    placed = ordered.checkpoint(eager=True).withColumn("__pid", F.spark_partition_id())
    sums = placed.groupBy("__pid").agg(F.sum(amount).cast("bigint").alias("sum")).collect()
    offsets, total = [], 0
    for r in sorted(sums, key=lambda r: r["__pid"]):
        offsets.append((r["__pid"], total))
        total += r["sum"]
    offset = ordered.sparkSession.createDataFrame(offsets, "__pid int, __off bigint")
    earlier = Window.partitionBy("__pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("__sum", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    return summed.join(F.broadcast(offset), "__pid").select(*ordered.columns, (F.col("__off") + F.col("__sum")).cast("bigint").alias(into))


def with_rank(df: DataFrame, by: str) -> DataFrame:
    """Add ``rank``: one more than the rows with a greater value of ``by``.

    Equal values are counted first, so the ranks follow from the running total over different ones, and a
    value that very many rows share is one row of that total.
    """
    df = df.checkpoint()
    counted = df.groupBy(by).agg(F.count(F.lit(1)).alias("__rows"))
    before = running_total(counted.orderBy(F.desc(by)), F.desc(by), "__rows", "__before")
    ranks = before.select(by, (F.col("__before") + 1).alias("rank"))
    return join_on_hot_keys(df, ranks, by).select(*df.columns, "rank")


def dense_index(df: DataFrame, col: str = "idx") -> DataFrame:
    """Add a 0-based contiguous row index without moving rows between tasks.

    Per-partition row counts (one small row per partition) become offsets
    that are broadcast back; each row's index is its partition's offset plus
    its position within the partition. The input is checkpointed first to
    the shared checkpoint folder, so both passes see the same partitions.
    """
    df = df.checkpoint(eager=True)
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    tagged = tagged.withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, running = [], 0
    for r in sorted(counts, key=lambda r: r["__pid"]):
        offsets.append((r["__pid"], running))
        running += r["__n"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __off bigint")
    return tagged.join(F.broadcast(offset_df), "__pid", "inner").select(
        *df.columns, (F.col("__off") + F.col("__pos")).alias(col)
    )


def holdout_pairs(papers: DataFrame, edges: DataFrame, fraction: float = 0.05, seed: int = 7,
                  oversample: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """A balanced test set and the edges left for training.

    Positives: every unordered pair of two different known papers linked by
    an edge is withheld independently with chance ``fraction`` (a seeded hash
    of the pair decides), written as (citing, cited). Negatives: exactly as
    many distinct random unordered pairs of different papers with no edge.

    Returns ``(test_pairs, remaining_edges)``: ``src, dst, label`` and the
    directed edges (``src, dst, copies``) minus the withheld pairs.
    """
    ids = papers.select("paper_id").distinct()
    known = edges.join(ids.withColumnRenamed("paper_id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("paper_id", "dst"), "dst", "left_semi"
    ).where(F.col("src") != F.col("dst"))
    # One directed representative per unordered pair: the smallest (src, dst).
    linked = known.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        F.min(F.struct("src", "dst")).alias("e")
    )
    withheld = linked.where(unit_hash(seed, F.col("lo"), F.col("hi")) < F.lit(fraction))
    positives = withheld.select(F.col("e.src").alias("src"), F.col("e.dst").alias("dst"), F.lit(1).alias("label"))
    k = positives.count()

    negatives = random_non_edges(ids, undirected_edge_keys(known), k, seed, oversample)
    test = positives.unionByName(negatives)
    remaining = edges.join(
        withheld.select("lo", "hi"),
        (F.least(edges["src"], edges["dst"]) == F.col("lo")) & (F.greatest(edges["src"], edges["dst"]) == F.col("hi")),
        "left_anti",
    )
    return test, remaining


def holdout_by_year(papers: DataFrame, edges: DataFrame, train: DataFrame, years: int = 2,
                    seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A balanced test set about late papers, those of the latest ``years`` different years, and the training rows without them.

    Positives: the citations that late papers make, among known papers; if two cite each other, the row with the smaller ``src``.
    Negatives: as many pairs with at least one late paper and no citation, drawn uniformly (all, if there are fewer), with a
    late paper as ``src``. Returns ``(test_pairs, training_pairs)``, both ``src, dst, label``.
    """
    latest = [r[0] for r in papers.where("year is not null").select("year").distinct().orderBy(F.desc("year")).limit(years).collect()]
    ids = papers.groupBy("paper_id").agg(F.coalesce(F.bool_or(F.col("year").isin(latest)), F.lit(False)).alias("late"))
    ids = write_table(ids, f"{new_run_dir(papers.sparkSession, 'late_papers')}/ids")

    def with_ends(pairs: DataFrame) -> DataFrame:
        hot = hot_keys(pairs, "src", "dst")
        for end, keys in zip(("src", "dst"), hot):
            pairs = join_on_hot_keys(pairs, ids.toDF(end, f"__{end}_late"), end, hot=keys)
        return pairs

    known = with_ends(edges.where("src != dst").select("src", "dst").distinct())
    linked = known.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        F.min(F.when(F.col("__src_late"), F.struct("src", "dst"))).alias("e"))
    linked = write_table(linked, f"{new_run_dir(papers.sparkSession, 'late_papers')}/linked")
    positives = linked.where("e is not null").select("e.src", "e.dst", F.lit(1).alias("label"))
    negatives = random_non_edges(ids, linked.select("lo", "hi"), positives.count(), seed, among=F.col("late"))
    training = with_ends(train).where("not __src_late and not __dst_late").select("src", "dst", "label")
    return positives.unionByName(negatives), training


def random_non_edges(ids: DataFrame, linked_keys: DataFrame, k: int, seed: int,
                     oversample: float = 1.5, among: Column | None = None) -> DataFrame:
    """``k`` distinct random unordered pairs of different ids that are not linked, or all of them if there are fewer.

    With ``among``, a condition on the rows of ``ids``, at least one of the two fulfils it, and ``src`` does. All such pairs are equally likely.

    The ids are numbered, those of ``among`` first. A draw picks one of these and any other id; of the two draws that give
    the same pair, only the one with the smaller number first counts. Linked and repeated pairs are dropped, and the
    first ``k`` in a seeded random order are kept. Draws that fall short retry with more candidates; where they
    would exceed the number of possible pairs, every pair is tried once instead.
    """
    spark = ids.sparkSession
    chosen = F.lit(True) if among is None else F.coalesce(among, F.lit(False))
    marked = ids.select("paper_id", chosen.alias("__first"))
    first, n = marked.agg(F.count_if(F.col("__first")), F.count(F.lit(1))).first()
    nothing = spark.createDataFrame([], "src string, dst string, label int")
    if k == 0 or first == 0 or n < 2:
        return nothing
    indexed = dense_index(marked.orderBy(F.desc("__first"), unit_hash(seed, F.col("paper_id"))), "idx")
    a = indexed.select(F.col("idx").alias("i"), F.col("paper_id").alias("x"))
    b = indexed.select(F.col("idx").alias("j"), F.col("paper_id").alias("y"))
    for attempt in count():
        m = int(2 * k * oversample + 100) * 4**attempt
        every = m >= first * n
        if every:
            draws = spark.range(first * n).select(F.expr(f"id div {n}").alias("i"), (F.col("id") % n).alias("j"))
        else:
            draws = spark.range(m).select(*[
                F.pmod(F.xxhash64(F.lit(seed), F.lit(attempt), F.col("id"), F.lit(side)), F.lit(most)).alias(name)
                for side, name, most in ((0, "i", first), (1, "j", n))])
        lo, hi = F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi")
        pairs = draws.where("i < j").distinct().join(a, "i").join(b, "j").select("x", "y", lo, hi).join(linked_keys, ["lo", "hi"], "left_anti")
        ranked = pairs.withColumn("__r", unit_hash(seed + 1, F.col("lo"), F.col("hi"))).checkpoint()
        if every or ranked.count() >= k:
            kept = dense_index(ranked.orderBy("__r", "lo", "hi"), "__k").where(F.col("__k") < k)
            return kept.select(F.col("x").alias("src"), F.col("y").alias("dst"), F.lit(0).alias("label"))
