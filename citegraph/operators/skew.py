"""Joins that stay balanced when one key holds a large share of the rows.

Two shapes occur in the link jobs:

* a large fact table (candidate pairs) joined to a table with one row per
  key (papers), where a landmark paper can be the endpoint of a large
  share of all pairs: :func:`join_on_hot_keys` splits the frequent keys
  off and joins them through a broadcast whose size is bounded by
  construction, while the rest takes an ordinary shuffle join;
* all pairs of rows that share a key (papers with the same title, sets that
  share a rare bucket), where the work of a big group is quadratic:
  :func:`pairs_within_groups` cuts every group into hash blocks and gives
  each pair of blocks its own join key, so no single task holds a big group.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, *keys: str, share: float | None = None) -> list[list]:
    """For each of the columns ``keys`` the values that more than ``share`` of all rows have.

    The default share is that of an average shuffle partition. There are fewer than
    ``1 / share`` such values, so the lists are small whatever the data size. All columns are counted in one pass
    by sketches of frequent items, so no row is shuffled; a value near the share may be missed or added.
    """
    share = share or 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(max(ceil(1 / share), 1), 100_000)
    total, *found = df.selectExpr("count(*)", *[f"approx_top_k(`{key}`, {most}, {max(10_000, 4 * most)})" for key in keys]).first()
    return [[r["item"] for r in top if r["item"] is not None and r["count"] > total * share] for top in found]


def join_on_hot_keys(big: DataFrame, keyed: DataFrame, key: str, share: float | None = None,
                     how: str = "inner", hot: list | None = None) -> DataFrame:
    """Join ``big`` to ``keyed`` (one row per ``key``) on ``key``, inner or left.

    Rows of ``big`` whose key is hot meet the matching rows of ``keyed``
    through a broadcast join; the broadcast side holds one row per hot key,
    fewer than ``1 / share`` rows. The remaining rows take a shuffle join, in
    which no partition is dominated by a single key any more. With
    ``how="left"`` rows whose key is null or unmatched are kept. ``hot`` gives the hot keys where
    the caller has found them already, for example before an earlier join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(big, key, share=share)[0] if hot is None else hot
    if not hot:
        return big.join(keyed, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(keyed.where(is_hot)), key, how)
    cold_rows = big.where(~is_hot | F.col(key).isNull())
    cold_part = cold_rows.join(keyed.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def pairs_within_groups(
    df: DataFrame,
    key: str,
    order: str,
    block_rows: int = 2048,
    condition: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
    few_keys: bool = False,
    keep: list[str] | None = None,
    extra: Callable[[Callable[[str], Column], Callable[[str], Column]], list[Column]] | None = None,
) -> DataFrame:
    """All unordered pairs of rows of ``df`` that share ``key``, each once.

    Output columns are those of ``df`` prefixed ``a_`` and ``b_``, with
    ``a_<order> < b_<order>``. Rows with equal ``order`` values are not paired.

    A group of ``n`` rows is cut into ``g = ceil(n / block_rows)`` blocks by a
    hash of ``order`` (deterministic, so a retried task rebuilds the same
    blocks). Each row is sent once to every block pair ``(i, j)``, ``i <= j``,
    that contains its block, giving ``g + 1`` copies, and every block pair is
    a separate join key: a task compares at most ``block_rows`` squared rows.

    ``condition(a, b)`` is an extra join predicate over the two sides, where
    ``a(col)`` and ``b(col)`` name a column of each; it is evaluated inside the
    join so rejected pairs are never materialised; it must not depend on
    which side is ``a``. ``few_keys`` states that ``key`` has few distinct
    values (for example hash buckets), which lets the group sizes travel by
    broadcast. ``keep`` limits the output to those columns of each side and
    ``extra(a, b)`` adds symmetric expressions computed on the joined row.
    """
    cols = df.columns
    # A row alone in its group has no pair.
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    sized = df.join(F.broadcast(sizes) if few_keys else sizes, key, "inner")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(block_rows))).cast("int")
    block = F.pmod(F.xxhash64(F.col(order)), blocks).cast("int")
    sized = sized.select(*cols, blocks.alias("__g"), block.alias("__blk"))

    a_side = sized.select(
        *[F.col(c).alias(f"a_{c}") for c in cols],
        F.col("__blk").alias("__lo"),
        F.explode(F.sequence(F.col("__blk"), F.col("__g") - 1)).alias("__hi"),
    )
    b_side = sized.select(
        *[F.col(c).alias(f"b_{c}") for c in cols],
        F.explode(F.sequence(F.lit(0), F.col("__blk"))).alias("__lo"),
        F.col("__blk").alias("__hi"),
    )

    # The join's work grows with the square of the rows per key while its
    # input is small in bytes, so adaptive execution would merge it into a
    # few tasks; an explicit partition count keeps the block pairs spread.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a_side = a_side.repartition(parts, f"a_{key}", "__lo", "__hi")
    b_side = b_side.repartition(parts, f"b_{key}", "__lo", "__hi")

    def a(c: str) -> Column:
        return a_side[f"a_{c}"]

    def b(c: str) -> Column:
        return b_side[f"b_{c}"]

    on = (
        (a(key) == b(key))
        & (a_side["__lo"] == b_side["__lo"])
        & (a_side["__hi"] == b_side["__hi"])
        & ((a_side["__lo"] < a_side["__hi"]) | (a(order) < b(order)))
        & (a(order) != b(order))
    )
    if condition is not None:
        on = on & condition(a, b)
    joined = a_side.join(b_side, on, "inner")
    swap = a(order) > b(order)
    kept = keep if keep is not None else cols
    out = []
    for c in kept:
        out.append(F.when(swap, b(c)).otherwise(a(c)).alias(f"a_{c}"))
    for c in kept:
        out.append(F.when(swap, a(c)).otherwise(b(c)).alias(f"b_{c}"))
    if extra is not None:
        out.extend(extra(a, b))
    return joined.select(*out)
