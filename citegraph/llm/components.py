"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.session import new_run_dir, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    ``edges`` has the columns ``a`` and ``b`` (long). Returns ``node`` and
    ``component`` for every node that has an edge to another node; edges with a
    null end or from a node to itself link nothing. Each pass hangs every node
    below the smallest of its neighbours, once over the larger and once over the
    smaller ones, until nothing moves; the depth falls by a constant factor per pass.
    Groups are reduced with partial aggregation and joined back, so that
    the many edges of one central node are spread over tasks. Every pass is a written table.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    links = edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()
    links, before, passes = write_table(links, f"{folder}/0"), None, 0
    while (state := _state(links)) != before:
        before, passes = state, passes + 1
        links = write_table(_over_smaller(_over_larger(links)), f"{folder}/{passes}")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _over_larger(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
    )).alias("end")).select("end.*")
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    return (
        ends.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    )


def _over_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
