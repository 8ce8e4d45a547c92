"""Labels from the ground truth and quality metrics, each as one aggregation.

Metric conventions: precision = tp / (tp + fp), recall = tp / (tp + fn),
F1 = 2PR / (P + R); each is 0.0 when its denominator is 0. The class-weighted
F1 averages the F1 of each class (taking that class as positive) with
weights equal to each class's share of the true labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.sources.citations import undirected_edge_keys


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def label_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``label``: 1 when an edge links the pair in either direction, else 0.

    The edges are reduced to distinct unordered keys first, so the left
    join cannot repeat pair rows.
    """
    keys = undirected_edge_keys(edges).withColumn("__linked", F.lit(1))
    joined = pairs.join(
        keys,
        (F.least(pairs["src"], pairs["dst"]) == keys["lo"]) & (F.greatest(pairs["src"], pairs["dst"]) == keys["hi"]),
        "left",
    )
    return joined.select(*pairs.columns, F.coalesce(F.col("__linked"), F.lit(0)).alias("label"))


def match_ground_truth(links: DataFrame, edges: DataFrame) -> DataFrame:
    """Links that equal an edge in the same direction, with the edge's columns.

    ``edges`` should hold one row per directed edge (as from ingesting the
    citation file), so the join cannot repeat link rows.
    """
    return links.join(edges, ["src", "dst"], "inner")


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   mask: Column | None = None, extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row: ``tp, fp, fn, tn, precision, recall, f1, weighted_f1``.

    ``mask`` restricts the counted rows; ``extra`` aggregations are computed
    in the same pass and come first in the row.
    """
    y = F.col(label)
    p = F.col(prediction)
    m = F.lit(True) if mask is None else mask
    counts = scored.agg(
        *extra,
        F.count_if(m & (y == 1) & (p == 1)).alias("tp"),
        F.count_if(m & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(m & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(m & (y == 0) & (p == 0)).alias("tn"),
    )
    extra_names = [c for c in counts.columns if c not in ("tp", "fp", "fn", "tn")]
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1_pos = _f1(precision, recall)
    precision0 = _ratio(tn, tn + fn)
    recall0 = _ratio(tn, tn + fp)
    f1_neg = _f1(precision0, recall0)
    total = tp + fp + fn + tn
    weighted = _ratio(tp + fn, total) * f1_pos + _ratio(tn + fp, total) * f1_neg
    return counts.select(
        *extra_names, "tp", "fp", "fn", "tn",
        precision.alias("precision"),
        recall.alias("recall"),
        f1_pos.alias("f1"),
        F.when(total == 0, F.lit(0.0)).otherwise(weighted).alias("weighted_f1"),
    )


def discovery_metrics(links: DataFrame, edges: DataFrame, distinct: bool = True) -> DataFrame:
    """Precision, recall and F1 of label-1 links against directed edges.

    ``distinct=True`` counts every distinct directed link and edge once.
    ``distinct=False`` counts link rows and edge lines with their repeats,
    and every (edge line, link row) combination as a match.
    ``links``: ``src, dst, label``; ``edges``: ``src, dst`` (one row per line
    when ``distinct=False``).
    """
    positive = links.where(F.col("label") == 1).select("src", "dst")
    if distinct:
        positive = positive.distinct()
        edge_rows = edges.select("src", "dst").distinct()
    else:
        edge_rows = edges.select("src", "dst")
    # Pre-aggregate both sides per directed pair, then join the counts: a
    # hot pair costs one row on each side instead of a product of rows.
    link_counts = positive.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    edge_counts = edge_rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_edges"))
    joined = link_counts.join(edge_counts, ["src", "dst"], "full")
    counts = joined.agg(
        F.coalesce(F.sum("n_links"), F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce(F.sum("n_edges"), F.lit(0)).cast("bigint").alias("true_edges"),
        F.coalesce(F.sum(F.col("n_links") * F.col("n_edges")), F.lit(0)).cast("bigint").alias("matched"),
    )
    pred, true, matched = F.col("predicted"), F.col("true_edges"), F.col("matched")
    precision = _ratio(matched, pred)
    recall = _ratio(matched, true)
    return counts.select(
        "predicted", "true_edges", "matched",
        precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"),
    )
