"""Sparse vectors as ``map<int, double>`` columns.

A TF-IDF vector over hashed buckets is kept as a map from bucket to weight
holding only non-zero weights, so per-paper vectors stay as small as the
text and pair arithmetic runs as SQL higher-order functions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def empty_vector() -> Column:
    return F.create_map().cast("map<int,double>")


def literal_array(values: list[float] | list[int], element_type: str = "double") -> Column:
    """A constant array column, parsed as one SQL literal expression.

    Used for per-bucket lookup tables, whose length is the hashing width.
    """
    if element_type == "double":
        body = ",".join(f"{float(v)!r}D" for v in values)
    else:
        body = ",".join(str(int(v)) for v in values)
    return F.expr(f"cast(array({body}) as array<{element_type}>)")


def weighted_vector(indices: Column, counts: Column, idf: list[float]) -> Column:
    """Map each bucket to ``count * idf[bucket]``, keeping non-zero weights.

    ``idf`` holds one weight per bucket; its length is the bucket count, so it
    is bounded by the hashing width and travels with the plan as a literal.
    """
    idf_array = literal_array(idf, "double")
    weights = F.transform(
        F.arrays_zip(indices.alias("i"), counts.alias("c")),
        lambda e: e["c"] * F.element_at(idf_array, e["i"] + 1),
    )
    full = F.map_from_arrays(indices, weights)
    return F.map_filter(full, lambda k, v: v != 0.0)


def count_dot(counts: Column, weighted: Column) -> Column:
    """Inner product of a vector of counts and one of weights, structs of parallel arrays with the same type of ``indices``."""
    def entry(vector: Column, values: str, index: Column) -> Column:
        return F.element_at(vector[values], F.array_position(vector["indices"], index).cast("int"))

    return F.aggregate(
        F.array_intersect(counts["indices"], weighted["indices"]), F.lit(0.0),
        lambda total, i: total + entry(counts, "counts", i) * entry(weighted, "weights", i))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two sparse vectors (not normalised); 0.0 when none shared."""
    a = F.coalesce(a, empty_vector())
    b = F.coalesce(b, empty_vector())
    products = F.map_zip_with(
        a, b, lambda k, x, y: F.coalesce(x, F.lit(0.0)) * F.coalesce(y, F.lit(0.0))
    )
    return F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)
