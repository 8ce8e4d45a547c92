"""Scalar pair features and link orientation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_key(src: Column, dst: Column) -> Column:
    """The pair id ``'<src> <dst>'``."""
    return F.concat_ws(" ", src, dst)


def same_journal(a: Column, b: Column) -> Column:
    """1 when both journals are non-null and equal, else 0."""
    return F.coalesce((a == b).cast("int"), F.lit(0))


def year_gap(a: Column, b: Column) -> Column:
    """Absolute difference of two publication years."""
    return F.abs(a - b)


def citing_id(year_a: Column, year_b: Column, id_a: Column, id_b: Column) -> Column:
    """The newer paper cites the older; on equal years ``a`` cites ``b``."""
    return F.when(year_a < year_b, id_b).otherwise(id_a)


def cited_id(year_a: Column, year_b: Column, id_a: Column, id_b: Column) -> Column:
    """The mirror of :func:`citing_id`."""
    return F.when(year_a < year_b, id_a).otherwise(id_b)


def same_cluster(a: Column, b: Column) -> Column:
    """1 when two cluster ids match, else 0."""
    return F.coalesce((a == b).cast("int"), F.lit(0))


def drop_self_pairs(pairs: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Keep the rows whose two paper ids differ."""
    return pairs.where(F.col(a) != F.col(b))


def positive_links(links: DataFrame, label: str = "label") -> DataFrame:
    """Keep the rows labelled 1."""
    return links.where(F.col(label) == 1)
