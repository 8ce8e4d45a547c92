"""Author-list comparisons as SQL column expressions.

An authors field is one comma-separated string. Entries are split at each
``,`` without trimming, and trailing empty entries are dropped (so ``'a,'``
has one entry, ``','`` none and ``''`` the single empty entry). Case and
white space matter: ``'a, b'`` and ``'b'`` share no entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def author_entries(authors: Column, trim: bool = False) -> Column:
    """The entries of an authors string, or null for a null string.

    With ``trim`` each entry loses its surrounding spaces, so ``'a, b'`` and
    ``'b'`` share ``'b'``; by default entries are compared as written.
    """
    only_commas = authors.rlike(r"\A,+\z")
    without_trailing = F.regexp_replace(authors, r",+\z", "")
    entries = F.when(authors.isNull(), F.lit(None)).when(
        only_commas, F.array().cast("array<string>")
    ).otherwise(F.split(without_trailing, ",", -1))
    return F.transform(entries, lambda e: F.trim(e)) if trim else entries


def shares_author(entries_a: Column, entries_b: Column) -> Column:
    """1 when some entry of one list equals some entry of the other, else 0.

    Takes lists from :func:`author_entries`; a null list gives 0.
    """
    return F.coalesce(F.arrays_overlap(entries_a, entries_b).cast("int"), F.lit(0))


def shared_author_count(entries_a: Column, entries_b: Column) -> Column:
    """Number of equal (i, j) entry pairs, so repeats multiply; 0 for a null list."""
    count = F.aggregate(
        entries_a,
        F.lit(0),
        lambda acc, x: acc + F.size(F.filter(entries_b, lambda y: y == x)),
    )
    return F.coalesce(count, F.lit(0))
