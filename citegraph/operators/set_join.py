"""Pairs of similar bucket sets among all sets that have one bucket in common.

The sets of a group travel once, as short arrays. Within the group, sets are only compared if they share
two more buckets, the first ones they have in common beside that of the group; very small sets
may need fewer. Counts of common buckets are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel to the executors by value, so the executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATES = 1 << 20
# Sets that share more buckets than this many others do are first told apart by a further bucket.
CROWDED = 32
# Larger sets have too many pairs of buckets; they are compared with all sets of their group that are large enough.
LARGE_SET = 64
PAIR_SCHEMA = (
    "a_paper_id string, a_year int, a_buckets array<int>, b_paper_id string, b_year int, b_buckets array<int>, shared int, union_size int")


def bitmaps(ranks: np.ndarray, owner: np.ndarray, rows: int, words: int) -> np.ndarray:
    """One row of 64-bit words per set, with a bit for each of its buckets."""
    bits = np.zeros((rows, words), np.uint64)
    np.bitwise_or.at(bits, (owner, ranks >> 6), np.uint64(1) << (ranks & 63).astype(np.uint64))
    return bits


def _meetings(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a position and a later one before its end in ``ends``, a limited number at a time."""
    later = np.maximum(ends - np.arange(len(ends)) - 1, 0)
    total = np.concatenate([[0], np.cumsum(later)])
    start = 0
    while start < len(ends):
        end = max(int(np.searchsorted(total, total[start] + CANDIDATES, side="right")) - 1, start + 1)
        left = np.repeat(np.arange(start, end), later[start:end])
        yield left, left + 1 + np.arange(len(left)) - (total[left] - total[start])
        start = end


def similar_in_group(
    common: int, sizes: np.ndarray, ranks: np.ndarray, threshold: Fraction, num_buckets: int, first_only: bool,
    share: int = 0, shares: int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the similar pairs among sets that all have the bucket ``common``, and how many buckets they share.

    ``ranks`` holds the sorted buckets of all sets in a row. With ``first_only``, pairs that share a lower bucket too are
    left out. A pair belongs to the share that its next common bucket falls in, or to share 0 if it needs none or has a large set.
    """
    num, both = threshold.numerator, threshold.numerator + threshold.denominator
    rows, words = len(sizes), num_buckets // 64 + 1
    owner = np.repeat(np.arange(rows), sizes)
    bits = bitmaps(ranks, owner, rows, words)
    bits[:, common >> 6] &= ~(np.uint64(1) << np.uint64(common & 63))
    every = np.arange(num_buckets)
    # Bits of all buckets up to each one.
    up_to = np.bitwise_or.accumulate(bitmaps(every, every, num_buckets, words), axis=0)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def check(a: np.ndarray, b: np.ndarray, last: np.ndarray | int, known: int) -> None:
        # Each pair counts at the first buckets it has in common only.
        shared = bits[a] & bits[b]
        count = np.bitwise_count(shared).sum(axis=1, dtype=np.int64) + 1
        ok = np.flatnonzero(count * both > num * (sizes[a] + sizes[b]))
        if known or first_only:
            last = last[ok] if known else last
            ok = ok[np.bitwise_count(shared[ok] & up_to[last]).sum(axis=1) == known]
        found.append((a[ok], b[ok], count[ok]))

    kept = ranks > common if first_only else ranks != common
    rest, owner = ranks[kept], owner[kept]
    ends = np.cumsum(np.bincount(owner, minlength=rows))
    left = ends[owner] - np.arange(len(rest))  # buckets from here to the end of the set
    least = num * sizes // threshold.denominator + 1

    if share == 0:
        for row in np.flatnonzero(sizes > LARGE_SET):
            others = np.flatnonzero((sizes * threshold.denominator > num * sizes[row]) & ((sizes <= LARGE_SET) | (np.arange(rows) < row)))
            check(np.full(len(others), row), others, common, 0)
        by_size = [np.flatnonzero(sizes == n) for n in range(min(both // num, LARGE_SET) + 1)]
        for n, some in enumerate(by_size):
            for m, others in enumerate(by_size[: n + 1]):
                if len(some) and len(others) and num * (n + m) < both:
                    for start in range(0, len(some), max(CANDIDATES // len(others), 1)):
                        part = some[start:start + max(CANDIDATES // len(others), 1)]
                        a, b = np.repeat(part, len(others)), np.tile(others, len(part))
                        once = a > b if n == m else slice(None)
                        check(a[once], b[once], common, 0)

    def compare(key: np.ndarray, at: np.ndarray, known: int, no_more: bool) -> None:
        """Check sets with equal ``key``, which stands for ``known`` more common buckets; the last of them is at ``at`` in ``rest``.

        With ``no_more``, only pairs that need no further common bucket. Others are told apart by their next one where a key has many sets.
        """
        order = np.argsort(key * (LARGE_SET + 1) + sizes[owner[at]], kind="stable")
        key, at = key[order], at[order]
        size = sizes[owner[at]]
        ends = np.searchsorted(key, key, side="right")
        if no_more:
            # Smaller sets come first, so those that are small enough together lie side by side.
            most = ((known + 1) * both - 1) // num - size
            ends = np.searchsorted(key * (LARGE_SET + 1) + size, key * (LARGE_SET + 1) + np.clip(most, 0, LARGE_SET), side="right")
        else:
            starts = np.searchsorted(key, key)
            crowded = ends - starts > CROWDED
            if crowded.any():
                split(starts[crowded], at[crowded], known)
                ends[crowded] = 0
        for i, j in _meetings(ends):
            needed = num * (size[i] + size[j]) // both + 1
            able = np.minimum(left[at[i]], left[at[j]]) + known >= needed
            able &= needed == known + 1 if no_more else needed > known
            i, j = at[i[able]], at[j[able]]
            check(owner[i], owner[j], rest[i], known)

    def split(key: np.ndarray, at: np.ndarray, known: int) -> None:
        few = least[owner[at]] <= known + 1
        compare(key[few], at[few], known, True)
        total = np.cumsum(left[at] - 1)
        begins = np.flatnonzero(np.diff(key, prepend=-1))
        # Whole keys, about CANDIDATES buckets at a time.
        cuts = begins[np.flatnonzero(np.diff(total[begins] // CANDIDATES, prepend=-1))]
        for start, end in zip(cuts, [*cuts[1:], len(key)]):
            more = left[at[start:end]] - 1
            which = np.repeat(np.arange(start, end), more)
            further = at[which] + 1 + np.arange(len(which)) - np.repeat(np.cumsum(more) - more, more)
            able = left[further] + known + 1 >= least[owner[further]]
            compare(key[which[able]] * num_buckets + rest[further[able]], further[able], known + 1, False)

    mine = (rest % shares == share) & (sizes[owner] <= LARGE_SET)
    few = np.flatnonzero(mine & (least[owner] <= 2))
    compare(rest[few], few, 1, True)
    keys, at = [], []
    for gap in range(1, min(int(sizes.max(initial=1)), LARGE_SET)):
        one = np.flatnonzero(mine[:-gap] & (owner[:-gap] == owner[gap:]) & (left[gap:] + 2 >= least[owner[gap:]]))
        keys.append(rest[one] * num_buckets + rest[one + gap])
        at.append(one + gap)
    if keys:
        compare(np.concatenate(keys), np.concatenate(at), 2, False)
    a, b, shared = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return a, b, shared


def match_sets(
    threshold: Fraction, bucket_of: list[int], shares: int, hashes: np.ndarray | None = None,
) -> Callable[[pa.Table], pa.Table]:
    """Similar pairs of one group of sets as rows of PAIR_SCHEMA; buckets are given only where a set has several papers.

    With ``hashes``, a row of values of all buckets per hash table, pairs count if their sets have the same
    least value in some table, in the group of the first such table.
    """
    buckets = np.array(bucket_of, np.int32)

    def match(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = pa.concat_arrays(table["ranks"].chunks)
        sizes, ranks = np.diff(lists.offsets.to_numpy()).astype(np.int64), lists.flatten().to_numpy().astype(np.int64)
        common, share = table["common"][0].as_py(), table["share"][0].as_py()
        a, b, shared = similar_in_group(common, sizes, ranks, threshold, len(buckets), hashes is None, share, shares)
        if hashes is not None and len(a):
            first = np.cumsum(sizes) - sizes
            least = np.stack([np.minimum.reduceat(h[ranks], first) for h in hashes], axis=1)
            chosen = []
            for start in range(0, len(a), CANDIDATES // 8):
                x, y = least[a[start:start + CANDIDATES // 8]], least[b[start:start + CANDIDATES // 8]]
                same = x == y
                table_of = same.argmax(axis=1)
                chosen.append(same.any(axis=1) & (x[np.arange(len(x)), table_of] == hashes[table_of, common]))
            kept = np.concatenate(chosen)
            a, b, shared = a[kept], b[kept], shared[kept]
        several = table["several"].to_numpy()
        alone = ~(several[a] | several[b])
        columns = {}
        original = pa.ListArray.from_arrays(lists.offsets, pa.array(buckets[ranks])) if len(a) else pa.array([], pa.list_(pa.int32()))
        for side, rows in (("a", a), ("b", b)):
            columns[f"{side}_paper_id"] = table["paper_id"].take(pa.array(rows))
            columns[f"{side}_year"] = table["year"].take(pa.array(rows))
            columns[f"{side}_buckets"] = original.take(pa.array(rows, mask=alone))
        columns["shared"] = pa.array(shared.astype(np.int32))
        columns["union_size"] = pa.array((sizes[a] + sizes[b] - shared).astype(np.int32))
        return pa.table(columns)

    return match
