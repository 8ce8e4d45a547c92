"""Groups of sets that share a bucket, against brute force."""

from fractions import Fraction

import numpy as np
import pytest

from citegraph.operators import set_join


def _sets():
    # All sets have the bucket 5, and most of them some of three frequent ones; few are similar.
    rng = np.random.default_rng(6)
    made = {frozenset({5, *rng.choice([96, 97, 98], 3).tolist(), *rng.integers(0, 96, rng.integers(0, 14)).tolist()}) for _ in range(500)}
    return sorted(made, key=sorted)


def _found(sets, first_only=True, shares=1):
    sizes, ranks = np.array([len(s) for s in sets]), np.array([r for s in sets for r in sorted(s)])
    found = []
    for share in range(shares):
        pairs = set_join.similar_in_group(5, sizes, ranks, Fraction(3, 10), 400, first_only, share, shares)
        found += [(min(i, j), max(i, j), n) for i, j, n in zip(*(x.tolist() for x in pairs))]
    return sorted(found)


@pytest.mark.parametrize("first_only, shares", [(True, 1), (False, 1), (True, 3)])
@pytest.mark.parametrize("crowded", [1, 32])
def test_pairs_of_crowded_groups_match_brute_force(monkeypatch, crowded, first_only, shares):
    monkeypatch.setattr(set_join, "CROWDED", crowded)
    sets = _sets()
    expected = [(j, i, len(a & b)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                if 10 * len(a & b) > 3 * len(a | b) and not (first_only and min(a & b) < 5)]
    assert _found(sets, first_only, shares) == sorted(expected)


def test_sets_that_share_frequent_buckets_only_are_not_all_compared(monkeypatch):
    met, meetings = [], set_join._meetings

    def counted(ends):
        for i, j in meetings(ends):
            met.append(len(i))
            yield i, j

    monkeypatch.setattr(set_join, "_meetings", counted)
    rng = np.random.default_rng(7)
    sets = [{5, 6, 7, *rng.choice(np.arange(8, 400), 10, replace=False).tolist()} for _ in range(500)]
    _found(sets)
    assert sum(met) < len(sets) ** 2 // 2
