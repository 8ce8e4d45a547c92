"""Similarity joins against brute force, with hot groups and block splitting."""

import itertools
import random

import pytest

from citegraph.operators import similarity
from citegraph.operators.skew import join_on_hot_keys, pairs_within_groups
from citegraph.sources import tables


def _brute_force(sets, cut_num=3, cut_den=10):
    out = {}
    for (pa, a), (pb, b) in itertools.combinations(sorted(sets.items()), 2):
        shared = len(set(a) & set(b))
        union = len(set(a) | set(b))
        if cut_den * shared > cut_num * union:
            out[(min(pa, pb), max(pa, pb))] = (shared, union)
    return out


def _random_sets(seed=3, n=300):
    rng = random.Random(seed)
    sets = {}
    for i in range(n):
        if i < 60:
            # A hot group of identical sets and a second one of near copies.
            sets[f"p{i:04d}"] = [1, 2, 3]
        elif i < 90:
            sets[f"p{i:04d}"] = sorted({4, 5, 6, 7, rng.randrange(8, 12)})
        else:
            size = rng.randint(1, 9)
            sets[f"p{i:04d}"] = sorted(rng.sample(range(40), size))
    return sets


def _sets_df(spark, sets):
    rows = [(pid, 2000, b) for pid, b in sets.items()]
    return spark.createDataFrame(rows, "paper_id string, year int, buckets array<int>")


def _as_dict(rows):
    return {(r["paper_a"], r["paper_b"]): (r["shared"], r["union_size"]) for r in rows}


def test_exact_join_matches_brute_force_with_small_blocks(spark):
    sets = _random_sets()
    df = _sets_df(spark, sets)
    # Tiny blocks force hot groups through the block-pair split.
    got = similarity.similar_paper_pairs(df, block_rows=7).collect()
    assert len(got) == len({(r["paper_a"], r["paper_b"]) for r in got})
    assert all(r["paper_a"] < r["paper_b"] for r in got)
    assert _as_dict(got) == _brute_force(sets)


def test_distance_boundary_is_excluded(spark):
    sets = {"a": list(range(0, 7)), "b": list(range(4, 10)), "c": list(range(0, 6))}
    got = _as_dict(similarity.similar_paper_pairs(_sets_df(spark, sets)).collect())
    # a-b share 3 of 10 (distance exactly 0.7); a-c share 6 of 7.
    assert got == {("a", "c"): (6, 7)}


def test_minhash_join_returns_only_true_pairs_and_nearly_all(spark):
    sets = _random_sets(seed=5)
    truth = _brute_force(sets)
    got = _as_dict(similarity.similar_paper_pairs_minhash(_sets_df(spark, sets), block_rows=11).collect())
    assert set(got) <= set(truth)
    assert all(got[k] == truth[k] for k in got)
    assert len(got) >= 0.999 * len(truth)


def test_signatures_are_equal_for_equal_sets(spark):
    df = spark.createDataFrame([([1, 5, 9],), ([1, 5, 9],), ([2],)], "buckets array<int>")
    sigs = [r["signature"] for r in similarity.minhash_signatures(df, 45, 1).collect()]
    assert len(sigs[0]) == 45 and sigs[0] == sigs[1] and sigs[0] != sigs[2]


def test_pairs_within_groups_matches_all_pairs(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 8 + ["k1", "k2", "k3"]), f"r{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "key string, item string")
    got = {(r["a_item"], r["b_item"]) for r in pairs_within_groups(df, "key", "item", block_rows=9).collect()}
    expected = set()
    for (k1, i1), (k2, i2) in itertools.combinations(rows, 2):
        if k1 == k2:
            expected.add((min(i1, i2), max(i1, i2)))
    assert got == expected


def test_hot_key_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [("landmark" if i % 3 else f"k{i % 17}", i) for i in range(600)] + [(None, -1)], "key string, v int"
    )
    keyed = spark.createDataFrame([("landmark", "L")] + [(f"k{i}", f"K{i}") for i in range(17)],
                                  "key string, attr string")
    split = join_on_hot_keys(big, keyed, "key", share=0.01)
    plain = big.join(keyed, "key")
    assert sorted(split.collect()) == sorted(plain.select(*split.columns).collect())
    assert "BroadcastHashJoin" in split._jdf.queryExecution().executedPlan().toString()


def test_exact_join_has_no_cartesian_product(spark):
    df = _sets_df(spark, _random_sets())
    plan = similarity.similar_paper_pairs(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_key_left_join_keeps_unmatched_and_null_keys(spark):
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("gone", 2), (None, 3)],
                                "key string, v int")
    keyed = spark.createDataFrame([("hot", True), ("cold", True)], "key string, known boolean")
    split = join_on_hot_keys(big, keyed, "key", share=0.01, how="left")
    plain = big.join(keyed, "key", "left")
    assert sorted(split.collect(), key=str) == sorted(plain.select(*split.columns).collect(), key=str)


def test_title_work_reads_only_the_columns_it_needs(spark, data_root):
    from citegraph.operators import tfidf
    from citegraph.sources import tables

    papers = tables.papers(spark, str(data_root / "sf0.001"))
    counts = tfidf.term_count_vectors(papers, ["title_all_words"], ("year",))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<paper_id:string,year:int,title:string>" in plan


@pytest.mark.parametrize("join", [similarity.similar_paper_pairs, similarity.similar_paper_pairs_minhash])
def test_joins_find_each_pair_once_when_groups_are_dealt_into_shares(spark, monkeypatch, join):
    monkeypatch.setattr(similarity, "SHARE_SETS", 60)
    sets = _random_sets(seed=8)
    got = join(_sets_df(spark, sets), block_rows=11).collect()
    assert len(got) == len(_as_dict(got)) and _as_dict(got) == _brute_force(sets)


def test_bucket_arrays_travel_with_pairs_of_repeated_sets_only(spark):
    rows = [("a", 2000, [1, 2, 3], False), ("b", 2001, [1, 2, 4], False), ("c", 2002, [7, 8, 9], True), ("d", 2003, [7, 8, 10], False)]
    sets = spark.createDataFrame(rows, "paper_id string, year int, buckets array<int>, several boolean")
    for pairs in (similarity.distinct_set_pairs_prefix(sets), similarity.distinct_set_pairs_minhash(sets)):
        found = {frozenset((r["a_paper_id"], r["b_paper_id"])): {tuple(x) for x in (r["a_buckets"], r["b_buckets"]) if x} for r in pairs.collect()}
        assert found == {frozenset("ab"): set(), frozenset("cd"): {(7, 8, 9), (7, 8, 10)}}


def test_very_long_titles_are_compared_too(spark):
    rng = random.Random(2)
    sets = {f"p{i}": sorted(rng.sample(range(900), size)) for i, size in enumerate([880, 700, 500, 300, 280, 250, 90, 60, 30, 5])}
    sets["q"] = sets["p6"][:40]
    for join in (similarity.similar_paper_pairs, similarity.similar_paper_pairs_minhash):
        assert _as_dict(join(_sets_df(spark, sets)).collect()) == _brute_force(sets)


def test_title_sets_are_found_without_weighing_their_words(spark, capsys):
    titles = ["on quark mass", "on lattice gauge", "on"]
    papers = spark.createDataFrame([(str(i), 1999, t, None, None, None) for i, t in enumerate(titles)], tables.PAPERS_SCHEMA)
    sets = similarity.title_bucket_sets(papers)
    # All titles have "on", so it tells nothing and the third paper has no set.
    assert {r["paper_id"]: len(r["buckets"]) for r in sets.collect()} == {"0": 2, "1": 2}
    sets.explain()
    assert "map_from_arrays" not in capsys.readouterr().out
