"""Year eras, metrics, citation parsing and sampling."""

import itertools
import math
import random

from pyspark.sql import functions as F

from citegraph.operators import clustering, sampling
from citegraph.operators.evaluation import binary_metrics, discovery_metrics, label_pairs


def _papers_with_years(spark, counts):
    rows = []
    for year, n in counts.items():
        rows += [(f"{year}-{i}", year) for i in range(n)]
    return spark.createDataFrame(rows, "paper_id string, year int")


def _sse(hist, groups):
    total = 0.0
    for g in groups:
        n = sum(hist[y] for y in g)
        mean = sum(y * hist[y] for y in g) / n
        total += sum(hist[y] * (y - mean) ** 2 for y in g)
    return total


def test_exact_split_is_the_best_contiguous_split(spark):
    rng = random.Random(2)
    hist = {y: rng.randint(1, 50) for y in range(1993, 2004)}
    eras = clustering.exact_year_split(sorted(hist.items()))
    years = sorted(hist)
    best = min(
        (_sse(hist, [years[:i], years[i:j], years[j:]]), i, j)
        for i, j in itertools.combinations(range(1, len(years)), 2)
    )
    groups = [[y for y in years if eras.era_of_year[y] == e] for e in range(3)]
    assert math.isclose(_sse(hist, groups), best[0])
    assert [len(groups[0]), len(groups[0]) + len(groups[1])] == [best[1], best[2]]


def test_kmeans_eras_are_a_stable_partition(spark):
    papers = _papers_with_years(spark, {1993: 5, 1994: 40, 1995: 7, 1998: 30, 1999: 2, 2002: 25, 2003: 9})
    out = clustering.year_clusters(papers).collect()
    centres = {}
    for r in out:
        centres.setdefault(r["era"], set()).add(r["centre"])
    assert sorted(centres) == [0, 1, 2] and all(len(c) == 1 for c in centres.values())
    means = {e: sum(r["year"] for r in out if r["era"] == e) / sum(1 for r in out if r["era"] == e) for e in centres}
    for r in out:
        own = abs(r["year"] - r["centre"])
        assert math.isclose(r["centre"], means[r["era"]])
        assert all(own <= abs(r["year"] - next(iter(c))) + 1e-9 for c in centres.values())
    assert [next(iter(centres[e])) for e in range(3)] == sorted(next(iter(centres[e])) for e in range(3))


def test_binary_and_weighted_f1(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    m = binary_metrics(df).first()
    assert (m["tp"], m["fn"], m["fp"], m["tn"]) == (3, 1, 2, 4)
    assert round(m["precision"], 6) == 0.6 and round(m["recall"], 6) == 0.75
    assert round(m["f1"], 6) == 0.666667 and round(m["weighted_f1"], 6) == 0.703030


def test_metrics_with_no_predictions_are_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 0)], "label int, prediction int")
    m = binary_metrics(df).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_double_counting_against_distinct_counting(spark):
    # A (1995) is similar to B (1996), C to D (both 2000); true edges B->A, C->D, E->A.
    as_reference = spark.createDataFrame(
        [("B", "A", 1), ("B", "A", 1), ("C", "D", 1), ("D", "C", 1)], "src string, dst string, label int"
    )
    edges = spark.createDataFrame([("B", "A"), ("C", "D"), ("E", "A")], "src string, dst string")
    counted = discovery_metrics(as_reference, edges, distinct=False).first()
    assert (counted["predicted"], counted["matched"]) == (4, 3)
    assert round(counted["f1"], 6) == 0.857143
    distinct = discovery_metrics(as_reference, edges, distinct=True).first()
    assert (distinct["predicted"], distinct["matched"], round(distinct["f1"], 6)) == (3, 2, 0.666667)


def test_labels_ignore_direction_and_keep_unknown_ids(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "zz"), ("c", "d")], "src string, dst string")
    edges = spark.createDataFrame([("b", "a"), ("b", "a"), ("zz", "a")], "src string, dst string")
    got = {(r["src"], r["dst"]): r["label"] for r in label_pairs(pairs, edges).collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1, ("a", "zz"): 1, ("c", "d"): 0}


def test_random_split_keeps_every_row_and_its_share(spark):
    n = 20000
    df = spark.createDataFrame([("a", "b", i % 2) for i in range(n)], "src string, dst string, label int")
    split = sampling.random_split(df, (0.7, 0.3), 18).checkpoint()
    assert split.count() == n
    for label in (0, 1):
        part = split.where(F.col("label") == label)
        k = part.count()
        train = part.where(F.col("split") == "train").count()
        assert abs(train - 0.7 * k) <= 4 * math.sqrt(0.21 * k)


def test_dense_index_is_contiguous(spark):
    df = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v")
    idx = sorted(r["i"] for r in sampling.dense_index(df, "i").collect())
    assert idx == list(range(1000))


def test_holdout_is_balanced_and_disjoint(spark):
    ids = [f"p{i}" for i in range(300)]
    papers = spark.createDataFrame([(p,) for p in ids], "paper_id string")
    rng = random.Random(4)
    edge_rows = {(rng.choice(ids), rng.choice(ids)) for _ in range(1500)}
    edges = spark.createDataFrame([(a, b, 1) for a, b in edge_rows], "src string, dst string, copies bigint")
    test, remaining = sampling.holdout_pairs(papers, edges, fraction=0.2, seed=3)
    rows = test.collect()
    keys = [(min(r["src"], r["dst"]), max(r["src"], r["dst"])) for r in rows]
    assert len(keys) == len(set(keys))
    positives = [r for r in rows if r["label"] == 1]
    negatives = [r for r in rows if r["label"] == 0]
    assert len(positives) == len(negatives) > 0
    linked = {(min(a, b), max(a, b)) for a, b in edge_rows if a != b}
    assert all((min(r["src"], r["dst"]), max(r["src"], r["dst"])) in linked for r in positives)
    assert all((min(r["src"], r["dst"]), max(r["src"], r["dst"])) not in linked for r in negatives)
    assert all(r["src"] != r["dst"] for r in rows)
    withheld = {(min(r["src"], r["dst"]), max(r["src"], r["dst"])) for r in positives}
    left = {(min(r["src"], r["dst"]), max(r["src"], r["dst"])) for r in remaining.collect()}
    assert not (withheld & left)
