"""Citation network operators against exact solutions and plain counts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from citegraph.operators import sampling


def made_up_citations(papers: int = 60, seed: int = 4) -> list[tuple[str, str]]:
    """Random citations with a landmark, a review that cites everything, a cycle, and papers that cite nothing."""
    rng = random.Random(seed)
    edges = {(f"p{i}", f"p{rng.randrange(i)}") for i in range(1, papers) for _ in range(rng.randrange(4))}
    edges |= {(f"p{i}", "p3") for i in range(4, papers, 2)} | {("review", f"p{i}") for i in range(papers)}
    return sorted(edges | {("p1", "p2"), ("p2", "p1"), ("p2", "p0"), ("x", "y"), ("y", "x")})


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string").repartition(3)


@pytest.fixture(scope="module")
def late_papers(spark):
    rows = [(f"p{i:02}", 1990 + i // 8) for i in range(60)]  # the last two years have 12 papers
    return spark.createDataFrame(rows, "paper_id string, year int"), {p for p, y in rows if y >= 1996}


def test_late_pairs_are_drawn_uniformly(spark, late_papers):
    papers, late = late_papers
    cited = [(f"p{i:02}", f"p{j:02}") for i in range(60) for j in range(60) if i != j and (7 * i + 11 * j) % 17 == 0]
    cited += [(cited[0][1], cited[0][0]), ("p59", "gone"), ("p59", "p59")]
    train = spark.createDataFrame([("p01", "p02", 1), ("p01", "p02", 1), ("p59", "p01", 0), ("p01", "gone", 0)], "src string, dst string, label int")
    linked = {frozenset(e) for e in cited}
    free = [{a, b} for a, b in combinations(sorted(f"p{i:02}" for i in range(60)), 2) if {a, b} & late and frozenset((a, b)) not in linked]
    both = sum(pair <= late for pair in free) / len(free)
    for seed in range(3):
        test, training = sampling.holdout_by_year(papers, frame(spark, cited), train, seed=seed)
        rows = [tuple(r) for r in test.collect()]
        positives, negatives = ({r[:2] for r in rows if r[2] == label} for label in (1, 0))
        expected = {e for e in cited if e[0] in late and e[1] != "gone" and e[0] != e[1]}
        assert positives == {e for e in expected if e[::-1] not in expected or e[0] < e[1]}
        assert len(rows) == len({frozenset(r[:2]) for r in rows}) and len(negatives) == len(positives)
        assert all(a in late and {a, b} in free for a, b in negatives)
        n = len(negatives)
        assert abs(sum(b in late for _, b in negatives) - n * both) <= 4 * math.sqrt(n * both * (1 - both)) + 1
        assert [tuple(r) for r in training.collect()] == [("p01", "p02", 1)] * 2


def test_all_pairs_are_taken_if_there_are_too_few(spark):
    papers = spark.createDataFrame([("a", 2000), ("b", 2000), ("c", 2000), ("d", 2000)], "paper_id string, year int")
    cited = frame(spark, [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c")])
    test, _ = sampling.holdout_by_year(papers, cited, spark.createDataFrame([], "src string, dst string, label int"))
    assert {frozenset(r[:2]) for r in test.where("label = 0").collect()} == {frozenset("bd"), frozenset("cd")}


def test_running_total_counts_what_comes_before(spark):
    rows = [(i * 37 % 101, i) for i in range(101)]
    df = spark.createDataFrame(rows, "place long, n long").repartition(4).orderBy("place")
    found = {r.place: r.before for r in sampling.running_total(df, df["place"], "n", "before").collect()}
    assert found == {place: sum(n for other, n in rows if other < place) for place, _ in rows}
