"""Citation forecasts against plain counts and against repeating the last year."""

import math
import random
from collections import Counter

import pytest

from citegraph.operators import forecast


def test_counts_and_no_look_ahead(spark):
    rng = random.Random(3)
    papers = [(f"p{i}", 2000 + i // 30) for i in range(240)] + [("undated", None)]
    years = dict(papers)
    edges = {(f"p{i}", f"p{int(i * rng.random() ** 2)}") for i in range(1, 240) for _ in range(5)}
    edges = sorted(e for e in edges | {("undated", "p1"), ("p200", "undated"), ("p7", "unknown"), ("unknown", "p7")} if e[0] != e[1])
    table = spark.createDataFrame(papers, "paper_id string, year int")
    found = {r.paper_id: r for r in forecast.forecast_citations(table, spark.createDataFrame(edges, "src string, dst string"), 2006).collect()}
    received = Counter((dst, years[src]) for src, dst in edges if years.get(src))
    assert sorted(found) == sorted(p for p, year in papers if year and year < 2006)
    for p, r in found.items():
        assert (r.cited_before, r.last_year, r.actual) == (sum(received[p, y] for y in range(2000, 2006)), received[p, 2005], received[p, 2006])
        assert r.expected >= 0

    # Citations made in the forecast year or later change no forecast.
    earlier = [e for e in edges if (years.get(e[0]) or 0) < 2006]
    again = forecast.forecast_citations(table.where("year < 2006"), spark.createDataFrame(earlier, "src string, dst string"), 2006).collect()
    assert {r.paper_id: r.expected for r in again} == pytest.approx({p: r.expected for p, r in found.items()})


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert forecast.forecast_citations(spark.createDataFrame([], "paper_id string, year int"), none).count() == 0
    papers = spark.createDataFrame([("a", 2001), ("b", 2002)], "paper_id string, year int")
    assert [tuple(r) for r in forecast.forecast_citations(papers, none).collect()] == [("a", 0, 0, 0, 0.0)]
