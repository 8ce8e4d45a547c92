"""Publication eras: clustering papers on their year alone.

Clustering one integer per paper only needs the year histogram, one row per
distinct year, which a grouped count builds map-side. Only that histogram
reaches the driver. The chosen eras come back as a ``CASE`` expression over
the year column, so assigning every paper its era is a projection with no
join and no shuffle.

* :func:`exact_year_split` is the least-squared-error split of the years
  into ``k`` runs of consecutive years (the optimum 3-means on year seeks);
* :func:`kmeans_year_split` runs MLlib ``KMeans`` on the weighted histogram
  (the same objective as clustering every paper) and polishes the result to
  a stable partition: every centre is the mean of its papers and every year
  sits with its nearest centre.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class YearEras:
    """Era of every distinct year, numbered by ascending centre."""

    era_of_year: dict[int, int]
    centres: list[float]

    def era(self, year: Column) -> Column:
        expr = None
        for y, e in sorted(self.era_of_year.items()):
            expr = F.when(year == y, F.lit(e)) if expr is None else expr.when(year == y, F.lit(e))
        return expr if expr is not None else F.lit(None).cast("int")

    def centre(self, year: Column) -> Column:
        expr = None
        for y, e in sorted(self.era_of_year.items()):
            c = F.lit(float(self.centres[e]))
            expr = F.when(year == y, c) if expr is None else expr.when(year == y, c)
        return expr if expr is not None else F.lit(None).cast("double")


def year_histogram(papers: DataFrame) -> list[tuple[int, int]]:
    """``(year, papers)`` per distinct non-null year, sorted by year."""
    rows = papers.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n")
    ).collect()
    return sorted((int(r["year"]), int(r["n"])) for r in rows)


def _group_sse(hist: list[tuple[int, int]]) -> Fraction:
    n = sum(c for _, c in hist)
    s = sum(y * c for y, c in hist)
    ss = sum(y * y * c for y, c in hist)
    return Fraction(ss) - Fraction(s * s, n)


def _eras_from_groups(groups: list[list[tuple[int, int]]]) -> YearEras:
    era_of_year: dict[int, int] = {}
    centres: list[float] = []
    for e, group in enumerate(groups):
        n = sum(c for _, c in group)
        centres.append(float(Fraction(sum(y * c for y, c in group), n)))
        for y, _ in group:
            era_of_year[y] = e
    return YearEras(era_of_year, centres)


def exact_year_split(hist: list[tuple[int, int]], k: int = 3) -> YearEras:
    """Least-squared-error split of the sorted years into ``k`` consecutive runs.

    Exact rational arithmetic; on a tie the split with the earliest first
    cut wins, then the earliest second cut, and so on. With fewer distinct
    years than ``k`` every year is its own era.
    """
    d = len(hist)
    if d == 0:
        return YearEras({}, [])
    if d <= k:
        return _eras_from_groups([[h] for h in hist])
    best = None
    best_cuts = None
    for cuts in combinations(range(1, d), k - 1):
        bounds = (0, *cuts, d)
        sse = sum(_group_sse(hist[bounds[i]:bounds[i + 1]]) for i in range(k))
        if best is None or sse < best:
            best, best_cuts = sse, cuts
    bounds = (0, *best_cuts, d)
    return _eras_from_groups([hist[bounds[i]:bounds[i + 1]] for i in range(k)])


def _stable_assignment(hist: list[tuple[int, int]], centres: list[float]) -> YearEras:
    """Lloyd rounds on the histogram until no year changes its centre."""
    centres = sorted(centres)
    while True:
        groups: dict[int, list[tuple[int, int]]] = {}
        for y, c in hist:
            nearest = min(range(len(centres)), key=lambda i: (abs(y - centres[i]), i))
            groups.setdefault(nearest, []).append((y, c))
        ordered = [groups[i] for i in sorted(groups)]
        eras = _eras_from_groups(ordered)
        if eras.centres == centres:
            return eras
        centres = eras.centres


def kmeans_year_split(papers: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20) -> YearEras:
    """MLlib k-means on the year, fitted on the weighted year histogram."""
    hist_df = papers.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    hist = year_histogram(papers)
    if len(hist) <= k:
        return exact_year_split(hist, k)
    features = VectorAssembler(inputCols=["year"], outputCol="features").transform(
        hist_df.withColumn("year", F.col("year").cast("double"))
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight").fit(features)
    centres = [float(c[0]) for c in model.clusterCenters()]
    eras = _stable_assignment(hist, centres)
    if len(eras.centres) < k:
        return exact_year_split(hist, k)
    return eras


def assign_eras(papers: DataFrame, eras: YearEras) -> DataFrame:
    """``paper_id, year, era, centre`` for every paper."""
    return papers.select(
        "paper_id", "year", eras.era(F.col("year")).alias("era"), eras.centre(F.col("year")).alias("centre")
    )


def year_clusters_exact(papers: DataFrame, k: int = 3) -> DataFrame:
    return assign_eras(papers, exact_year_split(year_histogram(papers), k))


def year_clusters(papers: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20) -> DataFrame:
    return assign_eras(papers, kmeans_year_split(papers, k, seed, max_iter))
