"""Forecasts of the citations that papers will receive."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.operators.skew import join_on_hot_keys
from citegraph.session import new_run_dir, write_table

LEARN_FROM_YEARS = 3
FEW = 5  # citations a year up to which a paper follows a line of its own
SIGNALS = ["last", "earlier", "yearly", "few_last", "few_earlier", "few_yearly", "youth"]


def citations_by_year(papers: DataFrame, edges: DataFrame) -> DataFrame:
    """``paper_id, year, cited``: for every paper with a year, the citations that it received from other papers in each year (a map).

    A citation counts in the year of the citing paper. What is grouped per paper is one partial count per
    year and task, however often a landmark paper is cited.
    """
    known = papers.groupBy("paper_id").agg(F.min("year").alias("year"))
    dated = join_on_hot_keys(edges, known.where("year is not null").toDF("src", "cited_in"), "src")
    counts = dated.groupBy(F.col("dst").alias("paper_id"), "cited_in").agg(F.count(F.lit(1)).alias("n"))
    cited = counts.groupBy("paper_id").agg(F.map_from_entries(F.collect_list(F.struct("cited_in", "n"))).alias("cited"))
    return known.where("year is not null").join(cited, "paper_id", "left").select(
        "paper_id", "year", F.coalesce("cited", F.create_map().cast("map<int,bigint>")).alias("cited"))


def _in_year(year: int) -> Column:
    return F.coalesce(F.try_element_at("cited", F.lit(year)), F.lit(0).cast("bigint"))


def as_of(history: DataFrame, year: int) -> DataFrame:
    """What was known of each older paper when ``year`` began, and as ``actual`` what that year brought."""
    before = F.aggregate(F.map_entries("cited"), F.lit(0).cast("bigint"), lambda total, e: total + F.when(e["key"] < year, e["value"]).otherwise(0))
    age = F.lit(year) - F.col("year")
    seen = history.where(F.col("year") < year).select(
        "paper_id", before.alias("cited_before"), _in_year(year - 1).alias("last_year"), _in_year(year).alias("actual"),
        _in_year(year - 2).alias("__earlier"), age.alias("__age"))
    yearly = {"last": F.col("last_year"), "earlier": F.col("__earlier"), "yearly": F.col("cited_before") / F.col("__age")}
    return seen.select(
        "paper_id", "cited_before", "last_year", "actual", *(c.cast("double").alias(name) for name, c in yearly.items()),
        *(F.least(c.cast("double"), F.lit(float(FEW))).alias(f"few_{name}") for name, c in yearly.items()), (1 / F.col("__age")).alias("youth"))


def forecast_citations(papers: DataFrame, edges: DataFrame, year: int | None = None) -> DataFrame:
    """Citations that every paper older than ``year`` (default: the latest one in ``papers``) will receive in it.

    Returns ``paper_id, cited_before, last_year, actual, expected``. A linear model, with a bend where papers are
    cited more than a few times a year, learns from the three years before. Each of them is forecast from what was known
    when it began, so nothing of ``year`` itself or later has a part in it. Where no paper is old enough to
    learn from, ``expected`` repeats ``last_year``. Papers without a year are left out.
    """
    if year is None:
        year = papers.agg(F.max("year")).first()[0] or 0
    history = write_table(citations_by_year(papers, edges), f"{new_run_dir(papers.sparkSession, 'forecast_citations')}/history")
    past = reduce(DataFrame.union, [as_of(history, year - back) for back in range(1, LEARN_FROM_YEARS + 1)])
    now, output = as_of(history, year), ["paper_id", "cited_before", "last_year", "actual"]
    if past.isEmpty():
        return now.select(*output, F.col("last_year").cast("double").alias("expected"))
    signals = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
    model = LinearRegression(featuresCol="signals", labelCol="actual", predictionCol="__forecast", regParam=1e-6).fit(
        signals.transform(past))
    return model.transform(signals.transform(now)).select(*output, F.greatest("__forecast", F.lit(0.0)).alias("expected"))
