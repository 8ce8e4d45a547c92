"""Mix documents to target shares of domains that only a classifier knows.

A classifier learnt from labelled texts gives each document a probability per domain. Every
document then gets a rate, how often it should occur, such that the expected tokens per domain meet
their targets. The rates start at one and change as little as possible, in the sense of least squares.
A document's rate follows from its probabilities and one price per domain, so no rates are stored
and only a few small vectors per pass go through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from citegraph.llm.columns import unused
from citegraph.llm.word_arrays import chunks, split_words
from citegraph.session import new_run_dir, write_table

FEATURES = 2048
TRAINING_ROWS = 8_000
FLAT = 1e-5
SLACK = 1e-8
DAMPINGS = [0, 1e-6, 1e-4, 1e-2, 1]
HALVINGS = 10


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Root of each hashed word's share per text, with a constant; and the number of words."""
    words = split_words(texts, fold_case=True, letters_only=True)
    n = words.per_text()
    slot = np.repeat(np.arange(len(n)), n) * FEATURES + (words.code >> np.uint64(53)).astype(np.int64)
    counts = np.bincount(slot, minlength=len(n) * FEATURES).reshape(len(n), FEATURES)
    x = np.sqrt(counts / np.maximum(n, 1)[:, None]).astype(np.float32)
    return np.concatenate([x, np.ones((len(n), 1), np.float32)], axis=1), n


def probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = x @ weights
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_classifier(labelled: DataFrame, domains: list[str], rows: int = TRAINING_ROWS) -> np.ndarray:
    """Softmax regression on about ``rows`` of the different labelled texts (``text`` and ``domain``), chosen by hash.

    Texts of other domains are left out. Without any text all domains are equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains)).select("text", F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).alias("domain"))
    different = known.select(F.xxhash64("text"), "domain").distinct().count()
    share = min(1.0, rows / max(different, 1))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                x, _ = features(chunk.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), chunk.column("domain")], ["x", "domain"])

    found = chosen.mapInArrow(describe, "x binary, domain bigint").toArrow()
    weights = np.zeros((FEATURES + 1, len(domains)), np.float32)
    if not found.num_rows:
        return weights
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(found.num_rows, -1)
    y = np.eye(len(domains), dtype=np.float32)[found["domain"].to_numpy() - 1]
    speed = np.zeros_like(weights)
    for _ in range(300):
        speed = 0.9 * speed + 0.3 * (x.T @ (y - probabilities(x, weights)) / len(x) - 1e-5 * weights)
        weights = weights + speed
    return weights


def rates(membership: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """The rate of each document by the prices of its domains; it never falls below zero."""
    return np.maximum(1 - membership @ prices, 0)


def fit_prices(members: DataFrame, targets: np.ndarray, most_passes: int = 200) -> np.ndarray:
    """A price per domain that brings expected tokens to ``targets`` (shares of all tokens), or as close as rates can.

    ``members`` has ``tokens`` and ``membership`` (packed doubles). The prices are the multipliers of a least-squares problem: the least change
    of rates plus the squared miss over SLACK. They minimise a convex function, whose gradient is what the shares still miss.
    Every pass tries the Newton step among the documents in use, with more or less damping, and each of these
    halved again and again, and keeps the lowest. It ends when the gradient vanishes.
    """
    size = len(targets)
    tried, lowest = np.zeros((1, size)), np.inf
    prices = tried[0]
    for _ in range(most_passes):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p = np.frombuffer(b"".join(batch.column("membership").to_pylist()), np.float64).reshape(-1, size)
                tokens, rate = batch.column("tokens").to_numpy().astype(float), rates(p, tried.T)
                pairs = (p[:, :, None] * p[:, None, :]).reshape(-1, size * size)
                values = np.concatenate([
                    [tokens.sum()], tokens @ rate**2, ((tokens[:, None] * rate).T @ p).ravel(),
                    ((tokens[:, None] * (rate > 0)).T @ pairs).ravel()])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["i", "value"])

        found = members.mapInArrow(sums, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").toArrow()
        values = found["value"].to_numpy()
        if not len(values) or not values[0]:
            return prices
        changes, shares, curves = np.split(values[1:] / values[0], [len(tried), len(tried) * (size + 1)])
        heights = changes / 2 + tried @ targets + SLACK / 2 * (tried**2).sum(axis=1)
        best = int(np.argmin(heights))
        if heights[best] >= lowest:
            return prices
        lowest, prices = heights[best], tried[best]
        gradient = shares.reshape(-1, size)[best] - targets - SLACK * prices
        if np.abs(gradient).sum() < FLAT:
            return prices
        curve = curves.reshape(-1, size, size)[best] + SLACK * np.eye(size)
        steps = [np.linalg.solve(curve + damping * np.eye(size), gradient) for damping in DAMPINGS]
        tried = np.array([prices + step / 2**k for step in steps for k in range(HALVINGS)])
    return prices


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], into: str = "rate") -> DataFrame:
    """Add to each document how often it should occur for the domains to reach their target shares.

    ``labelled`` has ``text`` and ``domain``; ``targets`` gives the share of all tokens per domain and is scaled to sum to one.
    Null and empty texts have no tokens and follow the probabilities of an empty text; equal
    texts get equal rates. A column called ``into`` is replaced.
    """
    spark = documents.sparkSession
    weights = train_classifier(labelled, list(targets))
    shares = np.array(list(targets.values()), float)
    shown = spark.sparkContext.broadcast(weights)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                x, n = features(chunk.column("text"))
                p = probabilities(x, shown.value).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(n), pa.array([r.tobytes() for r in p], pa.binary())], ["tokens", "membership"])

    members = write_table(documents.select("text").mapInArrow(describe, "tokens bigint, membership binary"), f"{new_run_dir(spark, 'mixing')}/members")
    prices = fit_prices(members, shares / shares.sum())
    kept = documents.drop(into)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                p = probabilities(features(chunk.column("text"))[0], shown.value).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(rates(p, prices))], [*chunk.schema.names, into])

    return kept.mapInArrow(rate, StructType([*kept.schema.fields, StructField(into, DoubleType())]))


def draw(rated: DataFrame, key: str = "doc_id", rate: str = "rate") -> DataFrame:
    """Repeat or leave out rows so that each occurs ``rate`` times on average; a hash of ``key`` decides on fractions."""
    chance = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    copies = (F.floor(rate) + (chance < F.col(rate) - F.floor(rate)).cast("int")).cast("int")
    copy = unused(rated, "copy")
    return rated.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).drop(copy, rate)
