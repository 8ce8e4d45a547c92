"""Toxicity of texts, from two language models of words.

One Kneser-Ney model is trained on toxic texts and one on ordinary ones. Both
back off to one distribution that they share, and this to how many different words come before a word.
Counts are discounted by what chance explains, so a rare expression speaks for neither. A text's score is a
logistic function of the difference of its log-likelihoods, normalised by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from citegraph.llm.word_arrays import chunks, signed, split_words
from citegraph.session import new_run_dir, write_table

BEFORE_BITS = 16
DISCOUNT = 0.75
NOISE = 3.0  # standard deviations by which a count must exceed its expectation
CALIBRATION_ROWS = 20_000


@dataclass
class ToxicityModel:
    """How much likelier toxic texts are to use a word, against words that both use alike.

    ``codes`` has the hashes of the words that one class uses more than chance explains, in order, and ``ratios`` their
    log-likelihood ratios; for all other words these are 0. ``weights`` turns the normalised sums into a score.
    """

    codes: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in toxic and ordinary texts, apart for the words before them (by a hash of few bits; 0 at the start of a text)."""
    for batch in batches:
        for chunk in chunks(batch):
            words = split_words(chunk.column("text"), fold_case=True, letters_only=True)
            before = np.concatenate([np.zeros(1, np.uint64), words.code[:-1] >> np.uint64(64 - BEFORE_BITS)])[: len(words.code)]
            starts = words.first[:-1]
            before[starts[starts < len(before)]] = 0
            toxic = np.repeat(chunk.column("toxic").to_numpy(), words.per_text()).astype(np.uint64)
            codes, word = np.unique(words.code, return_inverse=True)
            keys, counts = np.unique((word.astype(np.uint64) << np.uint64(BEFORE_BITS + 1)) + (before << np.uint64(1)) + toxic, return_counts=True)
            toxic = (keys & np.uint64(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [signed(codes[keys >> np.uint64(BEFORE_BITS + 1)]),
                 pa.array(((keys >> np.uint64(1)) & np.uint64((1 << BEFORE_BITS) - 1)).astype(np.int32)),
                 pa.array(counts * (1 - toxic)), pa.array(counts * toxic)],
                ["word", "before", "ordinary", "toxic"])


def _excess(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """What is left of the counts after a discount for chance."""
    return np.maximum(counts - DISCOUNT - expected - NOISE * np.sqrt(expected), 0)


def _word_ratios(per_word: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and log-likelihood ratios of the words that one class uses more than chance explains.

    ``per_word`` has, for every ``word``, its counts in ``ordinary`` and ``toxic`` texts and how many different words come ``before`` it.
    """
    both = F.col("ordinary") + F.col("toxic")
    row = per_word.agg(
        F.sum("ordinary"), F.sum("toxic"), F.sum(F.greatest(both - DISCOUNT, F.lit(0.0))), F.sum(F.col("before") + 0.5)).first()
    if row[0] is None:
        return np.zeros(0, np.uint64), np.zeros(0)
    size, kept, varied = np.maximum(np.array(row[:2], float), 1), row[2] / max(row[0] + row[1], 1), row[3]

    def above_chance(name: str, share: float) -> F.Column:
        return F.col(name) - DISCOUNT - both * share - NOISE * F.sqrt(both * share) > 0

    share = size / size.sum()
    found = per_word.where(above_chance("ordinary", share[0]) | above_chance("toxic", share[1])).orderBy("word").toArrow()
    counts = np.stack([found["ordinary"].to_numpy(), found["toxic"].to_numpy()], axis=1).astype(float)
    total = counts.sum(axis=1)
    # Both classes share one model: word counts that back off to the number of different words before.
    shared = np.maximum(total - DISCOUNT, 0) / size.sum() + (1 - kept) * (found["before"].to_numpy() + 0.5) / varied
    own = _excess(counts, total[:, None] * share) / size
    words = own + (1 - own.sum(axis=0)) * shared[:, None]
    ratios = np.log(words[:, 1] / words[:, 0]) - np.log((1 - own[:, 1].sum()) / (1 - own[:, 0].sum()))
    codes = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], ratios[order]


def _differences(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text: log-likelihood difference over the length, over its root, and a constant."""
    words = split_words(texts, fold_case=True, letters_only=True)
    own = np.zeros(len(words.code))
    if len(model.codes):
        at = np.minimum(np.searchsorted(model.codes, words.code), len(model.codes) - 1)
        own = np.where(model.codes[at] == words.code, model.ratios[at], 0.0)
    ratio = np.concatenate([[0.0], np.cumsum(own)])
    total = ratio[words.first[1:]] - ratio[words.first[:-1]]
    n = np.maximum(words.per_text(), 1)
    return np.stack([total / n, total / np.sqrt(n), np.ones(len(n))], axis=1)


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    scale = np.maximum(features.std(axis=0), 1e-9)
    scale[-1] = 1.0
    x, w = features / scale, np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w / scale


def train(labelled: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1; rows with another value are left out).

    Equal texts with equal labels count once. Four fifths of the texts, chosen by hash, are counted. The rest set the weights
    of the score, at most about ``calibration_rows`` of them. Without any
    labelled text every score is 0.5.
    """
    spark = labelled.sparkSession
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    known = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    known = known.dropDuplicates()
    pairs = known.where(part != 0).mapInArrow(_pairs, "word bigint, before int, ordinary bigint, toxic bigint").groupBy("word", "before")
    per_word = write_table(
        pairs.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"), F.count("*").alias("before")),
        f"{new_run_dir(spark, 'toxicity')}/words")
    model = ToxicityModel(*_word_ratios(per_word), np.zeros(3))
    held = known.where(part == 0)
    share = min(1.0, calibration_rows / max(held.count(), 1))
    chosen = held.where(F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(1_000_000)) < share * 1_000_000)
    shown = spark.sparkContext.broadcast(vars(model))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                x = _differences(chunk.column("text"), ToxicityModel(**shown.value))
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), chunk.column("toxic")], ["a", "b", "toxic"])

    rows = chosen.select("text", "toxic").mapInArrow(measure, "a double, b double, toxic int").toArrow()
    if rows.num_rows:
        x = np.stack([rows["a"].to_numpy(), rows["b"].to_numpy(), np.ones(rows.num_rows)], axis=1)
        model.weights = _fit_weights(x, rows["toxic"].to_numpy())
    return model


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; null counts as empty.

    Rows are scored one by one, so repeated rows get equal scores. A column called ``into`` is replaced.
    """
    kept = documents.drop(into)
    shown = documents.sparkSession.sparkContext.broadcast(vars(model))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text):
                x = _differences(chunk.column(text), ToxicityModel(**shown.value)) @ shown.value["weights"]
                rated = pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))))
                yield pa.RecordBatch.from_arrays([*chunk.columns, rated], [*chunk.schema.names, into])

    return kept.mapInArrow(rate, StructType([*kept.schema.fields, StructField(into, DoubleType())]))
