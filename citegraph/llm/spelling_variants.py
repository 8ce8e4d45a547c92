"""Group the spelling variants of words: each word points to the far more frequent one that is a single edit away.

Two words are one inserted, deleted or replaced character apart exactly if their common beginning and their common
end together reach the longer length minus one. One of the two then covers half the word, so words only
meet others with the same first or the same last half. There they are laid out as matrices of
code points, padded to one width, and compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.word_arrays import Words, chunks, hash_spans, text_bytes
from citegraph.session import new_run_dir, write_table

BLOCK = 4096  # words with one half that are compared in one task
BUCKET = 1 << 17  # rows per task
TILE = 128
TILE_CELLS = 4 << 20


def letter_runs(texts: pa.Array) -> Words:
    """Runs of the letters A to Z and of U+00C0 to U+00FF, with only A to Z in lower case."""
    text, bounds = text_bytes(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    text = lower[text]
    letter = np.zeros(256, bool)
    letter[[*range(97, 123), 0xC3]] = True
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = letter[text]
    inside[2:-1] |= text[:-1] == 0xC3  # the second byte of U+00C0 to U+00FF
    cut = np.zeros(len(text) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(text, start, end, np.searchsorted(start, bounds), hash_spans(text, start, end))


def strings(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Byte spans as an Arrow column."""
    ends = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text[at])).cast(pa.string())


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in the whole ``text`` of all rows: ``word`` and ``n``. Null has no words.

    Two words in a few megabytes of text are confused if their 64-bit hashes agree.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = letter_runs(chunk.column("text"))
                _, at, n = np.unique(words.code, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([strings(words.text, words.start[at], words.end[at]), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[str], width: int, from_end: bool) -> np.ndarray:
    """A row of code points per word, padded with zeros, read forwards or backwards."""
    words = [w[::-1] for w in words] if from_end else words
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` and every row of ``b``."""
    same = a[:, None, :] == b[None, :, :]
    return np.where(same.all(axis=2), a.shape[1], same.argmin(axis=2))


def near_pairs(words: list[str], block: np.ndarray, length: int, last_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that are one edit apart, the longer with ``length`` characters, and that share the half in question.

    ``words`` have ``length`` characters or one less, and are all different. Pairs that share both halves belong to the first.
    If ``block`` has two values, only words of different blocks are compared.
    """
    forwards, backwards = _matrix(words, length, False), _matrix(words, length, True)
    order = np.lexsort((backwards if last_half else forwards).T[::-1])
    forwards, backwards, block = forwards[order], backwards[order], block[order]
    size, half, both = np.count_nonzero(forwards, axis=1), length // 2, len(np.unique(block)) > 1
    rows = max(1, min(TILE, int((TILE_CELLS / length) ** 0.5)))
    shared = (backwards if last_half else forwards)[:, :half]
    found = []
    for i in range(0, len(words), rows):
        a = slice(i, i + rows)
        for j in range(i, len(words), rows):
            b = slice(j, j + rows)
            if j > i and (shared[min(i + rows, len(words)) - 1] != shared[j]).any():
                break  # in this order no later word shares its half either
            start, end = _common(forwards[a], forwards[b]), _common(backwards[a], backwards[b])
            near = (start + end >= length - 1) & (np.maximum(size[a][:, None], size[b]) == length)
            near &= (end >= half) & (start < half) if last_half else start >= half
            near &= (block[a][:, None] != block[b]) if both else True
            x, y = np.nonzero(near)
            later = x + i < y + j
            found.append((order[x[later] + i], order[y[later] + j]))
    return tuple(np.concatenate(f) for f in zip(*found))


def _compare(table: pa.Table) -> pa.Table:
    """For each word of a bucket: how many near words it meets here, and the most frequent of them."""
    words, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("length", "last_half", "low", "high")])
    order = np.lexsort(keys)
    edges = np.flatnonzero(np.any(keys[:, order[1:]] != keys[:, order[:-1]], axis=0)) + 1
    results = []
    for rows in np.split(order, edges):
        length, last_half, low, high = keys[:, rows[0]]
        block = table["block"].to_numpy()[rows]
        if len(rows) < 2 or low != high and len(np.unique(block)) < 2:
            continue
        rows = rows[np.argsort(words[rows], kind="stable")]
        a, b = near_pairs(words[rows].tolist(), table["block"].to_numpy()[rows], int(length), bool(last_half))
        own, other = np.concatenate([a, b]), np.concatenate([b, a])
        best = np.lexsort((other, -n[rows][other], own))
        own, first, near = np.unique(own[best], return_index=True, return_counts=True)
        results.append((rows[own], near, rows[other[best[first]]]))
    own, near, form = (np.concatenate(r) for r in zip(*results)) if results else [np.zeros(0, np.int64)] * 3
    return pa.table({"word": pa.array(words[own], pa.string()), "near": near, "form": pa.array(words[form], pa.string()), "form_n": n[form]})


def nearest_forms(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (``word`` and ``n``, no word twice) that has near words: their number ``n_near``, and the most frequent
    of them as ``form`` with its ``form_n``; of equally frequent ones the first in code-point order."""
    m, half = F.length("word"), lambda length: (length / 2).cast("int")
    ends = [F.struct(length.alias("length"), F.lit(last).alias("last_half"),
                     (F.right if last else F.left)(F.col("word"), half(length)).alias("half")) for length in (m, m + 1) for last in (False, True)]
    placed = words.select("word", "n", F.explode(F.array(*ends)).alias("end")).select("word", "n", "end.length", "end.last_half", F.xxhash64("end").alias("key"))
    # A half that very many words share is cut into blocks; every pair of blocks is compared on its own.
    large = placed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    cut = placed.join(large, "key", "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cut = cut.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    buckets = ceil(4 * words.count() / BUCKET) or 1
    bucket = F.pmod(F.xxhash64("key", "low", "high"), F.when(F.col("blocks").isNull(), buckets).otherwise(F.lit(1 << 62)))
    met = cut.select(bucket.alias("bucket"), "word", "n", "length", "last_half", "block", "low", "high").groupBy("bucket").applyInArrow(
        _compare, "word string, near bigint, form string, form_n bigint")
    best = met.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """Where each ``word`` ends up by following ``root`` from word to word; each pass doubles the steps taken."""
    links, passes = write_table(links, f"{folder}/0"), 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = links.join(further, "root", "left")
        passes += 1
        moved = write_table(followed.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/{passes}")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def group_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words of at least ``least_length`` characters that occur at least ``least_count`` times in ``text``, and what they are variants of.

    ``form`` is the most frequent near word (the first in code-point order, if several are) if it occurs at least ``times`` as often as the
    word, else null; ``root`` is the last word on the way from form to form, the word itself if it has no form. Also returns ``n``, the
    occurrences of the word, ``n_near``, how many words are near it, and ``form_n``, the occurrences of its form. Tables without such words give no rows.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    folder = new_run_dir(documents.sparkSession, "spelling_variants")
    counted = count_words(documents).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = write_table(counted, f"{folder}/words")
    forms = words.join(nearest_forms(words), "word", "left")
    often = F.col("form_n") >= times * F.col("n")
    forms = write_table(forms.select(
        "word", F.when(often, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("form_n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
