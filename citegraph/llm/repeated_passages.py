"""Removal of passages that an earlier document already has.

A window is a run of a few words. Its minimiser is the smallest hash of the short
runs within it; neighbouring windows mostly share it, and equal windows always do.
Windows with one minimiser travel together, packed into a string of codes, to the bucket
that the minimiser names, where sorting finds all that occur in more than one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.word_arrays import Words, chunks, hash_runs, mix, split_words
from citegraph.session import new_run_dir, write_table

SEED_WORDS = 3
RANGE_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20


def text_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window within a text: position of its first word, its text, and its code."""
    owner = np.repeat(np.arange(len(words.first) - 1), words.per_text())
    code = hash_runs(words.code, size)
    at = np.flatnonzero(words.first[1:][owner[: len(code)]] - np.arange(len(code)) >= size)
    return at, owner[at], code[at]


def minimisers(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """The smallest hash of SEED_WORDS words (or of all, if fewer) in each window that starts ``at``."""
    seed = min(SEED_WORDS, size)
    runs = mix(hash_runs(words.code, seed))
    least = runs[: max(len(words.code) - size + 1, 0)].copy()
    for shift in range(1, size - seed + 1):
        np.minimum(least, runs[shift : shift + len(least)], out=least)
    return least[at]


def _ranges(documents: DataFrame, parts: int) -> np.ndarray:
    """Ids that cut the documents into ``parts`` ranges of about equal size."""
    if parts < 2:
        return np.zeros(0, np.int64)
    shares = [i / parts for i in range(1, parts)]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0]
    return np.unique(np.array(cuts or [], np.int64))


def _pack(size: int, cuts: np.ndarray, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = split_words(chunk.column("text"))
                at, text, code = text_windows(words, size)
                bucket = minimisers(words, at, size) % np.uint64(buckets)
                part = np.searchsorted(cuts, chunk.column("doc_id").to_numpy(), side="right")[text]
                order = np.lexsort((code, bucket, part))
                part, bucket, code = part[order], bucket[order].astype(np.int64), code[order]
                edge = np.concatenate([[True], (part[1:] != part[:-1]) | (bucket[1:] != bucket[:-1])])[: len(code)]
                new = edge | np.concatenate([[True], code[1:] != code[:-1]])[: len(code)]
                part, bucket, code = part[new], bucket[new], code[new]
                starts = np.flatnonzero(edge[new])
                packed = [code[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(code)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[starts], pa.int64()), pa.array(part[starts], pa.int64()), pa.array(packed, pa.binary())],
                    ["bucket", "part", "codes"])

    return pack


def _seen_before(table: pa.Table) -> pa.Table:
    """For each range of documents, the codes that an earlier range has too."""
    packed = table["codes"].to_pylist()
    code = np.frombuffer(b"".join(packed), np.uint64)
    part = np.repeat(table["part"].to_numpy(), [len(p) // 8 for p in packed])
    order = np.lexsort((part, code))
    code, part = code[order], part[order]
    new = np.concatenate([[True], code[1:] != code[:-1]])[: len(code)]
    first = part[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = part > first
    code, part = code[again], part[again]
    order = np.argsort(part, kind="stable")
    code, part = code[order], part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
    return pa.table({"part": pa.array(part[starts], pa.int64()), "codes": pa.array(
        [np.unique(code[a:b]).tobytes() for a, b in zip(starts, [*starts[1:], len(code)])], pa.binary())})


def _cut_out(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut_out(documents: pa.Table, seen: pa.Table) -> pa.Table:
        words = split_words(documents["text"].combine_chunks())
        at, text, code = text_windows(words, size)
        ids = documents["doc_id"].fill_null(0).to_numpy()[text]
        earlier = np.unique(np.frombuffer(b"".join(seen["codes"].to_pylist()), np.uint64))
        order = np.lexsort((ids, code))
        new = np.concatenate([[True], code[order][1:] != code[order][:-1]])[: len(code)]
        least = np.zeros(len(code), np.int64)
        least[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        has_id = documents["doc_id"].is_valid().to_numpy()[text]
        again = at[has_id & ((ids > least) | np.isin(code, earlier))]
        change = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(change, again, 1)
        np.add.at(change, again + size, -1)
        kept = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[words.first]
        data, start, end = words.text.tobytes(), words.start[kept].tolist(), words.end[kept].tolist()
        texts = [b" ".join([data[start[i] : end[i]] for i in range(a, b)]) for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
        return pa.table({
            "doc_id": documents["doc_id"], "n_words": words.per_text(), "n_removed": words.per_text() - np.diff(left),
            "kept": pa.array(texts, pa.binary()).cast(pa.string())})

    return cut_out


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Take out every word in a run of ``window`` words that a document with a smaller id has too.

    Reads ``doc_id`` (long) and ``text``, whole. Returns per row ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space. All runs are judged on the texts as given. Null and empty texts have no
    words. Rows that share an id are never earlier than each other; rows with a null id are left
    whole and take nothing from others.

    Documents are cut into ranges of ids, so that a run's range tells where it came first. A
    frequent run counts once per few megabytes of text before it travels.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts, buckets = ceil(total / RANGE_BYTES) or 1, ceil(total / BUCKET_BYTES) or 1
    cuts = _ranges(texts, parts)

    packed = texts.where("doc_id is not null").mapInArrow(_pack(window, cuts, buckets), "bucket bigint, part bigint, codes binary")
    seen = write_table(
        packed.groupBy("bucket").applyInArrow(_seen_before, "part bigint, codes binary"), f"{new_run_dir(spark, 'repeats')}/seen")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            part = np.searchsorted(cuts, ids.fill_null(0).to_numpy(), side="right")
            part = np.where(ids.is_valid().to_numpy(zero_copy_only=False), part, -1 - np.arange(len(ids)) % parts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int64())], ["doc_id", "text", "part"])

    placed = texts.mapInArrow(place, "doc_id bigint, text string, part bigint")
    return placed.groupBy("part").cogroup(seen.groupBy("part")).applyInArrow(
        _cut_out(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string")
