"""Removal of lines that an earlier document already has.

An index is made of the lines found in several documents: cut into shards, each with a minimal
perfect hash that gives a line its place in three arrays, which hold a fingerprint, the number of
documents and the smallest document id. Documents send the hashes of their lines to the shards,
in packed strings, and get back those that an earlier document has. The few most frequent lines
are known to all tasks and are not sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.perfect_hash import PerfectHash
from citegraph.llm.word_arrays import chunks, mix
from citegraph.session import new_run_dir, write_table

WHITE = b" \t\n\v\f\r"
SHARD_BYTES = 64 << 20  # text per shard of the index
PART_BYTES = 16 << 20  # text per task that removes lines
HELD_LINES = 1 << 20  # lines that a task counts before it sends them on
FREQUENT_LINES = 1 << 17  # lines that travel to every task, at most

INDEX = "shard bigint, sizes binary, bits binary, fingerprints binary, documents binary, first binary, total bigint"


def line_codes(lines: list[bytes], least: int) -> np.ndarray:
    """A 64-bit hash of each line without white space at its ends and in lower case (A to Z); 0 for fewer than ``least`` characters."""
    def digest(line: bytes) -> bytes:
        key = line.strip(WHITE).lower()
        if len(key) < least or len(key) < 4 * least and len(key.decode(errors="replace")) < least:
            return bytes(8)
        return hashlib.blake2b(key, digest_size=8).digest()

    return np.frombuffer(b"".join(map(digest, lines)), np.uint64)


def _lines(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """All lines in a row, and how many each text has."""
    split = [(text or b"").split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()]
    return [line for lines in split for line in lines], np.array([len(lines) for lines in split], np.int64)


def _counted(codes: np.ndarray, documents: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code once, in order, with the sum of its documents and the smallest of its first ids."""
    order = np.lexsort((first, codes))
    codes = codes[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    sums = np.add.reduceat(documents[order], starts) if len(starts) else documents
    return codes[starts], sums, first[order][starts]


def _packed(keys: list[np.ndarray], columns: list[np.ndarray]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The columns cut by equal keys, every piece as one string."""
    order = np.lexsort(keys[::-1])
    keys, columns = [k[order] for k in keys], [c[order] for c in columns]
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])[: len(order)]
    starts = np.flatnonzero(new).tolist()
    for a, b in zip(starts, [*starts[1:], len(order)]):
        yield [int(k[a]) for k in keys], [c[a:b].tobytes() for c in columns]


def _batch(rows: list[tuple[list[int], list[bytes]]], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*[(*keys, *packed) for keys, packed in rows]))
    n = len(rows[0][0])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < n else pa.binary()) for i, c in enumerate(columns)], names)


def _shard(codes: np.ndarray, shards: int) -> np.ndarray:
    return (mix(codes) % np.uint64(shards)).astype(np.int64)


def line_index(documents: DataFrame, shards: int, least_length: int, least_documents: int) -> DataFrame:
    """A row for each shard: the lines that at least ``least_documents`` rows have, with the sum of their counts as ``total``.

    Reads ``doc_id`` (long) and ``text``. A task counts its lines before it sends them, so that a frequent one
    arrives once per task and million lines.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pa.RecordBatch]:
            codes, counts, first = _counted(*map(np.concatenate, zip(*held)))
            if rows := list(_packed([_shard(codes, shards)], [codes, counts, first])):
                yield _batch(rows, ["shard", "codes", "documents", "first"])
            held.clear()

        for batch in batches:
            for chunk in chunks(batch):
                lines, per_text = _lines(chunk.column("text"))
                codes, row = line_codes(lines, least_length), np.repeat(np.arange(len(per_text)), per_text)
                once = np.unique(np.stack([codes, row.astype(np.uint64)]), axis=1) if len(codes) else np.zeros((2, 0), np.uint64)
                codes, row = once[:, once[0] != 0]
                held.append(_counted(codes, np.ones(len(codes), np.int64), chunk.column("doc_id").to_numpy()[row.astype(np.int64)]))
                if sum(len(h[0]) for h in held) >= HELD_LINES:
                    yield from send()
        if held:
            yield from send()

    def build(table: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("codes", np.uint64), ("documents", np.int64), ("first", np.int64))]
        codes, counts, first = _counted(*joined)
        often = counts >= least_documents
        codes, counts, first = codes[often], counts[often], first[often]
        places = PerfectHash.build(codes)
        order = np.argsort(places.number(codes))
        arrays = [a[order].tobytes() for a in (codes, counts, first)]
        row = [table["shard"][0].as_py(), *places.pack(), *arrays, int(counts.sum())]
        kinds = [pa.int64(), *[pa.binary()] * 5, pa.int64()]
        return pa.table({name.split()[0]: pa.array([v], k) for name, v, k in zip(INDEX.split(", "), row, kinds)})

    counted = documents.select("doc_id", "text").mapInArrow(gather, "shard bigint, codes binary, documents binary, first binary")
    return counted.groupBy("shard").applyInArrow(build, INDEX)


def _frequent(index: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes, in order, and first ids of the lines with more than their share of all; there are fewer than FREQUENT_LINES."""
    share = (index.agg(F.sum("total")).first()[0] or 0) / FREQUENT_LINES

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                often = np.frombuffer(row["documents"], np.int64) > share
                columns = [np.frombuffer(row[c], np.int64)[often] for c in ("fingerprints", "first")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["code", "first"])

    found = index.select("fingerprints", "documents", "first").mapInArrow(select, "code bigint, first bigint").toArrow()
    codes = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], found["first"].to_numpy()[order]


def _look_up(codes: np.ndarray, known: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes are ``known`` (in order), and the first ids of these."""
    at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
    found = known[at] == codes if len(known) else np.zeros(len(codes), bool)
    return found, first[at[found]]


def remove_repeated_lines(documents: DataFrame, least_length: int = 10, least_documents: int = 2) -> DataFrame:
    """Take out every line that a document with a smaller id has too, if at least ``least_documents`` rows have it.

    Lines end at ``\\n`` and are compared without white space at their ends and with A to Z in lower case; those of fewer than
    ``least_length`` characters stay. Reads ``doc_id`` (long) and ``text``, whole. Returns per row ``doc_id``, ``n_lines``,
    ``n_dropped`` and ``kept``, the other lines joined by ``\\n``. A null or empty text is one empty line. Within the document that has a
    line first all its copies stay, and so they do in every row that shares this id. Rows with a null id stay whole and take
    nothing from others. Two lines are confused if their 64-bit hashes agree.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards, parts = ceil(total / SHARD_BYTES) or 1, ceil(total / PART_BYTES) or 1
    named = texts.where("doc_id is not null")
    index = write_table(line_index(named, shards, least_length, least_documents), f"{new_run_dir(spark, 'repeated_lines')}/index")
    frequent = spark.sparkContext.broadcast(_frequent(index))
    # Nothing is asked for rows without an id, so these can go anywhere.
    part = F.pmod(F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("doc_id", "text")), F.lit(parts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                lines, per_text = _lines(chunk.column("text"))
                codes, to = line_codes(lines, least_length), np.repeat(chunk.column("part").to_numpy(), per_text)
                rare = (codes != 0) & ~_look_up(codes, *frequent.value)[0]
                if rare.any():
                    codes, to = codes[rare], to[rare]
                    yield _batch(list(_packed([_shard(codes, shards), to], [codes])), ["shard", "part", "codes"])

    def answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        for row in shard.to_pylist():
            places = PerfectHash.unpack(row["sizes"], row["bits"])
            known, first = np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["first"], np.int64)
            packed = asked["codes"].to_pylist()
            codes, to = np.frombuffer(b"".join(packed), np.uint64), np.repeat(asked["part"].to_numpy(), [len(p) // 8 for p in packed])
            at = places.number(codes)
            right = (at >= 0) & (known[at] == codes) if len(known) else np.zeros(len(codes), bool)
            found += _packed([to[right]], [codes[right], first[at[right]]])
        if not found:
            return pa.table({"part": pa.array([], pa.int64()), "codes": pa.array([], pa.binary()), "first": pa.array([], pa.binary())})
        return pa.Table.from_batches([_batch(found, ["part", "codes", "first"])])

    def remove(rows: pa.Table, known: pa.Table) -> pa.Table:
        codes, first = (np.frombuffer(b"".join(known[c].to_pylist()), t) for c, t in (("codes", np.uint64), ("first", np.int64)))
        codes, at = np.unique(codes, return_index=True)
        lines, per_text = _lines(rows["text"].combine_chunks())
        own, again = line_codes(lines, least_length), np.zeros(len(lines), bool)
        ids, named = (np.repeat(a, per_text) for a in (rows["doc_id"].fill_null(0).to_numpy(), rows["doc_id"].is_valid().to_numpy()))
        for table in ((codes, first[at]), frequent.value):
            found, earliest = _look_up(own, *table)
            again[found] = earliest < ids[found]
        again &= named
        ends = np.cumsum(per_text)
        dropped = np.diff(np.concatenate([[0], np.cumsum(again)[ends - 1]])) if len(ends) else ends
        stays, kept = (~again).tolist(), []
        for a, b in zip((ends - per_text).tolist(), ends.tolist()):
            kept.append(b"\n".join([line for line, stay in zip(lines[a:b], stays[a:b]) if stay]))
        return pa.table({
            "doc_id": rows["doc_id"], "n_lines": pa.array(per_text, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    asked = named.withColumn("part", part).mapInArrow(ask, "shard bigint, part bigint, codes binary")
    answers = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(answer, "part bigint, codes binary, first binary")
    return texts.withColumn("part", part).groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        remove, "doc_id bigint, n_lines bigint, n_dropped bigint, kept string")
