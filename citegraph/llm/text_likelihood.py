"""How likely texts are, by prediction by partial matching over bytes.

The trie of all contexts of up to ORDER bytes lies in buckets, named by the last three bytes of a context, so a
context and all it falls back to are in one place; contexts of two bytes and less are few, and known to every task. Texts are
packed into parts and scored part by part: each sends its different contexts with the symbol that follows and
gets back their log-probabilities, so nothing but one part and one bucket has to fit in memory.
Word counts for the plain unigram score take the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.word_arrays import chunks, split_words, text_bytes
from citegraph.session import new_run_dir, write_table

ORDER = 6
END = 255  # no byte of UTF-8 text; stands before and after each text
SHORT = 2  # bytes of the longest context that every task knows
PART_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
TRIE, WORDS = 0, 1
FOUND = {TRIE: np.float32, WORDS: np.uint32}
SYMBOL = np.uint64(255)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers: the first bytes of all, then the second ones, and so on, as most bytes of small numbers are equal."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd").compress(planes, asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(codes: np.ndarray) -> bytes:
    return pack(np.diff(codes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def pack_repeated(values: np.ndarray) -> bytes:
    """Compress numbers of which many are equal: the different ones, and which of them stands where."""
    different, at = np.unique(values, return_inverse=True)
    places = pack(at.astype(np.uint32))
    return len(places).to_bytes(8, "little") + places + pack(different)


def unpack_repeated(packed: bytes, kind: type) -> np.ndarray:
    end = 8 + int.from_bytes(packed[:8], "little")
    return unpack(packed[end:], kind)[unpack(packed[8:end], np.uint32)]


def pack_texts(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_texts(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks().to_batches()[0]


def starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def contexts(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, and the end, of all texts after its context, as one number; and where each text's begin.

    The highest byte is the last one before the symbol, so sorted numbers are also sorted by every shorter context;
    the lowest is the symbol. Of a context, ``order`` bytes are kept, the rest are zero.
    """
    _, bounds = text_bytes(texts)
    gap = bytes([END] * ORDER)
    stream = np.frombuffer(gap.join([b"", *pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist(), b"\0\0"]), np.uint8)
    # Eight bytes from every place on: the context, its oldest byte lowest, then the symbol.
    eight = np.ndarray((len(stream) - 7,), "<u8", stream, strides=(1,))
    symbol = stream[ORDER:-1] != END
    symbol[bounds[1:] + ORDER * np.arange(len(texts))] = True
    symbol[bounds[-1] + ORDER * (len(texts) - 1) + 1 :] = False
    eight = eight[symbol]
    codes = (eight << np.uint64(16)) >> np.uint64(8) & ~SYMBOL
    codes |= (eight >> np.uint64(48)) & SYMBOL
    return codes if order == ORDER else shorten(codes, order), bounds + np.arange(len(bounds))


def shorten(codes: np.ndarray, order: int) -> np.ndarray:
    """The codes with only the last ``order`` bytes of their contexts."""
    return codes & np.uint64((((1 << 8 * order) - 1) << 8 * (ORDER + 1 - order)) | 255)


def find(codes: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(among, codes), max(len(among) - 1, 0))
    return at, among[at] == codes if len(among) else np.zeros(len(codes), bool)


class Level:
    """Counts of the symbols after every context of ``order`` bytes."""

    def __init__(self, order: int, codes: np.ndarray, counts: np.ndarray) -> None:
        self.order = order
        codes = shorten(codes, order)
        by = np.argsort(codes, kind="stable")
        codes, first = codes[by], starts(codes[by])
        self.codes = codes[first]
        self.counts = np.add.reduceat(counts[by].astype(float), first) if len(first) else np.zeros(0)
        first = starts(self.codes | SYMBOL)
        self.contexts = self.codes[first] | SYMBOL
        self.symbols = np.diff(first, append=len(self.codes)).astype(float)
        self.context_of = np.repeat(np.arange(len(first)), self.symbols.astype(np.int64))
        self.total = np.add.reduceat(self.counts, first) if len(first) else np.zeros(0)

    def count(self, codes: np.ndarray) -> np.ndarray:
        at, found = find(shorten(codes, self.order), self.codes)
        return np.where(found, self.counts[at], 0.0) if len(self.codes) else np.zeros(len(codes))

    def excluded(self, contexts: np.ndarray, shorter: Level) -> np.ndarray:
        """For the places of some contexts: how often the symbols seen there follow the next shorter context."""
        wanted = np.zeros(len(self.contexts), bool)
        wanted[contexts] = True
        seen = wanted[self.context_of]
        return np.bincount(self.context_of[seen], shorter.count(self.codes[seen]), len(self.contexts))[contexts]


def log_probabilities(codes: np.ndarray, levels: Iterable[Level]) -> np.ndarray:
    """Natural logarithm of the chance of each code's symbol after its context.

    ``levels`` go from the longest context to the empty one; only two are needed at a time. Where a context lacks the symbol, the chance of an
    escape (as many as it has different symbols) leads to the next shorter one, in which the symbols
    of the longer one no longer count.
    """
    result, left = np.zeros(len(codes)), np.arange(len(codes))
    gone, gone_symbols = np.zeros(len(codes)), np.zeros(len(codes))
    for level, shorter in pairwise(chain(levels, [None])):
        if not len(left):
            return result
        if not len(level.contexts):
            continue
        at, found = find(shorten(codes[left], level.order) | SYMBOL, level.contexts)
        symbols = np.where(found, level.symbols[at] - gone_symbols, 0)
        space = np.where(found, level.total[at] - gone, 0) + symbols
        count = np.where(space > 0, level.count(codes[left]), 0)
        hit, escape = count > 0, (space > 0) & (count == 0)
        result[left[hit]] += np.log(count[hit] / space[hit])
        result[left[escape]] += np.log(np.maximum(symbols[escape], 1) / space[escape])
        left, at, found = left[~hit], at[~hit], found[~hit]
        gone_symbols = np.where(found, level.symbols[at], 0)
        gone = np.zeros(len(left))
        if shorter is not None:
            gone[found] = level.excluded(at[found], shorter)
    result[left] -= np.log(np.maximum(256 - gone_symbols, 1))
    return result


def _levels(codes: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> Iterator[Level]:
    """All levels, the long ones from the codes of a bucket, each from the one before."""
    for order in range(ORDER, SHORT, -1):
        level = Level(order, codes, counts)
        codes, counts = level.codes, level.counts
        yield level
    for order in range(SHORT, -1, -1):
        yield Level(order, *short)


def _bucket(codes: np.ndarray, kind: int, buckets: int) -> np.ndarray:
    """Bucket by the last three bytes of the context, or by the word."""
    key = codes >> np.uint64(32 if kind == TRIE else 20)
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets


def _codes(chunk: pa.RecordBatch, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The contexts or words of all texts, in 63 bits, and where each text's begin."""
    if kind == TRIE:
        return contexts(chunk.column("text"))
    words = split_words(chunk.column("text"), fold_case=True)
    return words.code >> np.uint64(1), words.first


def _different(texts: pa.RecordBatch, kind: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets, codes and counts in texts to learn from, of all that the texts hold, in a fixed order."""
    keys = [np.zeros(0, np.uint64)]
    for chunk in chunks(texts):
        codes, first = _codes(chunk, kind)
        learnt = np.repeat(chunk.column("learn").to_numpy(zero_copy_only=False), np.diff(first))
        keys.append((codes << np.uint64(1)) | learnt.astype(np.uint64))
    keys = np.concatenate(keys)
    keys.sort()  # many times faster than sorting positions
    codes = keys >> np.uint64(1)
    first = starts(codes)
    counts = np.add.reduceat((keys & np.uint64(1)).astype(np.uint32), first) if len(first) else np.zeros(0, np.uint32)
    codes = codes[first]
    bucket = _bucket(codes, kind, buckets)
    order = np.argsort(bucket, kind="stable")
    return bucket[order], codes[order], counts[order].astype(np.uint32)


def _part(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row with all texts, and what every task has to know of them."""
    table = pa.Table.from_batches(rows)
    learnt = table.filter(table["learn"]).combine_chunks()
    codes = [np.zeros(0, np.uint32)]
    for batch in learnt.to_batches():
        for chunk in chunks(batch):
            code, _ = contexts(chunk.column("text"), SHORT)
            codes.append((code >> np.uint64(32)).astype(np.uint32) | (code & SYMBOL).astype(np.uint32))
    codes = np.sort(np.concatenate(codes))
    first = starts(codes)
    short = (codes[first] & ~np.uint32(255)).astype(np.int64) << 32 | (codes[first] & 255)
    return pa.RecordBatch.from_pydict({
        "texts": pa.array([pack_texts(table)], pa.binary()), "n_bytes": pa.array([sum(len(text_bytes(r.column("text"))[0]) for r in rows)], pa.int64()),
        "ends": pa.array([learnt.num_rows], pa.int64()), "short": pa.array([short], pa.list_(pa.int64())),
        "n": pa.array([np.diff(first, append=len(codes))], pa.list_(pa.int64()))})


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for chunk in chunks(batch):
            more = len(text_bytes(chunk.column("text"))[0])
            if held and size + more > PART_BYTES:
                yield _part(held)
                held, size = [], 0
            held.append(chunk)
            size += more
    if held:
        yield _part(held)


def _ask(kind: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in zip(batch.column("part"), batch.column("texts")):
                bucket, codes, counts = _different(unpack_texts(texts), kind, buckets)
                first = starts(bucket)
                spans = list(zip(first, [*first[1:], len(bucket)]))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket[first], pa.int64()), "part": pa.array([part.as_py()] * len(first), pa.int64()),
                    "codes": pa.array([pack_sorted(codes[a:b]) for a, b in spans], pa.binary()),
                    "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary())})

    return ask


def _answer(kind: int, short: tuple[np.ndarray, np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    def answer(table: pa.Table) -> pa.Table:
        sent = [unpack_sorted(p.as_py()) for p in table["codes"]]
        ends = np.cumsum([0] + [len(s) for s in sent])
        at, codes = pd.factorize(np.concatenate(sent))
        del sent
        counts = np.bincount(at, np.concatenate([unpack(p.as_py(), np.uint32) for p in table["counts"]]), len(codes))
        known = counts > 0
        if kind == TRIE:
            by = np.argsort(codes)
            values = np.empty(len(codes), np.float32)
            learnt = by[known[by]]
            values[by] = log_probabilities(codes[by], _levels(codes[learnt], counts[learnt], short))
        else:
            values = counts.astype(np.uint32)
        return pa.table({
            "bucket": table["bucket"], "part": table["part"],
            "found": pa.array([pack_repeated(values[at[a:b]]) for a, b in pairwise(ends)], pa.binary()),
            "known": pa.array([int(known.sum())] + [0] * (table.num_rows - 1), pa.int64()),
            "learnt": pa.array([int(counts.sum())] + [0] * (table.num_rows - 1), pa.int64())})

    return answer


def _sums(texts: pa.RecordBatch, found: pa.Table, kind: int, buckets: int, columns: Callable[[np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """Sums per text of the ``columns`` that the answers to all its contexts or words give."""
    pieces = [_codes(chunk, kind) for chunk in chunks(texts)]
    at, codes = pd.factorize(np.concatenate([codes for codes, _ in pieces]))
    order = np.argsort(codes)  # then by bucket, as the questions were put
    order = order[np.argsort(_bucket(codes[order], kind, buckets), kind="stable")]
    answers = [unpack_repeated(p.as_py(), FOUND[kind]) for p in found.sort_by("bucket")["found"]]
    values = np.empty(len(codes))
    values[order] = np.concatenate([np.zeros(0, FOUND[kind]), *answers])
    sums, done = [], 0
    each = columns(values)
    for codes, first in pieces:
        mine = at[done : done + len(codes)]
        done += len(codes)
        sums.append(np.stack([np.diff(np.concatenate([[0], np.cumsum(c[mine])])[first]) for c in each]))
    return np.concatenate(sums, axis=1)


def score_texts(documents: DataFrame, learn: str = "learn") -> DataFrame:
    """Score every whole text by what the rows with a true ``learn`` teach.

    Reads ``doc_id``, ``text`` and ``learn``; null texts count as empty, a null ``learn`` as false. Returns per row
    ``doc_id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (of these, seen while learning), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score`` (log10 probability of the
    bytes by partial matching). Without anything to learn from, all bytes are equally likely.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "text_likelihood")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    # A part is named by its place in the written table, so retried tasks cannot rename it.
    parts = write_table(
        texts.mapInArrow(_parts, "texts binary, n_bytes bigint, ends bigint, short array<bigint>, n array<bigint>")
        .withColumn("part", F.monotonically_increasing_id()), f"{folder}/parts")
    size, ends = (x or 0 for x in parts.agg(F.sum("n_bytes"), F.sum("ends")).first())
    buckets = ceil(size / BUCKET_BYTES) or 1
    # Three bytes of UTF-8 text: some hundred thousand different ones at most occur, whatever the number of texts.
    few = parts.select(F.explode(F.arrays_zip("short", "n")).alias("s")).groupBy("s.short").agg(F.sum("s.n").alias("n")).toArrow()
    short = few["short"].to_numpy().astype(np.uint64), few["n"].to_numpy()

    packed = parts.select("part", "texts")

    def answers(kind: int) -> DataFrame:
        asked = packed.mapInArrow(_ask(kind, buckets), "bucket bigint, part bigint, codes binary, counts binary")
        return asked.groupBy("bucket").applyInArrow(_answer(kind, short), "bucket bigint, part bigint, found binary, known bigint, learnt bigint")

    counted = write_table(answers(WORDS), f"{folder}/words")
    different, words = (x or 0 for x in counted.agg(F.sum("known"), F.sum("learnt")).first())
    different, total = different + (ends > 0), words + ends
    space = total + 0.5 * (different + 1)

    def rate(table: pa.Table, found: pa.Table) -> pa.Table:
        batch = unpack_texts(table["texts"][0])
        of = {kind: found.filter(pc.equal(found["kind"], kind)) for kind in (TRIE, WORDS)}
        base, known, n = _sums(batch, of[WORDS], WORDS, buckets, lambda c: [np.log10((c + 0.5) / space), c > 0, np.ones(len(c))])
        score = _sums(batch, of[TRIE], TRIE, buckets, lambda v: [v])[0]
        return pa.table({
            "doc_id": batch.column("doc_id"), "learn": batch.column("learn"), "n_tokens": (n + 1).astype(np.int64),
            "n_known": (known + (ends > 0)).astype(np.int64), "train_tokens": np.full(len(n), total, np.int64),
            "base_score": base + np.log10((ends + 0.5) / space), "score": score / np.log(10)})

    found = answers(TRIE).withColumn("kind", F.lit(TRIE)).unionByName(counted.withColumn("kind", F.lit(WORDS)))
    return packed.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        rate, f"doc_id {id_type}, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
