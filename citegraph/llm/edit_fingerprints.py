"""Fingerprints of texts that small edits change little.

A text is cut where its own characters say so. Over each piece goes a random walk, the same for all texts:
at every step the current character decides whether the walk moves on. After an edit
two walks soon meet again, so few steps differ. A sample of the steps gives a code
per piece, and the least codes under many hash functions are the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citegraph.llm.word_arrays import mix

SLOTS = 64
LONGEST_PIECE = 96
WALK = np.random.default_rng(11).integers(0, 256, (4 * LONGEST_PIECE, 256), np.uint8)
SAMPLED = np.random.default_rng(12).random(4 * LONGEST_PIECE) < 0.2
PART_BYTES = 8 << 20
SLICE_CHARS = 1 << 20


def _pieces(chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every piece, and its end. Cuts follow about every 24th run of three characters."""
    run = chars.astype(np.uint64)
    run[2:] = run[2:] + (run[1:-1] << np.uint64(21)) + (run[:-2] << np.uint64(42))
    cut = np.flatnonzero(mix(run) % np.uint64(24) == 0) + 1
    # The first two characters of a text would look at the text before.
    cut = cut[cut - bounds[np.searchsorted(bounds, cut - 1, side="right") - 1] > 2]
    start = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], cut[cut < len(chars)]]))
    length = np.diff(start, append=len(chars))
    extra = (length - 1) // LONGEST_PIECE
    first = np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
    start = np.repeat(start, extra + 1) + (np.arange(len(first)) - first) * LONGEST_PIECE
    return start, np.append(start[1:], len(chars))


def _walk(chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code per piece, from the characters at the sampled steps."""
    low = (chars ^ (chars >> 8)).astype(np.uint8)
    code = np.zeros(len(start), np.uint64)
    piece, at, stop = np.arange(len(start)), start.copy(), end
    for table, sampled in zip(WALK, SAMPLED):
        drawn = table[low[at]]
        if sampled:
            code[piece] = code[piece] * np.uint64(0x100000001B3) + drawn + np.uint64(1)
        at += drawn & 1
        going = at < stop
        if not going.all():
            piece, at, stop = piece[going], at[going], stop[going]
            if not len(piece):
                break
    return code


def fingerprints(texts: list[str]) -> np.ndarray:
    """SLOTS 16-bit numbers per text; all zero for an empty one."""
    result = np.zeros((len(texts), SLOTS), np.uint16)
    sizes = np.cumsum([0] + [len(t) for t in texts])
    row = 0
    while row < len(texts):
        last = max(int(np.searchsorted(sizes, sizes[row] + SLICE_CHARS, side="right")) - 1, row + 1)
        bounds = sizes[row : last + 1] - sizes[row]
        if bounds[-1]:
            chars = np.frombuffer("".join(texts[row:last]).encode("utf-32-le", "surrogatepass"), np.uint32)
            start, end = _pieces(chars, bounds)
            code = _walk(chars, start, end)
            filled = np.flatnonzero(np.diff(bounds))
            first = np.searchsorted(start, bounds[filled])
            for slot in range(SLOTS):
                least = np.minimum.reduceat(mix(code + np.uint64((slot + 1) * 0x9E3779B97F4A7C15 % (1 << 64))), first)
                result[row + filled, slot] = (least & np.uint64(0xFFFF)).astype(np.uint16)
        row = last
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of two texts' pieces that are alike, estimated from equal numbers in their fingerprints."""
    equal = (a == b).mean(axis=1)
    return 2 * equal / (1 + equal)


def _hex(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints.astype(">u2")]


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of another."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and a copy whose last quarter comes from the next document.

    The next document is the one with the next larger ``doc_id``, after the last the first. Returns per row
    ``doc_id``, ``n_chars``, ``edited`` (text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty. Rows that share an id follow each other in the order of their
    texts; a null id comes before all others.

    Documents are cut into ranges of ids; the first of each range is also given to the range before it.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), ids.alias("place"))
    size, first = texts.agg(F.sum(F.octet_length("text").cast("long")), F.min("place")).first()
    parts = ceil((size or 0) / PART_BYTES) or 1
    shares = [i / parts for i in range(1, parts)]
    cuts = texts.agg(F.percentile_approx("place", shares, max(10_000, 20 * parts))).first()[0] if shares else []
    cuts = np.unique(np.array([c for c in cuts or [] if c > first], np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            part = np.searchsorted(cuts, at, side="right")
            again = np.flatnonzero(np.isin(at, cuts) | (at == first))
            before = np.where(at[again] == first, len(cuts), part[again] - 1)
            for rows, parts_, follows in ((batch, part, False), (batch.take(pa.array(again)), before, True)):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(parts_, pa.int64()), pa.array([follows] * len(parts_), pa.bool_())],
                    ["doc_id", "text", "place", "part", "follows"])

    def describe(table: pa.Table) -> pa.Table:
        table = table.sort_by([("follows", "ascending"), ("place", "ascending"), ("text", "ascending")])
        own = table.num_rows - int(pa.compute.sum(table["follows"]).as_py())
        text = table["text"].slice(0, own + 1).to_pylist()
        changed = [edited(a, b) for a, b in zip(text[:own], text[1:])]
        plain, other = fingerprints(text), fingerprints(changed)
        return pa.table({
            "doc_id": table["doc_id"].slice(0, own), "n_chars": pa.array([len(t) for t in text[:own]], pa.int64()), "edited": pa.array(changed, pa.string()),
            "fingerprint": pa.array(_hex(plain[:own]), pa.string()), "edited_fingerprint": pa.array(_hex(other), pa.string()),
            "near_edited": likeness(plain[:own], other), "near_next": likeness(plain[:own], plain[1 : own + 1])})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.mapInArrow(place, f"doc_id {id_type}, text string, place bigint, part bigint, follows boolean").groupBy("part")
        .applyInArrow(describe, f"doc_id {id_type}, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
                                "near_edited double, near_next double"))


def near_copies(prints: DataFrame, least: float = 0.8, bands: int = 16) -> DataFrame:
    """Pairs of ``doc_id`` and ``copy_of``, the first document in a shared band, that are at least ``least`` alike.

    ``prints`` has ``doc_id`` and ``fingerprint``. Each band holds four sampled numbers of the fingerprint; a
    document is compared with the smallest id of each of its bands, however many others share it. Null ids take no part.
    """
    width = SLOTS * 4 // bands
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.struct(
        b.alias("band"), F.substring(F.col("fingerprint"), b * width + 1, F.lit(width)).alias("value"))))
    members = prints.where("doc_id is not null").select("doc_id", "fingerprint", band.alias("b")).select("doc_id", "fingerprint", "b.*")
    heads = members.groupBy("band", "value").agg(F.min_by(F.struct(F.col("doc_id").alias("copy_of"), F.col("fingerprint").alias("other")), "doc_id").alias("head"))
    pairs = members.join(heads, ["band", "value"]).select("doc_id", "fingerprint", "head.*").where("doc_id != copy_of").distinct()
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(F.col("fingerprint"), i * 4 + 1, F.lit(4))
                            == F.substring(F.col("other"), i * 4 + 1, F.lit(4)))) / SLOTS
    return pairs.withColumn("likeness", 2 * equal / (1 + equal)).where(F.col("likeness") >= least).select("doc_id", "copy_of", "likeness")
