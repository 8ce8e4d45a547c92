"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. The functions take Arrow text columns inside a Spark task and
work on a few megabytes at a time, whatever the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 4096


@dataclass
class Words:
    """``text`` holds all bytes; word ``i`` is ``text[start[i]:end[i]]`` with the
    64-bit hash ``code[i]``; text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def word(self, i: int) -> bytes:
        return self.text[self.start[i] : self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each begins (and the end). Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about CHUNK_BYTES of text; a longer text is a slice of its own."""
    _, offsets = text_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + CHUNK_ROWS, batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def split_words(texts: pa.Array, fold_case: bool = False, letters_only: bool = False) -> Words:
    """Words of each text; ``fold_case`` lower-cases A to Z first, ``letters_only`` parts words at
    every ASCII character that is neither letter nor digit."""
    text, bounds = text_bytes(texts)
    if letters_only:
        kept = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
        text = kept[text]
    if fold_case:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        text = lower[text]
    n = len(text)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = (text != 32) & ((text < 9) | (text > 13))
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(text, start, end, np.searchsorted(start, bounds), hash_spans(text, start, end))


def hash_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    code = mix((end - start).astype(np.uint64) + np.uint64(1))
    left = np.arange(len(start))
    at = 0
    while len(left):
        size = np.minimum(end[left] - start[left] - at, 8).astype(np.uint64)
        piece = eight[start[left] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - size * np.uint64(8)))
        code[left] = mix(code[left] * np.uint64(0x9E3779B97F4A7C15) + piece)
        at += 8
        left = left[end[left] - start[left] > at]
    return code


def hash_runs(code: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values of ``code``."""
    n = max(len(code) - length + 1, 0)
    runs = np.full(n, length, np.uint64)
    for i in range(length):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + code[i : i + n])
    return runs


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark has."""
    return pa.array(x.view(np.int64))
