"""A minimal perfect hash: numbers a fixed set of 64-bit codes from 0 on, without gaps."""

from __future__ import annotations

import numpy as np

from citegraph.llm.word_arrays import mix


def _slots(codes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(codes ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits, about four per code in all.

    A code that has a slot of the first level to itself is numbered by the set slots before it. The
    others try the next level, which is as much smaller. The hash holds no codes: whoever needs
    to know whether a code was in the set keeps something of it under its number.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.cumsum(level, dtype=np.int64) - 1 for level in levels]

    @classmethod
    def build(cls, codes: np.ndarray) -> PerfectHash:
        """The hash of ``codes``, which are all different."""
        levels, left = [], codes
        while len(left):
            size = 2 * len(left) + 1
            slots = _slots(left, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        return cls(levels)

    def number(self, codes: np.ndarray) -> np.ndarray:
        """The number of each code; -1 or any number for one that was not in the set."""
        numbers, left, first = np.full(len(codes), -1, np.int64), np.arange(len(codes)), 0
        for k, (level, before) in enumerate(zip(self.levels, self.before)):
            slots = _slots(codes[left], k, len(level))
            hit = level[slots]
            numbers[left[hit]] = first + before[slots[hit]]
            left, first = left[~hit], first + int(before[-1]) + 1
        return numbers

    def pack(self) -> tuple[bytes, bytes]:
        """The sizes of the levels and their bits."""
        bits = np.packbits(np.concatenate(self.levels)) if self.levels else np.zeros(0, np.uint8)
        return np.array([len(level) for level in self.levels], np.int64).tobytes(), bits.tobytes()

    @classmethod
    def unpack(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        ends = np.cumsum(np.frombuffer(sizes, np.int64))
        every = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        return cls(np.split(every[: ends[-1]], ends[:-1]) if len(ends) else [])
