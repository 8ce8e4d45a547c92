"""Removal of repeated lines against a plain version."""

import random

import numpy as np
import pytest

from citegraph.llm import repeated_lines
from citegraph.llm.perfect_hash import PerfectHash

COLUMNS = "doc_id long, text string, part string, shard long"  # two columns that the operator uses itself


def made_up_rows(n: int) -> list[tuple]:
    """Texts of few different lines, in changing case and with white space around them; with odd rows."""
    rng = random.Random(7)
    lines = [f"Line number {i} é{'x' * (i % 9)}" for i in range(40)] + ["", " ", "short", "ééééééééé", "éééééééééé", "\x1cseparator\x1c kept"]
    texts = ["\n".join(rng.choice(["", "\t", " \r"]) + rng.choice([str.upper, str])(rng.choice(lines)) for _ in range(rng.randint(1, 9))) for _ in range(n)]
    texts[3:9] = [None, "", "\n\n", texts[0], texts[0] + "\n" + texts[0], "a very long line " * 20_000]
    return [(i * 3 % n, text, None, None) for i, text in enumerate(texts)] + [(None, texts[0], "p", 1), (5, texts[0], None, 1), (5, texts[0], None, 1)]


def without_repeats(rows: list[tuple], least: int = 10) -> list[tuple]:
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    result = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < least or first[key(x)] == doc_id]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


@pytest.mark.parametrize("frequent, text_bytes", [(1 << 17, 64 << 20), (3, 700)], ids=["whole", "many shards and parts"])
def test_matches_brute_force(spark, monkeypatch, frequent, text_bytes):
    monkeypatch.setattr(repeated_lines, "FREQUENT_LINES", frequent)
    monkeypatch.setattr(repeated_lines, "SHARD_BYTES", 8 * text_bytes)
    monkeypatch.setattr(repeated_lines, "PART_BYTES", 8 * text_bytes)
    monkeypatch.setattr(repeated_lines, "HELD_LINES", 50)
    rows = made_up_rows(100)
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == without_repeats(rows)


def test_lines_of_few_documents_stay_if_asked(spark):
    rows = [(i, text) for i, text in enumerate(["in all documents\nonly in two of them", "in all documents\nonly in two of them", "in all documents"])]
    kept = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=3)
    assert {r.doc_id: r.kept for r in kept.collect()} == {0: rows[0][1], 1: "only in two of them", 2: ""}


def test_empty_table(spark):
    assert repeated_lines.remove_repeated_lines(spark.createDataFrame([], COLUMNS)).count() == 0


def test_perfect_hash_numbers_every_code_once():
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64))
    again = PerfectHash.unpack(*PerfectHash.build(codes).pack())
    assert sorted(again.number(codes)) == list(range(len(codes)))
    assert PerfectHash.unpack(*PerfectHash.build(codes[:0]).pack()).number(codes[:3]).tolist() == [-1] * 3
