"""Spelling variants against a plain version."""

import random
import re
from collections import Counter

import pytest

from citegraph.llm import spelling_variants

COLUMNS = "doc_id long, text string, word long, n string"


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(rows: list[tuple]) -> dict[str, tuple]:
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for _, text, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_rows() -> list[tuple]:
    """Words with one and two letters changed at random, some of them rare; with odd rows."""
    rng, words = random.Random(5), []
    for i in range(25):
        word = "".join(rng.choice("abcdéüß") for _ in range(rng.randint(5, 9)))
        for times in (400, 60, 8, 5):
            words += [rng.choice([str.upper, str])(word) if word.isascii() else word] * rng.randint(times // 2, times)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abÉ") + word[at:], word[:at] + "x" + word[at + 1 :]])
    words += ["banana"] * 30 + ["banaana"] * 6 + ["bananaa"] * 6 + ["ananas×"] * 5 + ["ĉapelo", "日本語日本語"] * 9
    words += ["long" * 500] * 30 + ["long" * 250 + "x" + "long" * 250] * 5
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "\n1"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [(i % 50, text, None, None) for i, text in enumerate([*texts, None, "", " ", texts[0], texts[0]])] + [(None, texts[1], 1, "x")]


@pytest.mark.parametrize("block, tile", [(4096, 128), (5, 3)], ids=["whole", "many blocks"])
def test_matches_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    rows = made_up_rows()
    found = spelling_variants.group_variants(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    expected = variants(rows)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form and form != root for form, root, *_ in expected.values())


def test_empty_table(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], COLUMNS)).count() == 0
