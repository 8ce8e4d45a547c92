"""Ranked search against a plain version."""

import math
import random
import re
from collections import Counter

from citegraph.llm import ranked_search

DOCUMENTS, ITEMS = "doc_id long, text string, n long, item_id string", "item_id long, text string, rank int"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def ranked(documents: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    counts = [(row[0], Counter(terms(row[1]))) for row in documents if row[0] is not None]
    n_documents, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    having = Counter(word for _, c in counts for word in c)
    asked: dict[int, set[str]] = {}
    for item_id, text, _ in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(terms(text))
    result = []
    for item_id, words in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_documents // n_words
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in words if c[w]), doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(result)


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    words = [f"{'Wé'[i % 2]}{i}" for i in range(120)]
    texts: list[str | None] = [rng.choice(" \n,_").join(rng.choices(words, weights=range(1, 121), k=rng.randint(1, 80))) for _ in range(150)]
    texts[4:9] = [None, "", "...", texts[0], "W10 é11 " * 30_000]
    shared = " ".join(rng.sample(words, 12))
    items = [(i, f"{shared if i % 2 else ''} {' '.join(rng.sample(words, 9))}", None) for i in range(30)]
    items += [(40, None, 1), (41, "", 1), (42, "in no document", 1), (None, texts[0], 1), (3, texts[1], 1), (3, texts[1], 1), (43, "W10", None)]
    return [(i, text, None, None) for i, text in enumerate(texts)] + [(None, texts[0], 1, "x"), (7, texts[0], 1, "x")], items


def test_matches_brute_force(spark, monkeypatch):
    documents, items = made_up_tables()
    frames = spark.createDataFrame(documents, DOCUMENTS).repartition(3), spark.createDataFrame(items, ITEMS)
    expected = ranked(documents, items)
    assert sorted(map(tuple, ranked_search.search(*frames).collect())) == expected
    for name, value in (("ITEMS_AT_ONCE", 7), ("SUMS_BYTES", 40_000), ("HELD", 20), ("NEIGHBOURS", 2)):
        monkeypatch.setattr(ranked_search, name, value)
    assert sorted(map(tuple, ranked_search.search(*frames).collect())) == expected


def test_every_word_enters_a_sum_once():
    rng = random.Random(2)
    items = [set(rng.sample(range(50), rng.randint(1, 30))) for _ in range(40)]
    plan = ranked_search.share_sums(items, 50)
    parts = [[word] for word in range(50)]
    for level in plan.levels:
        parts += [parts[a] + parts[b] for a, b in level.tolist()]
    assert [sorted(parts[node]) for node in plan.item] == [sorted(item) for item in items]
    assert len(parts) - 50 < sum(len(item) - 1 for item in items)


def test_empty_tables(spark):
    documents, items = made_up_tables()
    no_documents, no_items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert ranked_search.search(no_documents, spark.createDataFrame(items, ITEMS)).count() == 0
    assert ranked_search.search(spark.createDataFrame(documents, DOCUMENTS), no_items).count() == 0
