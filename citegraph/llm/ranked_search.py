"""Ranked lexical search for many items at once.

Items share words, and often several. Before any document is read, the words that items have in common are put
together into sums: first pairs of words, then pairs of such sums, until one sum per item is left. Each task adds up every
sum once per block of documents, whichever items use it, and keeps the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.word_arrays import chunks, split_words
from citegraph.session import new_run_dir, write_table

ITEMS_AT_ONCE = 1024
TEXT_AT_ONCE = 4 << 20
NEIGHBOURS = 32  # words of an item that are tried as partners of each
SUMS_BYTES = 16 << 20
HELD = 1 << 17
GROUPS = 64


@dataclass
class SharedSums:
    """Node i below ``words`` is a word; the others are sums of two nodes, made ``levels`` by level; ``item`` is the last sum of each item."""

    words: int
    levels: list[np.ndarray]
    item: np.ndarray


def share_sums(items: list[set[int]], words: int) -> SharedSums:
    """Plan the sums of ``items``, sets of word numbers below ``words``, so that common subsets are added up once.

    Every round pairs nodes within each item, those first that most items have together; pairs of one item alone wait until
    nothing is shared any more. Nodes are tried with the NEIGHBOURS that come next in frequency, which
    bounds the work but changes no sum.
    """
    nodes, levels, size = [set(i) for i in items], [], words
    while any(len(i) > 1 for i in nodes):
        used = Counter(node for i in nodes for node in i)
        pairs = []
        for i in nodes:
            order = sorted(i, key=lambda node: (-used[node], node))
            pairs.append([(a, b) for at, a in enumerate(order) for b in order[at + 1 : at + 1 + NEIGHBOURS]])
        common = Counter(pair for i in pairs for pair in i)
        least = 2 if common.most_common(1)[0][1] > 1 else 1
        made: dict[tuple[int, int], int] = {}
        for i, tried in zip(nodes, pairs):
            for a, b in sorted((p for p in tried if common[p] >= least), key=lambda p: (-common[p], p)):
                if a in i and b in i:
                    i -= {a, b}
                    made.setdefault((a, b), size + len(made))
                    i.add(-1 - made[a, b])  # not to be paired in this round
        levels.append(np.array(list(made), np.int64))
        size += len(made)
        nodes = [{-1 - node if node < 0 else node for node in i} for i in nodes]
    return SharedSums(words, levels, np.array([next(iter(i)) for i in nodes], np.int64))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that the driver can hold; rows with one id stay together."""
    block, size = [], 0
    for item_id, text in items.orderBy("item_id").toLocalIterator():
        if block and block[-1][0] != item_id and (len(block) >= ITEMS_AT_ONCE or size >= TEXT_AT_ONCE):
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def _occurrences(documents: DataFrame, codes: np.ndarray) -> DataFrame:
    """Per document ``n``, all its words, and which of the words ``codes`` it has how often (``words`` and ``times``)."""
    # Most words are in no item: sixteen bits of the hash tell for nearly all of them.
    maybe = np.zeros(1 << 16, bool)
    maybe[codes >> np.uint64(48)] = True

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = split_words(chunk.column("text"), fold_case=True, letters_only=True)
                at = np.flatnonzero(maybe[words.code >> np.uint64(48)])
                place = np.minimum(np.searchsorted(codes, words.code[at]), len(codes) - 1)
                right = codes[place] == words.code[at]
                row = np.searchsorted(words.first, at[right], side="right") - 1
                keys, times = np.unique(row * len(codes) + place[right], return_counts=True)
                ends = np.searchsorted(keys, np.arange(chunk.num_rows + 1) * len(codes)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (keys % len(codes), times)]
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(words.per_text()), *lists], ["doc_id", "n", "words", "times"])

    return documents.mapInArrow(find, "doc_id bigint, n bigint, words array<int>, times array<int>")


def _best(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best entries of each item are; the smaller id wins a tie."""
    order = np.lexsort((doc_id, -score, item))
    starts = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - starts < k]


def _top(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(documents: DataFrame, block: list[tuple[int, str]], k: int, folder: str) -> DataFrame | None:
    """The best documents for a block of items, each by its number in the block; None if these have no words."""
    terms = split_words(pa.array([text for _, text in block], pa.string()), fold_case=True, letters_only=True)
    ids = sorted({item_id for item_id, _ in block})
    codes, word = np.unique(terms.code, return_inverse=True)
    if not len(codes):
        return None
    sets: dict[int, set[int]] = {item_id: set() for item_id in ids}
    for (item_id, _), a, b in zip(block, terms.first[:-1], terms.first[1:]):
        sets[item_id].update(word[a:b].tolist())
    asked = [item_id for item_id in ids if sets[item_id]]
    plan = share_sums([sets[item_id] for item_id in asked], len(codes))

    table = write_table(_occurrences(documents, codes), f"{folder}/occurrences")
    n_documents, n_words = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(codes))
    for number, count in table.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        having[number] = count
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)
    nodes = len(codes) + sum(map(len, plan.levels))
    rows = max(1, SUMS_BYTES // (8 * nodes))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(asked), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                # Python's integers: the product can exceed 64 bits.
                m = np.array([100 - 90 + 90 * n * n_documents // n_words for n in part.column("n").to_pylist()], np.int64)
                lists = part.column("words")
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                has, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
                sums = np.zeros((nodes, len(part)), np.int64)
                sums[has, row] = weight[has] * (1_000_000_000 * times // (1000 * times + 8 * m[row]))
                done = plan.words
                for level in plan.levels:
                    np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[done : done + len(level)])
                    done += len(level)
                scores = sums[plan.item]
                item, at = np.nonzero(scores >= least[:, None])
                held = [np.concatenate(pair) for pair in zip(held, (item, part.column("doc_id").to_numpy()[at], scores[item, at]))]
                if len(held[0]) > HELD:
                    held = [column[_best(*held, k)] for column in held]
                    full = np.bincount(held[0], minlength=len(asked)) == k
                    lowest = np.full(len(asked), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, held[0], held[2])
                    least[full] = lowest[full]
        best = _best(*held, k)
        yield pa.RecordBatch.from_arrays([pa.array(column[best]) for column in held], ["item", "doc_id", "score"])

    found = table.where("size(words) > 0").mapInArrow(rank, "item bigint, doc_id bigint, score bigint")
    # Many tasks find documents for one item: reduce these in groups first.
    found = _top(found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))), ["item", "group"], k)
    names = documents.sparkSession.createDataFrame(list(enumerate(asked)), "item bigint, item_id bigint")
    return _top(found, ["item"], k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).

    Reads ``doc_id`` (long) and ``text`` of the documents, ``item_id`` (long) and ``text`` of the items, whole. Words are runs of
    letters and digits (every character beyond ASCII counts as a letter), with A to Z in lower case. A word weighs more the fewer documents have
    it, and counts less with every repeat and in long documents. Equal scores go to the smaller ``doc_id``. Rows without an id take no part; items that share an
    id are one, documents that share one are ranked each for itself. Null texts have no words.
    Items are taken in blocks of at most about ITEMS_AT_ONCE, each in one pass over the documents. Two
    words are confused if their 64-bit hashes agree.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    folder, results = new_run_dir(spark, "search"), []
    for i, block in enumerate(_blocks(asked)):
        found = _search_block(texts, block, k, f"{folder}/{i}")
        if found is not None:
            results.append(f"{folder}/{i}/found")
            write_table(found, results[-1])
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    return spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)
