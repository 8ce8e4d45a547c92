"""Large groups of texts that share some words but are not similar."""

import collections
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from citegraph.llm import jaccard_join


def test_large_groups_are_divided_without_parting_similar_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jaccard_join, "OUTLINE_ROWS", 16)
    rng = random.Random(4)
    # Made-up words: 60 different texts, each with a near copy that has one more word.
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(40, 90))) for _ in range(60)]
    rows = [(2 * i + k, text + " more" * k) for i, text in enumerate(texts) for k in (0, 1)]
    alone = [(1000 + i, f"nothing like any other text number {i} " + " ".join(f"x{rng.randrange(10**6)}" for _ in range(50))) for i in range(9)]
    frame = spark.createDataFrame(rows + alone, "doc_id bigint, text string")
    members = frame.selectExpr("doc_id", "0L AS grp")
    divided = jaccard_join._divide(frame, members, 5, 80, f"{tmp_path}/work")
    assert {(r["doc_id"], r["grp"]) for r in divided.collect()} == {(i, i - i % 2) for i, _ in rows}


def test_shared_shingles_are_counted_in_little_memory():
    rng, rows, size = np.random.default_rng(3), 40_000, 25
    codes = rng.integers(0, 600_000, rows * size).astype(np.uint32)
    # Rows 2i and 2i + 1 are copies of one text, so a shingle that only these two have is not shared.
    columns = {"codes": codes, "lengths": np.full(rows, size, np.uint32), "ids": np.arange(rows),
               "names": np.arange(rows, dtype=np.uint64) // 2, "shared": np.zeros(rows, np.int64)}
    table = pa.table({name: pa.array([values.tobytes()], pa.binary()) for name, values in columns.items()})
    tracemalloc.start()
    counted = jaccard_join._shared_shingles(1)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    owners = collections.defaultdict(set)
    for at, code in enumerate(codes.tolist()):
        owners[code].add(at // size // 2)
    expected = np.array([len(owners[code]) > 1 for code in codes.tolist()]).reshape(rows, size).sum(axis=1)
    found = dict(zip(*(np.frombuffer(counted[c][0].as_py(), np.int64).tolist() for c in ("ids", "counts"))))
    assert found == {i: n for i, n in enumerate(expected.tolist()) if n}
    assert peak < 48 * len(codes)


def test_counts_of_shared_shingles_are_summed_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 1000)
    add = jaccard_join._sum_counts

    def add_few(table):
        entries = sum(len(ids) for ids in table["ids"].to_pylist()) // 8
        if entries > 2000:
            raise ValueError(f"{entries} counts in one group")
        return add(table)

    monkeypatch.setattr(jaccard_join, "_sum_counts", add_few)
    # Made-up words: 200 texts, each with a copy that has one more word and is read by another task.
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(200)]
    rows = [(2 * i + k, text + " more" * k) for k in (0, 1) for i, text in enumerate(texts)]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90)
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(i, i - i % 2) for i, _ in rows}


def test_shingles_take_little_room_in_many_buckets():
    rng = random.Random(5)
    # Made-up words: no shingle is in two texts.
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(202)) for _ in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(texts)], ["doc_id", "text"])
    packed = pa.Table.from_batches(jaccard_join._offer(3, 5000)([batch]))
    size = sum(len(value) for name in packed.column_names[1:] for value in packed[name].to_pylist())
    assert size < 20 * 500 * 200
