"""Nearest neighbours by inner product, from one-bit codes.

A vector is turned at random into a space of many dimensions and keeps only
the signs there, packed into bits, with its length and one correction factor.
The signs give an estimate of every inner product together with a bound of its
error. Only vectors whose bound reaches the best exact scores so far are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citegraph.session import new_run_dir, write_table

CODE_BITS = 512
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192


def rotation(dims: int, bits: int, seed: int) -> np.ndarray:
    """Orthonormal columns that take ``dims`` dimensions to ``bits`` (at least ``dims``)."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((max(bits, dims), dims)))[0]


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zeros."""
    return F.expr(f"coalesce({vector} is not null and forall({vector}, x -> x is not null and not isnan(x) "
                  f"and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0), false)")


def build_index(vectors: DataFrame, keep: int, bits: int = CODE_BITS, seed: int = 7) -> DataFrame:
    """One row per different vector: ``vector``, the ``keep`` smallest ``ids`` that have it, and its code.

    ``vectors`` has the columns ``id`` and ``vector``. Many rows can share a
    vector; a search for k neighbours never needs more than k + 1 of them.
    """
    ranked = Window.partitionBy("vector").orderBy("id")
    different = (
        vectors.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= keep)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for dims in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                rows = _matrix(part.column("vector"))
                turn = turns.setdefault(dims, rotation(int(dims), bits, seed))
                length = np.linalg.norm(rows, axis=1)
                turned = rows / length[:, None] @ turn.T
                fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                code = np.packbits(turned > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vector"), part.column("ids"), pa.array([c.tobytes() for c in code], pa.binary()),
                     pa.array(length), pa.array(fit)], ["vector", "ids", "code", "length", "fit"])

    schema = f"vector {vectors.schema['vector'].dataType.simpleString()}, ids array<bigint>, code binary, length double, fit double"
    return different.mapInArrow(encode, schema)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, bits: int = CODE_BITS, seed: int = 7,
            error_widths: float = 3.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of numbers). A query
    is never its own neighbour. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; ties go to the smaller id. Unusable vectors (see
    :func:`usable`) and null ids take no part, and vectors only meet others with as many
    dimensions. Repeated rows of one id count once.

    Queries and vectors are cut into blocks and every pair of blocks is one
    task's work, so neither side has to fit on one machine. Equal
    vectors are searched once, however many rows share them. ``error_widths`` sets how
    many standard errors an estimate may be off before a neighbour is missed.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_search")

    def clean(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").where(usable("vector") & F.col("id").isNotNull()).distinct()

    index = write_table(build_index(clean(vectors), k + 1, bits, seed), f"{folder}/index")
    asked = clean(queries)
    wanted = write_table(asked.groupBy("vector").agg(F.min("id").alias("query")), f"{folder}/queries")
    query_blocks = max(ceil(wanted.count() / QUERY_BLOCK), 1)
    vector_blocks = max(ceil(index.count() / VECTOR_BLOCK), 1)

    def blocked(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(
            "*", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        empty = pa.table({"query": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        if not asked.num_rows or not found.num_rows:
            return empty
        wanted, rows = _matrix(asked["vector"]), _matrix(found["vector"])
        turned = (wanted @ rotation(rows.shape[1], bits, seed).T).astype(np.float32)
        width = turned.shape[1]
        code = np.frombuffer(b"".join(found["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(code, axis=1, count=width).astype(np.float32) * 2 - 1
        length, fit = found["length"].to_numpy(), found["fit"].to_numpy()
        error = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * error_widths / np.sqrt(max(width - 1, 1))
        ids = found["ids"].combine_chunks()
        first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
        best, most = [], min(k + 1, len(rows))
        for at in range(0, len(wanted), 256):
            guess = turned[at : at + 256] @ signs.T / np.sqrt(width) * (length / fit)
            for q, row in enumerate(guess, at):
                sure = np.argpartition(-row, most - 1)[:most]
                least = (rows[sure] @ wanted[q]).min()
                slack = error * np.linalg.norm(wanted[q]) + 1e-6 * abs(least)
                near = np.union1d(np.flatnonzero(row + slack >= least), sure)
                score = np.einsum("ij,j->i", rows[near], wanted[q])
                top = np.lexsort((first[near], -score))[:most]
                best.append((q, near[top], score[top]))
        rows_of = np.concatenate([near for _, near, _ in best])
        query = np.repeat([q for q, _, _ in best], [len(near) for _, near, _ in best])
        return pa.table({"query": asked["query"].take(pa.array(query)), "ids": ids.take(pa.array(rows_of)),
                         "score": np.concatenate([score for _, _, score in best])})

    keys = ["dims", "query_block", "vector_block"]
    found = (
        blocked(wanted, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
        .cogroup(blocked(index, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInArrow(search, "query bigint, ids array<bigint>, score double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (
        found.select("query", "score", F.explode("ids").alias("id"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best"))
    )
    named = asked.join(wanted, "vector").select(F.col("id").alias("query_id"), "query").join(best, "query")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    return (
        named.select("query_id", F.posexplode(others).alias("rank", "found"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "found.id", "found.score")
    )
