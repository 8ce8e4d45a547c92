"""Token-budget batches with little padding.

Texts of one batch are padded to one length. Dynamic programming over the
histogram of all lengths picks the lengths to pad to, so that the least possible
padding is added, and each text goes to the smallest that holds it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.columns import unused

STEPS_PER_DOUBLING = 128


def rounded_length(length: Column) -> Column:
    """The length, rounded up by less than one percent beyond 256.

    This keeps the histogram at a few thousand entries for lengths of any size.
    """
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) + 1) / (2 * STEPS_PER_DOUBLING))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the sorted ``lengths`` to pad to, with the least total of padded tokens."""
    n = len(lengths)
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    cost, cuts = np.where(np.arange(n + 1) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, n)):
        after, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        after[0] = 0.0
        for end in range(1, n + 1):
            padded = cost[:end] + (total[end] - total[:end]) * float(lengths[end - 1])
            cut[end] = int(np.argmin(padded))
            after[end] = padded[cut[end]]
        cost = after
        cuts.append(cut)
    end, chosen = n, []
    for cut in reversed(cuts):
        if end:
            chosen.append(int(lengths[end - 1]))
            end = cut[end]
    return sorted(set(chosen))


def pack(df: DataFrame, length: str = "n_tokens", key: str = "doc_id", buckets: int = 16, budget: int = 65_536,
         shard_rows: int = 100_000) -> DataFrame:
    """Add ``bucket``, ``padded_length`` and ``batch_id`` to every row.

    A batch holds rows of one bucket whose padded lengths sum to at most
    ``budget``; a row longer than the budget is a batch of its own.
    Null and negative lengths count as 0, equal rows are packed one by one, and an
    empty table gives an empty result. Existing columns with the three
    names are replaced.

    Buckets can hold most of all rows, so each is dealt by a hash of ``key`` into
    shards of about ``shard_rows``, which fill their batches by themselves. Only
    the last batch of a shard can be partly filled.
    """
    df = df.drop("bucket", "padded_length", "batch_id")
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0))
    histogram = df.groupBy(rounded_length(size).alias("length")).agg(F.count("*").alias("rows")).orderBy("length").collect()
    lengths, rows = np.array([[r["length"], r["rows"]] for r in histogram], np.int64).reshape(-1, 2).T
    ends = best_boundaries(lengths, rows, buckets) if len(lengths) else [0]
    bucket = sum((F.when(rounded_length(size) > end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    filled = np.bincount(np.searchsorted(ends, lengths), weights=rows, minlength=len(ends))

    def per_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)

    shards = per_bucket([max(1, -(-int(n) // shard_rows)) for n in filled])
    fits = per_bucket([max(1, budget // max(end, 1)) for end in ends])
    shard = F.pmod(F.xxhash64(F.col(key)), shards)
    shard_name, row = unused(df, "shard"), unused(df, "row")
    order = Window.partitionBy("bucket", shard_name).orderBy(length, key)
    return (
        df.withColumn("bucket", bucket.cast("int")).withColumn(shard_name, shard)
        .withColumn("padded_length", per_bucket(ends).cast("long"))
        .withColumn(row, F.row_number().over(order) - 1)
        .withColumn("batch_id", F.concat_ws("-", "bucket", shard_name, F.floor(F.col(row) / fits)))
        .drop(shard_name, row)
    )
