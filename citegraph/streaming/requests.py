"""Streaming link-scoring requests: exactly-once log, features and scores.

Requests arrive at least once: a redelivery repeats the id and content
with a later arrival time, and a request may arrive days after it was sent.
The stream is read with Structured Streaming and aggregated per
``request_id`` (earliest delivery, delivery count) in update mode. Each
micro-batch emits the new state of every request it touched; a
``foreachBatch`` sink appends those rows under the batch id. A batch replayed
after a restart has the same offsets and state, so it can only append rows
equal to ones already there, and nothing written is ever deleted. The final
table is the latest state per request id, which holds exactly one row per
request however often it was delivered or replayed, and no row is ever
dropped for arriving late.

The state store keeps one small row per request id. Without a bound on how
late a redelivery can come, that state cannot be expired by a watermark
without breaking the exactly-once promise, so it is kept in full (RocksDB
keeps it on local disk and in checkpoints rather than on the JVM heap).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citegraph.operators import features, models
from citegraph.operators.skew import hot_keys, join_on_hot_keys
from citegraph.session import new_run_dir, write_table
from citegraph.sources.tables import LINK_REQUESTS_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

REQUEST_COLUMNS = ["request_id", "src", "dst", "client", "sent_at"]


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the request files of ``path``, a folder or a glob."""
    reader = spark.readStream.schema(LINK_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def first_deliveries(requests: DataFrame) -> DataFrame:
    """Per request id: the earliest delivery's fields and the delivery count.

    Ties on the arrival time go to the smallest ``(src, dst, client, sent_at)``,
    nulls first, which is how Spark orders structs.
    """
    agg = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "src", "dst", "client", "sent_at")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select(
        "request_id",
        F.col("first.src").alias("src"),
        F.col("first.dst").alias("dst"),
        F.col("first.client").alias("client"),
        F.col("first.sent_at").alias("sent_at"),
        F.col("first.received_at").alias("first_received_at"),
        "deliveries",
    )


def with_status(deliveries: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Add ``lateness_seconds`` and ``status``: broken (no dst), unknown_paper or ok."""
    ids = paper_ids.select("paper_id").distinct()
    src_known = ids.select(F.col("paper_id").alias("src"), F.lit(True).alias("__src_ok"))
    dst_known = ids.select(F.col("paper_id").alias("dst"), F.lit(True).alias("__dst_ok"))
    hot_src, hot_dst = hot_keys(deliveries, "src", "dst")
    checked = join_on_hot_keys(join_on_hot_keys(deliveries, src_known, "src", how="left", hot=hot_src),
                               dst_known, "dst", how="left", hot=hot_dst)
    status = (
        F.when(F.col("dst").isNull(), "broken")
        .when(F.col("__src_ok").isNull() | F.col("__dst_ok").isNull(), "unknown_paper")
        .otherwise("ok")
    )
    lateness = (
        F.unix_micros(F.col("first_received_at")) - F.unix_micros(F.col("sent_at"))
    ).cast("double") / 1e6
    return checked.select(
        "request_id", "src", "dst", "client", "sent_at", "first_received_at", "deliveries",
        lateness.alias("lateness_seconds"), status.alias("status"),
    )


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_request_log(
    spark: SparkSession,
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink_dir: str,
    checkpoint_dir: str,
    once: bool = True,
):
    """Run the per-request aggregation and write ``transform(batch)`` per micro-batch.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the handle is returned.
    Restarting with the same ``checkpoint_dir`` resumes after the last
    committed batch.
    """
    _use_rocksdb(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once, so that the steps of the transform do not run the state again.
        batch = write_table(batch, f"{new_run_dir(batch.sparkSession, 'request_batches')}/{batch_id}")
        transform(batch).write.mode("append").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = (
        first_deliveries(requests).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def latest_per_request(spark: SparkSession, sink_dir: str, columns: list[str]) -> DataFrame:
    """The newest row of every request id across the written batches."""
    log = spark.read.parquet(sink_dir)
    latest = log.groupBy("request_id").agg(
        F.max_by(F.struct(*[c for c in columns if c != "request_id"]), F.col("batch_id")).alias("r")
    )
    return latest.select("request_id", *[F.col(f"r.{c}").alias(c) for c in columns if c != "request_id"])


DEDUPE_COLUMNS = [
    "request_id", "src", "dst", "client", "sent_at", "first_received_at",
    "deliveries", "lateness_seconds", "status",
]
FEATURE_OUTPUT = ["request_id", "src", "dst", "client", "sent_at", *features.FEATURE_COLUMNS]
FEATURE_TYPES = ["double", "double", "int", "int"]
SCORE_OUTPUT = ["request_id", "src", "dst", "client", "sent_at", "prediction", "probability"]


def dedupe_transform(paper_ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def transform(batch: DataFrame) -> DataFrame:
        return with_status(batch, paper_ids).select(*DEDUPE_COLUMNS)
    return transform


def features_transform(paper_ids: DataFrame, side: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Status check, then the four pair features for requests with status ok.

    Requests of any other status are logged too, without features, so that a
    request whose latest state is not ok drops out of the final view.
    """
    def transform(batch: DataFrame) -> DataFrame:
        checked = with_status(batch, paper_ids)
        ok = checked.where(F.col("status") == "ok")
        feats = features.pair_features(ok.select(*REQUEST_COLUMNS, "status"), side)
        others = checked.where(F.col("status") != "ok").select(
            *REQUEST_COLUMNS, "status",
            *[F.lit(None).cast(t).alias(c) for c, t in zip(features.FEATURE_COLUMNS, FEATURE_TYPES)],
        )
        return feats.select(*FEATURE_OUTPUT, "status").unionByName(others.select(*FEATURE_OUTPUT, "status"))
    return transform


def score_transform(paper_ids: DataFrame, side: DataFrame, model_path: str) -> Callable[[DataFrame], DataFrame]:
    """Features as above, scored by the saved link forest."""
    model = models.load_forest(model_path)
    feats = features_transform(paper_ids, side)

    def transform(batch: DataFrame) -> DataFrame:
        logged = feats(batch)
        scored = models.predict(model, logged.where(F.col("status") == "ok"))
        others = logged.where(F.col("status") != "ok").select(
            *REQUEST_COLUMNS, F.lit(None).cast("int").alias("prediction"),
            F.lit(None).cast("double").alias("probability"), "status",
        )
        return scored.select(*SCORE_OUTPUT, "status").unionByName(others)
    return transform


def final_view(spark: SparkSession, sink_dir: str, columns: list[str]) -> DataFrame:
    """Latest logged row per request id, keeping requests whose latest status is ok."""
    latest = latest_per_request(spark, sink_dir, [*columns, "status"])
    return latest.where(F.col("status") == "ok").select(*columns)


def delivery_report(requests: DataFrame) -> DataFrame:
    """Per ``client`` and ``day`` of sending: how many requests came, how often, how many were unusable, and their lateness.

    ``requests`` has one row per request, with its ``deliveries``, ``lateness_seconds`` and ``status``. ``p95_lateness_seconds`` is the smallest
    lateness that at least 95% of the requests do not exceed. Equal ones are counted first, so one busy client is spread over tasks.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("sent_at") / 86_400_000_000).cast("int"))
    counted = requests.groupBy("client", day.alias("day"), "lateness_seconds").agg(
        F.count(F.lit(1)).alias("n"), F.sum("deliveries").alias("deliveries"),
        *[F.count_if(F.col("status") == status).alias(status) for status in ("broken", "unknown_paper")])
    group = Window.partitionBy("client", "day")
    up_to, total = F.sum("n").over(group.orderBy("lateness_seconds")), F.sum("n").over(group)
    reached = counted.withColumn("enough", up_to * 20 >= total * 19)
    return reached.groupBy("client", "day").agg(
        F.sum("n").alias("requests"), *[F.sum(c).alias(c) for c in ("deliveries", "broken", "unknown_paper")],
        F.min(F.when(F.col("enough"), F.col("lateness_seconds"))).alias("p95_lateness_seconds"))
