"""Request streams: exactly-once results across restarts, redeliveries and late rows."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from citegraph.sources import tables
from citegraph.streaming import requests as rq


def _batch_dedupe(requests, papers):
    """The expected log, computed directly from all rows."""
    w = Window.partitionBy("request_id").orderBy(
        "received_at", F.col("src").asc_nulls_first(), F.col("dst").asc_nulls_first(),
        F.col("client").asc_nulls_first(), F.col("sent_at").asc_nulls_first(),
    )
    first = requests.withColumn("rn", F.row_number().over(w)).withColumn(
        "deliveries", F.count(F.lit(1)).over(Window.partitionBy("request_id"))
    ).where("rn = 1").withColumnRenamed("received_at", "first_received_at")
    return rq.with_status(first.drop("rn"), papers.select("paper_id")).select(*rq.DEDUPE_COLUMNS)


def test_restart_gives_each_request_once(spark, data_root, tmp_path):
    tables_dir = str(data_root / "sf0.001")
    papers = tables.papers(spark, tables_dir)
    requests = tables.read_table(spark, tables_dir, "link_requests")
    # Three arrival-ordered files; the third arrives after the first run stops.
    ordered = requests.withColumn("__part", F.ntile(3).over(Window.orderBy("received_at", "request_id")))
    folder = tmp_path / "incoming"
    for part in (1, 2, 3):
        ordered.where(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(
            str(folder / f"part{part}")
        )
    staging = tmp_path / "stream_in"
    staging.mkdir()
    ids = papers.select("paper_id")
    sink, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")

    def copy_part(part):
        src = next((folder / f"part{part}").glob("*.parquet"))
        (staging / f"requests-{part}.parquet").write_bytes(src.read_bytes())

    copy_part(1)
    copy_part(2)
    rq.run_request_log(spark, rq.request_stream(spark, str(staging), max_files_per_trigger=1),
                       rq.dedupe_transform(ids), sink, checkpoint)
    first_run = rq.latest_per_request(spark, sink, rq.DEDUPE_COLUMNS).count()
    copy_part(3)
    rq.run_request_log(spark, rq.request_stream(spark, str(staging), max_files_per_trigger=1),
                       rq.dedupe_transform(ids), sink, checkpoint)
    result = rq.latest_per_request(spark, sink, rq.DEDUPE_COLUMNS)
    expected = _batch_dedupe(requests, papers)
    assert first_run <= result.count()
    assert result.count() == result.select("request_id").distinct().count()
    assert sorted(result.collect()) == sorted(expected.collect())


def test_redelivery_in_a_later_file_keeps_the_first_delivery(spark, tmp_path):
    # Made-up requests for the test: id 1 is redelivered a day later, id 2 has no dst.
    first = [(1, "a", "b", "web", "2026-09-01 00:00:00", "2026-09-01 00:00:05"),
             (2, "a", None, "web", "2026-09-01 00:00:00", "2026-09-03 00:00:00")]
    later = [(1, "a", "b", "web", "2026-09-01 00:00:00", "2026-09-02 00:00:00")]
    staging = tmp_path / "in"
    for name, rows in (("one", first), ("two", later)):
        df = spark.createDataFrame(rows, "request_id bigint, src string, dst string, client string, s string, r string")
        df.select("request_id", "src", "dst", "client", F.to_timestamp("s").alias("sent_at"),
                  F.to_timestamp("r").alias("received_at")).coalesce(1).write.parquet(str(staging / name))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, name in enumerate(("one", "two")):
        src = next((staging / name).glob("*.parquet"))
        (flat / f"r{i}.parquet").write_bytes(src.read_bytes())
    papers = spark.createDataFrame([("a",), ("b",)], "paper_id string")
    sink, checkpoint = str(tmp_path / "log"), str(tmp_path / "cp")
    rq.run_request_log(spark, rq.request_stream(spark, str(flat), max_files_per_trigger=1),
                       rq.dedupe_transform(papers), sink, checkpoint)
    rows = {r["request_id"]: r for r in rq.latest_per_request(spark, sink, rq.DEDUPE_COLUMNS).collect()}
    assert rows[1]["deliveries"] == 2 and rows[1]["lateness_seconds"] == 5.0 and rows[1]["status"] == "ok"
    assert rows[2]["status"] == "broken" and rows[2]["lateness_seconds"] == 172800.0
