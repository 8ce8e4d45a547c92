"""Streaming jobs over the link request table of a table folder.

Each job reads ``link_requests`` as a stream, runs it to the end of the available input, and returns one row per request.

A job can be given the name of a run. The folder of that run then holds all that the job needs to
go on: the stream's checkpoint and log, the features of every paper and the trained model. Calling the job again
with the same name takes only requests that have come since, also after a call that broke off, and scores them like the
earlier ones. Every call ends by replacing the run's result tables, which
:func:`stream_output` reads. Without a name each call is a run of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.operators import features
from citegraph.plans.classification import train_and_save
from citegraph.session import checkpoint_root, made_once, new_run_dir, publish, published, write_table
from citegraph.sources import tables
from citegraph.streaming import requests as rq


def _run_folder(spark: SparkSession, job: str, run: str | None) -> str:
    return new_run_dir(spark, job) if run is None else f"{checkpoint_root(spark)}/citegraph/{job}/named/{run}"


def _take_requests(spark: SparkSession, tables_dir: str, folder: str, transform: Callable[[DataFrame], DataFrame]) -> str:
    """Log ``transform`` of all requests that the run in ``folder`` has not seen; returns the log's path."""
    # A stream starts from a folder or a glob; the glob also matches a table that is a single file.
    requests = rq.request_stream(spark, f"{tables_dir.rstrip('/')}/link_requests.parque[t]")
    rq.run_request_log(spark, requests, transform, f"{folder}/log", f"{folder}/checkpoint")
    return f"{folder}/log"


def _replace_results(spark: SparkSession, folder: str, results: dict[str, DataFrame]) -> None:
    """Write the result tables of a run and let them take the place of the last ones together."""
    version = new_run_dir(spark, "stream_results")
    for name, table in results.items():
        write_table(table, f"{version}/{name}")
    publish(spark, folder, "results", version)


def _results(spark: SparkSession, folder: str, table: str) -> DataFrame:
    version = published(spark, folder, "results")
    if version is None:
        raise ValueError(f"no call of the run in {folder} has finished")
    return spark.read.parquet(f"{version}/{table}")


def stream_output(spark: SparkSession, job: str, run: str, table: str = "requests") -> DataFrame:
    """A result table of a named run, as its last finished call left it: ``requests``, and for the request log also ``quarantine``."""
    return _results(spark, _run_folder(spark, job, run), table)


def dedupe_link_requests_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Exactly-once request log with delivery counts, lateness and status.

    Requests without a second paper or with an unknown one are also set aside in the table ``quarantine``.
    """
    folder = _run_folder(spark, "dedupe_link_requests_stream", run)
    ids = spark.read.parquet(made_once(
        spark, folder, "paper_ids", lambda path: write_table(tables.papers(spark, tables_dir).select("paper_id"), path)))
    log = _take_requests(spark, tables_dir, folder, rq.dedupe_transform(ids))
    latest = rq.latest_per_request(spark, log, rq.DEDUPE_COLUMNS)
    _replace_results(spark, folder, {"requests": latest, "quarantine": latest.where(F.col("status") != "ok")})
    return _results(spark, folder, "requests")


def _paper_side(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Vectors, authors and journal of every paper, computed by the first call of a run."""
    return spark.read.parquet(made_once(
        spark, folder, "paper_side", lambda path: write_table(features.paper_side(tables.papers(spark, tables_dir)), path)))


def link_request_features_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The four classification features of every valid request."""
    folder = _run_folder(spark, "link_request_features_stream", run)
    side = _paper_side(spark, tables_dir, folder)
    log = _take_requests(spark, tables_dir, folder, rq.features_transform(side, side))
    _replace_results(spark, folder, {"requests": rq.final_view(spark, log, rq.FEATURE_OUTPUT)})
    return _results(spark, folder, "requests")


def score_link_requests_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Citation predictions for every valid request from the saved link forest, which the first call of a run trains."""
    folder = _run_folder(spark, "score_link_requests_stream", run)
    side = _paper_side(spark, tables_dir, folder)
    training = made_once(spark, folder, "training", lambda path: train_and_save(spark, tables_dir, path, side=side))
    log = _take_requests(spark, tables_dir, folder, rq.score_transform(side, side, f"{training}/link_forest"))
    _replace_results(spark, folder, {"requests": rq.final_view(spark, log, rq.SCORE_OUTPUT)})
    return _results(spark, folder, "requests")


def client_delivery_report_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Per calling application and day (UTC): requests, their deliveries, unusable ones, and how late 95 per cent had arrived."""
    return rq.delivery_report(dedupe_link_requests_stream(spark, tables_dir, run))
