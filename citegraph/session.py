"""Session settings and the shared work folder.

Jobs write their intermediate and output tables below the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster),
so that lineage can be cut with a written table and any executor can read it
back after another one is lost.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings these jobs are tuned for; applied only where the caller left them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended options that the session does not set yet."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would break
    on a cluster, so the caller (or a test) has to choose the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder.

    Every run writes to its own folder, so a rerun never deletes files that
    another run made; readers take the folder of the run they started.
    """
    return f"{checkpoint_root(spark)}/citegraph/{job}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages and retried
    tasks start from the files instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, folder: str, name: str, path: str) -> None:
    """Make ``path`` what :func:`published` finds under ``name`` in ``folder``, in one step.

    Each call adds a table of one row in a folder of its own, so calls at the same time do not disturb each other,
    readers see either the old path or the new one, and nothing is deleted.
    """
    row = spark.range(1, numPartitions=1).select(F.lit(path).alias("path"), F.lit(time.time_ns()).alias("published"))
    write_table(row, f"{folder}/published/{name}/{uuid.uuid4().hex}")


def published(spark: SparkSession, folder: str, name: str) -> str | None:
    """The path last published under ``name``, or None."""
    try:
        rows = spark.read.schema("path string, published bigint").parquet(f"{folder}/published/{name}/*")
        return rows.agg(F.max(F.struct("published", "path"))["path"]).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def made_once(spark: SparkSession, folder: str, name: str, make: Callable[[str], object]) -> str:
    """The path of what ``make(path)`` writes; it is made by the first call that finishes, and found by later ones."""
    path = published(spark, folder, name)
    if path is None:
        path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
        make(path)
        publish(spark, folder, name, path)
    return path


def _outputs_of(tables_dir: str) -> str:
    return "tables-" + hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def replace_output(spark: SparkSession, job: str, tables_dir: str, run: str) -> None:
    """Let the tables of the finished ``run`` take the place of those of earlier runs of ``job`` over the same folder, all at once."""
    publish(spark, f"{checkpoint_root(spark)}/citegraph/{job}", _outputs_of(tables_dir), run)


def read_output(spark: SparkSession, job: str, tables_dir: str, table: str) -> DataFrame:
    """A table of ``job`` over ``tables_dir``, as its last finished run left it."""
    run = published(spark, f"{checkpoint_root(spark)}/citegraph/{job}", _outputs_of(tables_dir))
    if run is None:
        raise ValueError(f"{job} has not finished over {tables_dir}")
    return spark.read.parquet(f"{run}/{table}")
