"""Reading plain files into typed tables, the first step before any other job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.session import new_run_dir, replace_output, write_table
from citegraph.sources import tables


def ingest_paper_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Typed tables from the files ``papers.csv``, ``train_pairs.txt`` and ``test_pairs.txt`` in ``files_dir`` (or folders of these names).

    Writes ``papers``, ``train_pairs`` and ``test_pairs`` as Parquet, in place of those of the last run, and pair lines that
    cannot be read to ``rejected_lines``. Returns the papers.
    """
    files_dir = files_dir.rstrip("/")
    run = new_run_dir(spark, "ingest_paper_files")
    papers = write_table(tables.read_papers_csv(spark, f"{files_dir}/papers.csv"), f"{run}/papers.parquet")
    for name, labelled in (("train_pairs", True), ("test_pairs", False)):
        lines = tables.read_pair_lines(spark, f"{files_dir}/{name}.txt", labelled)
        write_table(lines.where("valid").select("src", "dst", "label"), f"{run}/{name}.parquet")
        write_table(lines.where("not valid").select("line"), f"{run}/rejected_lines/file={name}")
    replace_output(spark, "ingest_paper_files", files_dir, run)
    return papers
