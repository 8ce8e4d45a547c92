"""Readers for the citation-network tables.

The tables live as Parquet files named ``<table>.parquet`` in one folder.
Plain-text formats are read too: a headerless six-column CSV of papers,
space-separated pair files and the tab-separated citation file.
All ids stay strings: ``007`` and ``7`` are different papers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAPERS_SCHEMA = (
    "paper_id string, year int, title string, authors string, journal string, abstract string"
)
TRAIN_PAIRS_SCHEMA = "src string, dst string, label int"
TEST_PAIRS_SCHEMA = "src string, dst string"
CITATION_LINES_SCHEMA = "line string"
LINK_REQUESTS_SCHEMA = (
    "request_id bigint, src string, dst string, client string, "
    "sent_at timestamp, received_at timestamp"
)

TABLE_SCHEMAS = {
    "papers": PAPERS_SCHEMA,
    "train_pairs": TRAIN_PAIRS_SCHEMA,
    "test_pairs": TEST_PAIRS_SCHEMA,
    "citation_lines": CITATION_LINES_SCHEMA,
    "link_requests": LINK_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "papers")


def train_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_pairs")


def test_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "test_pairs")


def citation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "citation_lines")


def parse_year(papers: DataFrame, col: str = "year") -> DataFrame:
    """Cast a text year to an integer; text that is not a number becomes null."""
    return papers.withColumn(col, F.col(col).try_cast("int"))


def read_papers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Papers from comma-separated records without a header: id, year, title, authors, journal, abstract.

    A value may be quoted and then hold commas, line breaks and doubled quotes; a backslash is a character like any other,
    and white space stays. Empty fields become null, as does a year that is not a number.
    """
    columns = ["paper_id", "year", "title", "authors", "journal", "abstract"]
    raw = spark.read.schema(", ".join(f"{c} string" for c in columns)).csv(
        path, header=False, multiLine=True, escape='"', lineSep="\n")
    return parse_year(raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns]))


def read_pair_lines(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Pairs from text lines ``src dst label``, or ``src dst`` if not ``labelled``, with one space between fields.

    Returns ``line, valid, src, dst, label``. Lines with other fields are not valid and have nulls; labels are whole numbers.
    """
    parts = F.split(F.col("value"), " ", -1)
    label = F.get(parts, 2).try_cast("int") if labelled else F.lit(None).cast("int")
    valid = (F.size(parts) == (3 if labelled else 2)) & ~F.array_contains(parts, "")
    valid = valid & label.isNotNull() if labelled else valid
    return spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"), valid.alias("valid"), *[F.when(valid, c).alias(name) for c, name in (
            (F.get(parts, 0), "src"), (F.get(parts, 1), "dst"), (label, "label"))])


def read_citation_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw citation file as one ``line`` per row, to be parsed by
    :func:`citegraph.sources.citations.parse_citation_lines`."""
    return spark.read.text(path).withColumnRenamed("value", "line")
