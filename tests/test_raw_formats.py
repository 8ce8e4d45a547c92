"""Plain-text formats round-trip through the raw readers."""

from pyspark.sql import functions as F

from citegraph.functions.pairs import drop_self_pairs, positive_links
from citegraph.plans.files import ingest_paper_files
from citegraph.session import read_output
from citegraph.sources import tables


def test_paper_files_become_typed_tables(spark, tmp_path):
    # Invented papers with every character that could be lost.
    papers = [("007", 1999, 'On "quotes", commas', "A. B,C", None, "a\nline\r\nbreak"), ("7", 2000, " spaces ", "\\", "é", '\\"'),
              ("8", None, None, "   ", "''", '"'), ("9", 2001, "# no comment", "a\tb", "x\\", ",")]
    records = ['"' + '","'.join("" if v is None else str(v).replace('"', '""') for v in row) + '"' for row in papers]
    (tmp_path / "papers.csv").write_bytes(("\n".join(records) + "\n").encode())
    (tmp_path / "train_pairs.txt").write_text("7 007 1\n7 007 1\n7 7 0\n7 8\n7  8 1\n7 8 one\n\n7 8 1 2\n")
    (tmp_path / "test_pairs.txt").write_text("7 007\n7 007 1\n")
    assert sorted(map(tuple, ingest_paper_files(spark, str(tmp_path)).collect())) == papers

    def table(name):
        return sorted(map(tuple, read_output(spark, "ingest_paper_files", str(tmp_path), name).collect()), key=str)

    assert table("train_pairs.parquet") == [("7", "007", 1), ("7", "007", 1), ("7", "7", 0)]
    assert table("test_pairs.parquet") == [("7", "007", None)]
    assert table("rejected_lines") == sorted([
        ("7 007 1", "test_pairs"), *[(line, "train_pairs") for line in ("7 8", "7  8 1", "7 8 one", "", "7 8 1 2")]], key=str)


def test_year_text_and_row_filters(spark):
    df = spark.createDataFrame([("a", "b", "1999", 1), ("a", "a", "x", 0), ("c", "d", None, 1)],
                               "src string, dst string, year string, label int")
    parsed = tables.parse_year(df)
    assert [r["year"] for r in parsed.orderBy("src", "dst").collect()] == [None, 1999, None]
    assert drop_self_pairs(df).count() == 2
    assert positive_links(df).count() == 2
