"""Line breaks inside fields, and request tables stored as a folder."""

from pyspark.sql import functions as F

from citegraph.functions.authors import author_entries
from citegraph.plans import streams


def test_line_break_after_the_last_comma_is_an_entry(spark):
    df = spark.createDataFrame([("a,\n",), (",\n",), (",,",)], "authors string")
    assert [r[0] for r in df.select(author_entries(F.col("authors"))).collect()] == [["a", "\n"], ["", "\n"], []]


def test_requests_stored_as_a_folder(spark, data_root, tmp_path):
    for name in ("papers", "link_requests"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found = streams.dedupe_link_requests_stream(spark, str(tmp_path))
    expected = streams.dedupe_link_requests_stream(spark, f"{data_root}/sf0.001")
    assert found.count() == expected.count() > 0
