"""Jobs that run again: replaced outputs, and streams that go on where they stopped."""

import pytest
from pyspark.sql import functions as F

from citegraph.plans import discovery, ground_truth, streams
from citegraph.session import made_once, published, read_output, write_table


def test_readers_see_the_last_finished_run(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(ValueError):
        read_output(spark, "ingest_citations", folder, "edges")

    def ingest(*lines):
        # Invented lines; the table is written anew, as a source would do it.
        spark.createDataFrame([(line,) for line in lines], "line string").write.mode("overwrite").parquet(f"{folder}/citation_lines.parquet")
        return ground_truth.ingest_citations(spark, folder)

    first = ingest("1\t2", "1\t2", "broken")
    assert [tuple(r) for r in read_output(spark, "ingest_citations", folder, "edges").collect()] == [("1", "2", 2)]
    ingest("3\t4")
    assert [tuple(r) for r in read_output(spark, "ingest_citations", folder, "edges").collect()] == [("3", "4", 1)]
    assert read_output(spark, "ingest_citations", folder, "malformed_lines").count() == 0
    assert [tuple(r) for r in first.collect()] == [("1", "2", 2)]  # whoever still reads the first run is not disturbed


def test_links_table_is_replaced_as_a_whole(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    runs = [discovery.discover_links(spark, tables_dir) for _ in range(2)]
    current = read_output(spark, "discover_links", tables_dir + "/", "links")
    assert current.inputFiles() == runs[1].inputFiles() and current.count() == runs[0].count()


def test_what_broke_off_is_made_again(spark, tmp_path):
    paths = []

    def make(path):
        paths.append(path)
        write_table(spark.range(3), path)
        if len(paths) == 1:
            raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        made_once(spark, str(tmp_path), "numbers", make)
    assert published(spark, str(tmp_path), "numbers") is None
    assert made_once(spark, str(tmp_path), "numbers", make) == made_once(spark, str(tmp_path), "numbers", make) == paths[1]
    assert len(paths) == 2


@pytest.mark.parametrize("job", [
    streams.dedupe_link_requests_stream, streams.link_request_features_stream, streams.score_link_requests_stream])
def test_streams_go_on_where_they_stopped(spark, data_root, tmp_path, job):
    source = next(str(data_root / name) for name in ("odd", "sf0.001") if (data_root / name).exists())
    for table in ("papers", "train_pairs"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    requests = spark.read.parquet(f"{source}/link_requests.parquet")
    middle = requests.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    run = tmp_path.name
    for part in ("received_at <= middle", "received_at > middle"):
        arrived = requests.withColumn("middle", F.lit(middle)).where(part).drop("middle")
        arrived.coalesce(1).write.mode("append").parquet(f"{tmp_path}/link_requests.parquet")
        result = job(spark, str(tmp_path), run=run)
    again = job(spark, str(tmp_path), run=run)  # nothing new has come

    def rows(df):
        return sorted(map(tuple, df.drop("probability", "prediction").collect()), key=str)

    at_once = rows(job(spark, source))
    assert rows(result) == rows(again) == rows(streams.stream_output(spark, job.__name__, run)) == at_once
    assert result.count() == result.select("request_id").distinct().count() > 0
    if "probability" in result.columns:
        assert sorted(result.collect()) == sorted(again.collect())
    if job is streams.dedupe_link_requests_stream:
        aside = streams.stream_output(spark, job.__name__, run, "quarantine")
        assert rows(aside) == [r for r in at_once if r[-1] != "ok"] and aside.count() > 0
