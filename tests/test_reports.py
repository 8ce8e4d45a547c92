"""Reports that combine discovery, classification and the ground truth."""

from citegraph.plans import discovery, reports


def test_scored_links_cover_discovered_links_and_rank_them(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    scored = reports.discover_links_scored(spark, tables_dir).collect()
    links = discovery.discover_links(spark, tables_dir).where("label = 1").collect()
    assert sorted((r.src, r.dst, r.jaccard_distance) for r in scored) == sorted((r.src, r.dst, r.jaccard_distance) for r in links)
    chances = [r.probability for r in scored]
    assert all(r.rank == 1 + sum(p > r.probability for p in chances) for r in scored)


def test_degrees_count_each_direction(spark):
    def pairs(*rows):
        return spark.createDataFrame(rows, "src string, dst string")

    papers = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "paper_id string")
    found = reports.citation_degrees(
        papers, pairs(("a", "b"), ("c", "b"), ("c", "c"), ("x", "a")), pairs(("a", "b"), ("b", "c")),
        pairs(("a", "b"), ("b", "a"), ("a", "a"), ("a", "c")))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "a": (1, 1, 1, 0, 1, 0, 3), "b": (0, 2, 1, 1, 0, 1, 1), "c": (2, 1, 0, 1, 0, 0, 1), "d": (0, 0, 0, 0, 0, 0, 0)}


def test_two_large_similar_groups_meet_in_blocks(spark):
    from citegraph.operators.similarity import similar_paper_pairs

    rows = [(f"p{i:03d}", 2000, [1, 2, 3] if i % 2 else [1, 2, 3, 4]) for i in range(120)]
    sets = spark.createDataFrame(rows, "paper_id string, year int, buckets array<int>")
    pairs = similar_paper_pairs(sets, block_rows=10)
    assert pairs.count() == pairs.distinct().count() == 120 * 119 // 2
