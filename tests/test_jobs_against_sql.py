"""Whole jobs on the given tables, compared with their DuckDB statements."""

import collections
import math

import duckdb
import pytest

from citegraph.plans import classification, discovery, duckdb_sql, ground_truth, streams, text
from citegraph.sources import tables

TABLES = ["papers", "train_pairs", "test_pairs", "citation_lines", "link_requests"]

JOBS_AND_SQL = [
    (text.normalize_papers, duckdb_sql.NORMALIZED_PAPERS),
    (text.paper_tokens, duckdb_sql.PAPER_TOKEN_LISTS),
    (text.hashed_term_counts, duckdb_sql.HASHED_TERM_COUNTS),
    (text.idf_weights, duckdb_sql.IDF_WEIGHTS),
    (text.paper_vectors, duckdb_sql.PAPER_VECTORS),
    (text.title_vectors_all_words, duckdb_sql.TITLE_VECTORS_ALL_WORDS),
    (text.abstract_vectors_10_buckets, duckdb_sql.ABSTRACT_VECTORS_10_BUCKETS),
    (ground_truth.ingest_citations, duckdb_sql.CITATION_EDGES),
    (ground_truth.label_test_pairs, duckdb_sql.LABELLED_TEST_PAIRS),
    (ground_truth.training_label_audit, duckdb_sql.TRAINING_LABEL_DISAGREEMENTS),
    (ground_truth.validate_pairs, duckdb_sql.PAIR_STATUS),
    (classification.build_pair_features, duckdb_sql.PAIR_FEATURES),
    (classification.pair_extra_features, duckdb_sql.AUTHOR_AND_YEAR_PAIR_FEATURES),
    (discovery.year_clusters_exact, duckdb_sql.EXACT_YEAR_ERAS),
    (discovery.similar_title_pairs, duckdb_sql.SIMILAR_TITLE_PAIRS),
    (discovery.discover_links, duckdb_sql.DISCOVERED_LINKS),
    (discovery.evaluate_discovery, duckdb_sql.DISCOVERY_SCORES),
    (discovery.evaluate_discovery_double_count, duckdb_sql.DISCOVERY_SCORES_COUNTING_REPEATS),
    (discovery.confirmed_discovered_links, duckdb_sql.CONFIRMED_LINKS),
    (discovery.missing_citation_candidates, duckdb_sql.UNRECORDED_LINKS),
    (streams.dedupe_link_requests_stream, duckdb_sql.DEDUPLICATED_REQUESTS),
    (streams.client_delivery_report_stream, duckdb_sql.CLIENT_DELIVERIES),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _multiset(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def _folders(root):
    return [f for f in ("sf0.001", "odd") if (root / f / "papers.parquet").exists()]


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    return con


@pytest.mark.parametrize("job, sql", JOBS_AND_SQL, ids=[j.__name__ for j, _ in JOBS_AND_SQL])
def test_job_matches_sql(spark, data_root, duck, job, sql):
    for folder in _folders(data_root):
        tables_dir = data_root / folder
        for t in TABLES:
            duck.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir / t}.parquet')")
        result = job(spark, str(tables_dir))
        expected = duck.sql(sql)
        assert result.columns == expected.columns
        assert _multiset(result.collect()) == _multiset(expected.fetchall()), folder


def test_lsh_links_are_a_near_complete_subset(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    exact = {tuple(r) for r in discovery.discover_links(spark, tables_dir).collect()}
    lsh = {tuple(r) for r in discovery.discover_links_lsh(spark, tables_dir).collect()}
    assert lsh <= exact
    assert len(lsh) >= 0.999 * len(exact)


def _majority_weighted_f1(positives, total):
    share = max(positives, total - positives) / total
    return share * (2 * share / (1 + share))


def test_classifier_beats_the_majority_label(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    m = classification.evaluate_classification(spark, tables_dir).first()
    total = m["tp"] + m["fp"] + m["fn"] + m["tn"]
    assert total == classification.classify_candidate_pairs(spark, tables_dir).count()
    assert m["weighted_f1"] >= _majority_weighted_f1(m["tp"] + m["fn"], total) + 0.05
    for name in ("precision", "recall", "f1", "weighted_f1"):
        assert 0.0 <= m[name] <= 1.0


def test_holdout_validation_rows_add_up(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    m = classification.validate_classifier_holdout(spark, tables_dir).first()
    usable = classification.pair_extra_features(spark, tables_dir).count()
    assert m["train_rows"] + m["validation_rows"] == usable
    assert m["tp"] + m["fp"] + m["fn"] + m["tn"] == m["validation_rows"]
    positives = m["tp"] + m["fn"]
    assert m["weighted_f1"] >= _majority_weighted_f1(positives, m["validation_rows"]) + 0.05


def test_stream_scores_agree_with_the_features(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    feats = streams.link_request_features_stream(spark, tables_dir)
    scores = streams.score_link_requests_stream(spark, tables_dir)
    ok = streams.dedupe_link_requests_stream(spark, tables_dir).where("status = 'ok'")
    ids = {r["request_id"] for r in ok.collect()}
    assert {r["request_id"] for r in feats.collect()} == ids
    rows = scores.collect()
    assert {r["request_id"] for r in rows} == ids and len(rows) == len(ids)
    by_pair = collections.defaultdict(set)
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5)
        by_pair[(r["src"], r["dst"])].add(round(r["probability"], 12))
    assert all(len(p) == 1 for p in by_pair.values())
    assert not math.isnan(sum(r["probability"] for r in rows))


def test_holdout_job_is_balanced_within_bounds(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    rows = ground_truth.holdout_test_pairs(spark, tables_dir, fraction=0.05, seed=11).collect()
    edges = {(r["src"], r["dst"]) for r in ground_truth.ingest_citations(spark, tables_dir).collect()}
    ids = {r["paper_id"] for r in text.normalize_papers(spark, tables_dir).select("paper_id").collect()}
    linked = {(min(a, b), max(a, b)) for a, b in edges if a != b and a in ids and b in ids}
    keys = [(min(r["src"], r["dst"]), max(r["src"], r["dst"])) for r in rows]
    assert len(keys) == len(set(keys))
    positives = [r for r in rows if r["label"] == 1]
    negatives = [r for r in rows if r["label"] == 0]
    e = len(linked)
    assert abs(len(positives) - 0.05 * e) <= 4 * math.sqrt(0.05 * 0.95 * e) + 1
    assert len(negatives) == len(positives)
    assert all((r["src"], r["dst"]) in edges for r in positives)
    assert all(k not in linked for k in ((min(r["src"], r["dst"]), max(r["src"], r["dst"])) for r in negatives))
    assert all(r["src"] in ids and r["dst"] in ids and r["src"] != r["dst"] for r in rows)


def test_split_job_keeps_every_row(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    split = classification.split_training_pairs(spark, tables_dir).collect()
    original = tables.train_pairs(spark, tables_dir).collect()
    assert collections.Counter((r["src"], r["dst"], r["label"]) for r in split) == collections.Counter(
        tuple(r) for r in original
    )
    for label in (0, 1):
        part = [r for r in split if r["label"] == label]
        train = sum(1 for r in part if r["split"] == "train")
        assert abs(train - 0.7 * len(part)) <= 4 * math.sqrt(0.21 * len(part))


def test_signatures_and_eras_cover_every_paper(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    sets = {r["paper_id"] for r in text.title_vectors_all_words(spark, tables_dir).collect()}
    sigs = discovery.title_minhash_signatures(spark, tables_dir).collect()
    assert {r["paper_id"] for r in sigs} == sets
    assert all(len(r["signature"]) == 45 for r in sigs)
    eras = discovery.year_clusters(spark, tables_dir).collect()
    papers = text.normalize_papers(spark, tables_dir).count()
    assert len(eras) == papers and {r["era"] for r in eras} == {0, 1, 2}


def test_discovery_runs_without_the_citation_file(spark, data_root, tmp_path):
    # Discovery works from the papers alone: give it a folder with nothing else.
    only_papers = tmp_path / "papers_only"
    only_papers.mkdir()
    (only_papers / "papers.parquet").write_bytes((data_root / "sf0.001" / "papers.parquet").read_bytes())
    exact = {tuple(r) for r in discovery.discover_links(spark, str(only_papers)).collect()}
    lsh = {tuple(r) for r in discovery.discover_links_lsh(spark, str(only_papers)).collect()}
    full = {tuple(r) for r in discovery.discover_links(spark, str(data_root / "sf0.001")).collect()}
    assert exact == full and lsh <= exact
