"""Tokens, hashing, TF-IDF, sparse dot products and the scalar pair features."""

import math

import pytest
from pyspark.sql import functions as F

from citegraph.functions.authors import author_entries, shared_author_count, shares_author
from citegraph.functions.pairs import cited_id, citing_id, same_journal, year_gap
from citegraph.functions.text import hashed_counts, remove_stop_words, tokenize
from citegraph.functions.vectors import dot
from citegraph.operators import features, tfidf
from citegraph.sources import tables


def _tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return [r["tokens"] for r in tokenize(df, "text", "tokens").orderBy("id").collect()]


def test_tokenize_splits_at_every_single_space_and_drops_trailing_empties(spark):
    assert _tokens(spark, ["", " ", "A  b ", None, "$d=4$ graph-theory,"]) == [
        [""], [], ["a", "", "b"], [""], ["$d=4$", "graph-theory,"],
    ]


def test_remove_stop_words_ignores_case(spark):
    df = spark.createDataFrame([(["the", "graph-theory,", "Of", "x"],)], "tokens array<string>")
    out = remove_stop_words(df, "tokens", "terms").first()["terms"]
    assert out == ["graph-theory,", "x"]


def test_hashed_buckets_are_murmur3_seed_42(spark):
    df = spark.createDataFrame([([t],) for t in ["", "a", "graph", "theory", "héllo"]], "tokens array<string>")
    rows = hashed_counts(df, "tokens", "tf", 1000).select(F.col("tf.indices")[0].alias("b")).collect()
    assert [r["b"] for r in rows] == [372, 467, 93, 468, 923]


def test_colliding_terms_add_up(spark):
    df = spark.createDataFrame([(["graph", "graph", "a"],)], "tokens array<string>")
    row = hashed_counts(df, "tokens", "tf", 1000).first()["tf"]
    assert dict(zip(row["indices"], row["counts"])) == {93: 2.0, 467: 1.0}


def _papers(spark, titles, abstracts=None):
    abstracts = abstracts or [None] * len(titles)
    rows = [(str(i), 2000, t, None, None, a) for i, (t, a) in enumerate(zip(titles, abstracts))]
    return spark.createDataFrame(
        rows, "paper_id string, year int, title string, authors string, journal string, abstract string"
    )


def test_tfidf_weights_and_zero_idf_buckets(spark):
    papers = _papers(spark, ["a b", "a", "a c c"])
    table = {
        (r["paper_id"], r["bucket"]): r["weight"]
        for r in tfidf.tfidf_table(papers, "title_all_words").collect()
    }
    weights = sorted(round(w, 6) for w in table.values())
    # 'a' is in every paper and weighs 0; 'b' ln(4/2), 'c' twice ln(4/2).
    assert weights == [0.693147, 1.386294]
    # The second text holds only 'a', so it has no row at all.
    assert not any(pid == "1" for pid, _ in table)
    assert round(table[("0", 165)], 6) == 0.693147


def test_idf_table_has_every_bucket(spark):
    papers = _papers(spark, ["a b", "a", None])
    idf = tfidf.idf_weights(papers, ["title_all_words", "abstract_10"])
    counts = {r["variant"]: r["n"] for r in idf.groupBy("variant").agg(F.count("*").alias("n")).collect()}
    assert counts == {"title_all_words": 1000, "abstract_10": 10}
    empty = idf.where("variant = 'title_all_words' AND bucket = 372").first()
    # The null title is read as '' and lands in bucket 372.
    assert empty["doc_freq"] == 1 and empty["papers"] == 3
    assert math.isclose(empty["idf"], math.log(4 / 2))


def test_dot_products_match_brute_force(spark):
    papers = _papers(spark, ["a b b", "b c", "", "", "a d"])
    vectors = tfidf.paper_vectors(papers, ["title_all_words"])
    a = vectors.alias("a")
    b = vectors.alias("b")
    pairs = a.join(b, F.col("a.paper_id") < F.col("b.paper_id")).select(
        F.col("a.paper_id").alias("x"), F.col("b.paper_id").alias("y"),
        dot(F.col("a.title_all_words"), F.col("b.title_all_words")).alias("d"),
    )
    got = {(r["x"], r["y"]): round(r["d"], 6) for r in pairs.collect()}
    assert got[("0", "1")] == 0.960906
    assert got[("0", "4")] == 0.480453
    assert got[("2", "3")] == 0.480453
    assert sum(1 for v in got.values() if v != 0.0) == 3


@pytest.mark.parametrize(
    "a, b, shares, count",
    [
        ("a,b", "b", 1, 1),
        ("a, b", "b", 0, 0),
        ("a,", "x,", 0, 0),
        ("a,a", "a,a", 1, 4),
        (None, "a", 0, 0),
        (",", "", 0, 0),
        ("", "", 1, 1),
    ],
)
def test_author_entries(spark, a, b, shares, count):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    row = df.select(
        shares_author(author_entries(F.col("a")), author_entries(F.col("b"))).alias("s"),
        shared_author_count(author_entries(F.col("a")), author_entries(F.col("b"))).alias("c"),
    ).first()
    assert (row["s"], row["c"]) == (shares, count)


def test_journal_year_and_orientation(spark):
    df = spark.createDataFrame(
        [(None, None, 1995, 2001, "A", "B"), ("j", "j", 2000, 2000, "A", "B"), ("j", "k", 1996, 1995, "A", "B")],
        "ja string, jb string, ya int, yb int, a string, b string",
    )
    rows = df.select(
        same_journal(F.col("ja"), F.col("jb")).alias("sj"),
        year_gap(F.col("ya"), F.col("yb")).alias("gap"),
        citing_id(F.col("ya"), F.col("yb"), F.col("a"), F.col("b")).alias("src"),
        cited_id(F.col("ya"), F.col("yb"), F.col("a"), F.col("b")).alias("dst"),
    ).collect()
    assert [tuple(r) for r in rows] == [(0, 6, "B", "A"), (1, 0, "A", "B"), (0, 1, "A", "B")]


def test_optional_empty_token_and_trimmed_author_rules(spark):
    df = spark.createDataFrame([(0, " A  b "), (1, None)], "id int, text string")
    rows = tokenize(df, "text", "t", drop_empty_tokens=True).orderBy("id").collect()
    assert [r["t"] for r in rows] == [["a", "b"], []]
    pair = spark.createDataFrame([("a, b", "b")], "a string, b string")
    row = pair.select(
        shares_author(author_entries(F.col("a"), trim=True), author_entries(F.col("b"), trim=True)).alias("s")
    ).first()
    assert row["s"] == 1


def test_pairs_carry_no_weights_of_their_first_paper(spark):
    papers = spark.createDataFrame(
        [(str(i), 1999, f"quark {'mass ' * 200}{i}", "A. Author", "J", f"lattice gauge {'field ' * i}theory") for i in range(4)], tables.PAPERS_SCHEMA)
    pairs = spark.createDataFrame([("1", "2"), ("3", "3")], "src string, dst string")
    side = features.paper_side(papers)
    joined = features.attach_endpoints(pairs, side)
    carried = {f.name: f.dataType.simpleString() for f in joined.schema if f.name.startswith("s_")}
    assert not any("double" in kind for kind in carried.values())
    vectors = {r["paper_id"]: r for r in tfidf.paper_vectors(papers, ["abstract", "title"]).collect()}
    for row in features.pair_features(pairs, side).collect():
        for name in ("abstract", "title"):
            a, b = vectors[row["src"]][name], vectors[row["dst"]][name]
            assert row[f"{name}_dot"] == pytest.approx(sum(w * b.get(i, 0.0) for i, w in a.items()))
