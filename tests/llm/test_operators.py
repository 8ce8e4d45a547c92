"""Every operator against a plain version, on small rows with odd ones among them."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from citegraph.llm import (
    edit_fingerprints, jaccard_join, jobs, mixing, packing, personal_data, repeated_passages, text_likelihood, token_counts,
    toxicity, vector_search,
)


def made_up_texts(n: int, seed: int = 1) -> list[tuple]:
    """Random words with copies, near copies, shared runs, empty and null texts."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    shared = [rng.choice(words) for _ in range(20)]
    texts: list[str | None] = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(1, 60))]
        if i % 4 == 0:
            text = text[:10] + shared + text[10:]
        if i % 5 == 0 and i > 5 and texts[i - 5]:
            text = texts[i - 5].split()
            text[rng.randrange(len(text))] = "edited"
        texts.append("\n".join(text) if i % 3 else " ".join(text))
    texts[3], texts[7], texts[9] = None, "", " \t "
    texts[11] = texts[12]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_texts(80), "doc_id long, text string").repartition(5).cache()


def rows(df):
    return {r[0]: r for r in df.collect()}


def test_spans_and_masks(spark):
    # Invented addresses and numbers.
    text = "é mail a.b@c-d.org, card 4111 1111 1111 1111, call +49 30 1234567-8 from 10.0.0.255 not 10.0.0.256"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = rows(personal_data.find_spans(df))
    assert [(s.kind, text[s.start:s.end]) for s in found[1].spans] == [
        ("email", "a.b@c-d.org"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567-8"), ("ip", "10.0.0.255")]
    assert found[2].spans == [] and found[3].spans == []
    masked = rows(personal_data.mask(df))
    assert masked[1].text == "é mail [EMAIL], card [CARD], call [PHONE] from [IP] not 10.0.0.256"
    assert masked[2].text is None


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from public descriptions of the format, none of a real account.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES9121000418450200051332", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    data = [(i, f"IBAN {number}{after}") for i, (number, after) in enumerate(
        (n, a) for n in numbers for a in (" BIC KREDBEBB", " EUR 500", " 12", " A", ", paid", ""))]
    df = spark.createDataFrame(data, "doc_id long, text string")
    found, masked = rows(personal_data.find_spans(df)), rows(personal_data.mask(df))
    for i, text in data:
        number = numbers[i // 6]
        assert [text[s.start:s.end] for s in found[i].spans if s.kind == "iban"] == [number]
        assert masked[i].text == text.replace(number, "[IBAN]")


def test_repeats_match_brute_force(documents):
    found = rows(repeated_passages.remove_repeats(documents, window=5))
    first, texts = {}, {k: (t or "").split() for k, t in made_up_texts(80)}
    for k, words in texts.items():
        for i in range(len(words) - 4):
            first.setdefault(tuple(words[i : i + 5]), k)
    for k, words in texts.items():
        gone = {i + j for i in range(len(words) - 4) if first[tuple(words[i : i + 5])] < k for j in range(5)}
        assert found[k].kept == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[k].n_words, found[k].n_removed) == (len(words), len(gone))


def test_repeats_across_ranges(documents, monkeypatch):
    whole = rows(repeated_passages.remove_repeats(documents, window=5))
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 1500)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2000)
    assert rows(repeated_passages.remove_repeats(documents, window=5)) == whole


def test_similar_texts_match_brute_force(documents):
    sets = {}
    for k, t in made_up_texts(80):
        w = (t or "").lower().split()
        sets[k] = {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))}
    root = {k: k for k in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = rows(jaccard_join.similar_texts(documents, shingle_words=3, percent=80))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), root[k]) for k in sets}


def test_similar_texts_do_not_depend_on_buckets(documents, monkeypatch):
    whole = rows(jaccard_join.similar_texts(documents, shingle_words=3, percent=80))
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 300)
    assert rows(jaccard_join.similar_texts(documents, shingle_words=3, percent=80)) == whole


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    data = [(1, a), (1, a), (2, a), (2, a + " end"), (None, a), (3, b), (3, b), (None, c), (None, c), (None, c + " end"),
            (4, d), (5, None), (5, None), (6, ""), (None, None), (None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 7 and set(kept) - {(None, c), (None, c + " end")} == {(1, a), (3, b), (4, d), (5, None), (6, ""), (None, None)}


def test_likelihood_is_a_distribution_and_counts_words(documents):
    learn = documents.withColumn("learn", documents.doc_id % 5 != 1)
    found = rows(text_likelihood.score_texts(learn))
    texts = {k: [*(t or "").translate({c: c + 32 for c in range(65, 91)}).split(), None] for k, t in made_up_texts(80)}
    seen = [w for k, t in texts.items() if k % 5 != 1 for w in t]
    counts = {w: seen.count(w) for w in set(seen)}
    for k, t in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (len(seen) + 0.5 * (len(counts) + 1))) for w in t)
        assert found[k].base_score == pytest.approx(base)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(t), sum(w in counts for w in t), len(seen))
        assert found[k].score <= 0


def test_partial_matching_sums_to_one():
    import pyarrow as pa

    codes, _ = text_likelihood.contexts(pa.array(["abracadabra", "abraham"]))
    levels = [text_likelihood.Level(k, codes, np.ones(len(codes))) for k in range(4, -1, -1)]
    for context in (codes[3], codes[8], np.uint64(0x7A7A7A7A7A)):
        every = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert np.exp(text_likelihood.log_probabilities(every, levels)).sum() == pytest.approx(1)


def plain_log10(text: str, learnt: list[str]) -> float:
    """Prediction by partial matching with dictionaries, one symbol at a time."""
    order, end = text_likelihood.ORDER, text_likelihood.END
    counts: dict[bytes, dict[int, int]] = {}
    padded = [bytes([end] * order) + t.encode() + bytes([end]) for t in (*learnt, text)]
    for t in padded[:-1]:
        for i in range(order, len(t)):
            for k in range(order + 1):
                follow = counts.setdefault(t[i - k : i], {})
                follow[t[i]] = follow.get(t[i], 0) + 1
    total, t = 0.0, padded[-1]
    for i in range(order, len(t)):
        out: set[int] = set()
        for k in range(order, -1, -1):
            follow = {s: n for s, n in counts.get(t[i - k : i], {}).items() if s not in out}
            space = sum(follow.values()) + len(follow)
            if t[i] in follow:
                total += np.log10(follow[t[i]] / space)
                break
            if follow:
                total += np.log10(len(follow) / space)
            out |= set(follow)
        else:
            total -= np.log10(256 - len(out))
    return total


@pytest.mark.parametrize("bucket_bytes", [text_likelihood.BUCKET_BYTES, 400])
def test_likelihood_matches_plain_version(documents, monkeypatch, bucket_bytes):
    monkeypatch.setattr(text_likelihood, "BUCKET_BYTES", bucket_bytes)
    found = rows(text_likelihood.score_texts(documents.withColumn("learn", documents.doc_id % 5 != 1)))
    learnt = [t or "" for k, t in made_up_texts(80) if k % 5 != 1]
    for k, t in made_up_texts(80)[:24]:
        assert found[k].score == pytest.approx(plain_log10(t or "", learnt), rel=1e-5)


def test_likelihood_of_unseen_texts_beats_word_counts(spark):
    rng = random.Random(4)
    data = []
    for i in range(200):  # made-up words: the last letter follows from the first, which lies five bytes before it
        word, text = 0, []
        for _ in range(60):
            word = (3 * word + rng.randrange(4)) % 16
            text.append(f"{chr(97 + word)}oooo{chr(65 + 5 * word % 16)}")
        data.append((i, " ".join(text), i % 5 != 0))
    held_out = text_likelihood.score_texts(spark.createDataFrame(data, "doc_id long, text string, learn boolean")).where("not learn").collect()
    assert len(held_out) == 40 and all(r.score > r.base_score for r in held_out)


def test_token_counts_are_stored_once(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    definition = open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8").read()
    encoder, cache = Tokenizer.from_str(definition), str(tmp_path / "counts")
    for _ in range(2):
        found = rows(token_counts.count_tokens(documents, definition, cache))
        assert {k: r.n_tokens for k, r in found.items()} == {
            k: len(encoder.encode(t or "", add_special_tokens=False)) for k, t in made_up_texts(80)}
    assert spark.read.option("recursiveFileLookup", True).parquet(cache).count() == len({t or "" for _, t in made_up_texts(80)})


def test_fingerprints(documents):
    found = rows(edit_fingerprints.fingerprint_with_edits(documents))
    texts = [t or "" for _, t in made_up_texts(80)]
    for k, text in enumerate(texts):
        n, following = len(text), texts[(k + 1) % 80]
        assert found[k].edited == text[: n - n // 4] + following[: n // 4] and found[k].n_chars == n
    assert found[11].fingerprint == found[12].fingerprint and found[11].near_next == 1
    long = [k for k, t in enumerate(texts) if len(t) > 150 and k != 11]
    assert np.mean([found[k].near_edited for k in long]) > np.mean([found[k].near_next for k in long]) + 0.3
    copies = edit_fingerprints.near_copies(edit_fingerprints.fingerprint_with_edits(documents))
    assert (12, 11) in {(r.doc_id, r.copy_of) for r in copies.collect()}


def test_nearest_match_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((300, 16)).round(3)
    vectors[5] = vectors[6]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16)]
    df = spark.createDataFrame(data, "id long, vector array<double>")
    found = vector_search.nearest(df.where("id % 20 = 0"), df, k=5).collect()
    right = 0
    for q in range(0, 300, 20):
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:5]
        right += len(set(best) & {r.id for r in found if r.query_id == q})
    assert len(found) == 75 and right >= 0.9 * 75


def test_packing_keeps_budget(spark):
    df = spark.createDataFrame([(i, i * i % 900) for i in range(500)] + [(500, None), (501, 99_999)], "doc_id long, n_tokens long")
    packed = packing.pack(df, buckets=4, budget=5000).toPandas()
    assert len(packed) == 502 and (packed.padded_length >= packed.n_tokens.fillna(0)).all()
    sums = packed.groupby("batch_id").padded_length.agg(["sum", "size"])
    assert ((sums["sum"] <= 5000) | (sums["size"] == 1)).all()


def test_batches_count_tokens_not_words(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["one two three", "https://example.org/" + "a1-b2_" * 500, None, "", "Donaudampfschifffahrt " * 40]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    encoder = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    lengths = {k: len(encoder.encode(t or "", add_special_tokens=False)) + 1 for k, t in enumerate(texts)}
    for packed in (jobs.packed_batches(spark, str(tmp_path)),
                   corpus_pipeline.pack_batches(spark, jobs.read(spark, str(tmp_path), "documents"), str(tmp_path))):
        assert {r.doc_id: r.n_tokens for r in packed.collect()} == lengths


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    data = []
    for i in range(600):  # invented insults among invented words
        words = [f"w{rng.randrange(200)}" for _ in range(40)] + (["blockhead", "nitwit"] if i % 4 == 0 else [])
        rng.shuffle(words)
        data.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame([*data, (600, None, None)], "doc_id long, text string, toxic int")
    scored = toxicity.score(df.where("doc_id >= 450"), toxicity.train(df.where("doc_id < 450"))).toPandas()
    known = scored[scored.toxic.notna()]
    assert ((known.toxicity >= 0.5) == (known.toxic == 1)).mean() > 0.95
    assert scored.toxicity.between(0, 1).all()


def test_mixing_meets_targets(spark):
    rng = random.Random(6)
    data = []
    for i in range(400):
        kind = "a" if i % 4 else "b"
        data.append((i, " ".join(f"{kind}{rng.randrange(30)}" for _ in range(rng.randint(5, 50))), kind))
    df = spark.createDataFrame(data, "doc_id long, text string, domain string")
    rated = mixing.mixing_rates(df, df, {"a": 0.5, "b": 0.5}).toPandas()
    tokens = rated.text.str.split().str.len() * rated.rate
    assert (rated.rate >= 0).all() and abs(tokens[rated.domain == "a"].sum() / tokens.sum() - 0.5) < 0.03


def test_rates_come_close_without_rare_domains(spark):
    rng = np.random.default_rng(1)
    scores = rng.standard_normal((3000, 5))
    scores[np.arange(3000), rng.choice(3, 3000, p=[0.6, 0.3, 0.1])] += 6
    membership = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    tokens, targets = rng.integers(10, 500, 3000), np.array([0.55, 0.13, 0.13, 0.13, 0.06])
    members = spark.createDataFrame([(int(n), p.tobytes()) for n, p in zip(tokens, membership)], "tokens long, membership binary").coalesce(2)
    rate = mixing.rates(membership, mixing.fit_prices(members, targets))
    assert np.abs((tokens * rate) @ membership / tokens.sum() - targets).sum() < 0.01


def test_classifier_learns_from_different_texts(spark):
    few = [("a b c", "x"), ("d e f", "y"), ("a d g", "x")]
    once, often = (spark.createDataFrame([*few, *[few[0]] * n], "text string, domain string") for n in (0, 500))
    assert np.allclose(mixing.train_classifier(once, ["x", "y"]), mixing.train_classifier(often, ["x", "y"]), atol=1e-3)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int, domain string, learn boolean, n_tokens long")
    for result in (
        personal_data.span_report(empty), repeated_passages.remove_repeats(empty), jaccard_join.similar_texts(empty),
        text_likelihood.score_texts(empty), edit_fingerprints.fingerprint_with_edits(empty), packing.pack(empty),
        toxicity.score(empty, toxicity.train(empty)), mixing.mixing_rates(empty, empty, {"a": 1.0, "b": 1.0}),
    ):
        assert result.count() == 0


def test_words_counted_one_by_one_make_the_same_counts(documents):
    from tokenizers import Tokenizer

    import pyarrow as pa

    definition = open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8").read()
    other = open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8").read()
    assert token_counts.takes_words_alone(definition) and not token_counts.takes_words_alone(other)
    rng = random.Random(8)
    # Made-up texts from characters that normalizers and patterns treat in special ways.
    signs = [" ", "\n", "\t", "\x0b", "\x1c", " ", " ", "́", "e", "E", "ΑΣ", "Σ", "İ", "'s", "'", "S", "9", "²", "日本", "한", "한",
             "…", "!?", "<|endoftext|>", "<|startoftext|>", "<|end", "oftext|>", "🙂", "‍", "ß", "ﬁ", "ͅ", "\x00", "﻿"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(4000)] + [t or "" for _, t in made_up_texts(80)] + ["", "x" * 50_000]
    for tokenizer in (definition, other):
        encoder = Tokenizer.from_str(tokenizer)
        expected = [len(encoder.encode(t, add_special_tokens=False)) for t in texts]
        assert token_counts._counter(tokenizer)(pa.array(texts)).tolist() == expected


def test_counts_of_runs_at_the_same_time(spark, documents, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    definition = open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8").read()
    clashing = documents.selectExpr("*", "'mine' as digest", "1 as tokenizer", "'old' as n_tokens")
    with ThreadPoolExecutor(3) as pool:
        found = list(pool.map(lambda _: rows(token_counts.count_tokens(clashing, definition, str(tmp_path / "counts"))), range(3)))
    assert found[0] == found[1] == found[2] and len(found[0]) == 80
    assert all(r.digest == "mine" and r.tokenizer == 1 for r in found[0].values())
    assert token_counts.count_tokens(clashing.limit(0), definition, str(tmp_path / "none")).count() == 0


def test_columns_with_the_operators_own_names_stay(spark):
    data = [(i, f"some text number {i} with words", "x", "y", "z", "w", 20) for i in range(20)]
    df = spark.createDataFrame(data, "doc_id long, text string, Row string, shard string, copy string, toxicity string, n_tokens long")
    own = ["doc_id", "text", "Row", "shard", "copy", "toxicity"]
    assert sorted(map(tuple, packing.pack(df).select(own).collect())) == sorted(row[:6] for row in data)
    drawn = mixing.draw(df.selectExpr("*", "2.0 as rate"))
    assert drawn.columns == df.columns and drawn.count() == 40 and drawn.distinct().count() == 20
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns and sorted(map(tuple, kept.collect())) == data


def test_texts_that_share_an_id_stay_if_they_differ(spark):
    texts = [" ".join(f"{x}{i}" for i in range(40)) for x in "abc"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[0]), (2, texts[2]), (3, texts[1] + " end")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, texts[0]), (1, texts[1]), (2, texts[2])]
