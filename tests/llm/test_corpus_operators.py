"""Corpus operators on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bloom, embedding_links, fingerprints, mixing, near_duplicates, packing, quality, token_counts, tokens, toxicity, url_rules

DOCUMENT = "doc_id long, text string, source string, lang string, node string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty and long texts, equal rows, null ids and sources, and a column with an inner name."""
    rng = random.Random(4)
    long_text = " ".join(sentence(rng, 30_000))
    base = sentence(rng, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, " ".join(base)), (6, " ".join(base).upper()), (7, " ".join(near)), (8, "one two"), (8, "one two"), (None, "one two"), (9, "é ñ 日本語")]
    return spark.createDataFrame([(i, t, None if i == 9 else "s" + str((i or 0) % 3), "en", "x") for i, t in rows], DOCUMENT)


@pytest.fixture(scope="module")
def empty_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_near_duplicates_link_copies_and_small_edits(odd_documents, empty_documents):
    rows = near_duplicates.near_duplicate_groups(odd_documents, 0.85).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert len(rows) == 11
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9}
    assert {r["doc_id"] for r in rows if not r["kept"]} == {6, 7}
    assert near_duplicates.near_duplicate_groups(empty_documents).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        base = sentence(rng, rng.randint(40, 200))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(copy)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(documents, 0.85).collect()}
    assert got == dict(enumerate(group))


def test_cascade_is_exact_with_tight_filters(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("substring(key, 2) % 7 = 0")
    cascade = bloom.build_cascade(listed, keys, bits_per_key=2)
    assert len(cascade.levels) > 2
    wrong = keys.where(cascade.holds(F.col("key")) != (F.substring("key", 2, 9).cast("int") % 7 == 0))
    assert wrong.count() == 0


def test_url_rules_longest_wins(spark):
    urls = {
        1: ("http://WWW.Example.com/en/x?q", "www.example.com/en/", "allow"),
        2: ("https://m.example.com/en/", "example.com/en/", "block"),
        3: ("https://a.net/es/1#top", "net/es/", "block"),
        4: ("https://a.net/es", None, "allow"),
        5: ("no scheme.net/es/", None, "allow"),
        6: (None, None, "allow"),
        7: ("http://notexample.com/en/", "com/", "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, (u, _, _) in urls.items()], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {k: v[1:] for k, v in urls.items()}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 32))
    vectors = np.vstack([base, base[:20] + 0.05 * rng.standard_normal((20, 32)), np.repeat(base[:1], 5, axis=0)])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = ((unit @ unit.T) >= 0.95).sum(axis=1) - 1
    odd = [None, [0.0] * 32, [float("nan")] * 32, [1.0, None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in embedding_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(got[100 + i]["n_links"] == 0 and got[100 + i]["kept"] for i in range(len(odd)))
    assert embedding_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_mix_comes_near_targets(spark, odd_documents):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == 600 and max(r["taken_copies"] for r in mixed) <= 3
    for source in ("a", "b", None):
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["size"] * r["taken_copies"] for r in own) == pytest.approx(own[0]["target"], abs=5)
    assert mixing.mix_documents(odd_documents).count() == 11
    assert mixing.mix_documents(odd_documents.limit(0)).count() == 0


def test_fingerprints_walk_down_the_ids(odd_documents, empty_documents):
    rows = fingerprints.neighbour_fingerprints(odd_documents.where("doc_id != 8 or doc_id is null")).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == 9
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[6]["near_next"] == 1.0
    assert got[2]["fingerprint"] == "" and got[2]["near_next"] == 1.0
    assert fingerprints.neighbour_fingerprints(empty_documents).count() == 0


def test_sketches_estimate_and_merge():
    words = [f"w{i}" for i in range(6000)]
    a, b = fingerprints.sketch_texts([" ".join(words[:4000]), " ".join(words[2000:])])
    assert fingerprints.resemblance(a, b) == pytest.approx(1 / 3, abs=0.1)
    assert fingerprints.containment(a, b) == pytest.approx(1 / 2, abs=0.13)
    assert fingerprints.distinct_shingles(a) == pytest.approx(3996, rel=0.2)
    assert (fingerprints.decode_sketch(fingerprints.encode_sketch(a)) == a).all()


def test_token_ids_equal_the_tokenizers():
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    encode = tokens.text_encoder(tokens.read_definition(tokens.tokenizer_path()))
    for text in ["It's  a\ttest, isn't it?", "a\x1cb c", "ΣΑΣ ΟΔΟΣ", "İstanbul ① x² <|endoftext|>a é 日本語 👍🏽"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_ids_of_texts_encoded_together():
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    encode = tokens.batch_encoder(tokens.read_definition(tokens.tokenizer_path()))
    # Made up for the test: accents in two spellings, and the tokenizer's own names within words.
    together = [["E\u0301t\u00e9 'SUN' it's", None, "", " ", "the the \u0301 The"], ["a<|ENDOFTEXT|>b the", "<|endoftext|>", "new\u00a0word's \x1dend"]]
    for texts in together:
        expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == expected


def test_packing_is_gapless_and_complete(odd_documents, empty_documents):
    pieces = packing.pack_sequences(packing.cut_pieces(odd_documents, tokens.tokenizer_path(), 512), 512).collect()
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 512
    assert len(by_sequence) == -(-sum(p["length"] for p in pieces) // 512)
    empty = [p for p in pieces if p["doc_id"] in (1, 2)]
    assert {(p["length"], p["ids_crc32"]) for p in empty} == {(1, zlib.crc32(np.array([1], "<u4").tobytes()))}
    assert packing.pack_sequences(packing.cut_pieces(empty_documents, tokens.tokenizer_path())).count() == 0


def test_token_totals_follow_changes_once(spark, odd_documents, tmp_path):
    store = str(tmp_path / "totals")
    count = lambda docs: token_counts.count_tokens(docs, tokens.tokenizer_path(), "v1")
    total = lambda: tuple(token_counts.token_totals(spark, store).agg(F.sum("documents"), F.sum("tokens")).first())
    everything = count(odd_documents)
    n = everything.agg(F.sum("n_tokens")).first()[0]
    for _ in range(2):  # a batch delivered twice counts once
        token_counts.commit_changes(spark, store, "load", token_counts.signed_changes(None, everything))
    assert total() == (11, n)
    revised = everything.where("doc_id = 5")
    token_counts.commit_changes(spark, store, "revise", token_counts.signed_changes(revised, revised.withColumn("n_tokens", F.lit(7).cast("long"))))
    token_counts.commit_changes(spark, store, "delete", token_counts.signed_changes(everything.where("doc_id != 5 or doc_id is null"), None))
    assert total() == (1, 7)


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_scores_hold_on_held_out_rows(spark, sf_mid, job, label, least):
    truth = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).where(F.col(label).isNotNull())
    scored = job(spark, sf_mid).where("held_out").join(truth, "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_scores_without_labels(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert {r["score"] for r in quality.score_quality(odd_documents, labels).collect()} == {0.5}
    assert {r["score"] for r in toxicity.score_toxicity(odd_documents, labels).collect()} == {0.0}


def test_disguised_words_are_restored(spark):
    # Invented sentences with mild insults, disguised for the test.
    clean = spark.createDataFrame([("the idiot and the clown met a stupid moron",)] * 50, "text string")
    words = toxicity.document_words(toxicity.letter_model(clean))
    assert {"idiot", "clown", "stupid", "moron"} <= words("1d10t! c l o w n, stuuupid m0r0n")


def test_disguised_words_are_restored_whole(spark):
    # Invented sentences with mild insults, disguised for the test.
    clean = spark.createDataFrame([("you idiot and a clown met the stupid moron in the town",)] * 50, "text string")
    words = toxicity.document_words(toxicity.letter_model(clean))
    assert {"you", "idiot"} <= words("y o u i d i o t")
    assert "clown" in words("a c l o w n")
    assert {"stupid", "moron"} <= words(" ".join("youandaclownmetthetownandtheclownmetthestupidmoron"))
    assert "stupid" in words("st" + "u" * 60 + "pid") and "idiot" in words("1d" + "1" * 60 + "0t")


def test_words_of_symbols_are_restored(spark):
    # Invented sentences with mild insults, disguised for the test.
    clean = spark.createDataFrame([("the ass is a pile of shit",)] * 50, "text string")
    words = toxicity.document_words(toxicity.letter_model(clean))
    assert all("ass" in words(text) for text in ("a$$", "@$$", "(@$$!!", "a$$."))
    assert "shit" in words("$#!7") and "shit" in words("$#!7!!!")
