"""Corpus operators against brute force, libraries and held-out labels, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from qsoline.llm import (bpe, common, exact_dedup, language, licences, neighbours, packing, quality, simhash,
                         toxicity, urls)
from qsoline.llm.common import labelled_sample
from qsoline.llm.vocabularies import tokenizer_definition
from qsoline.sources.tables import read_table
from tests.conftest import duck, rows_of

# Texts made up for the tests.
ODD_TEXTS = ["", None, " ", "a b", "a  b", "a\t\nb", "Ünï <|endoftext|> don't 1²漢 \x1c!", "x" * 50_000, "a b"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a missing id, a repeated row and columns named like results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x", 1), (0, "", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, row int")


def test_exact_duplicates_match_sql(spark, odd, odd_docs):
    want = duck(odd).execute(exact_dedup.DOCUMENT_DUPLICATES_SQL).fetchall()
    assert rows_of(exact_dedup.document_duplicates(spark, odd).collect()) == rows_of(want)
    got = exact_dedup.exact_duplicates(odd_docs).collect()
    assert {r["doc_id"]: r["keep_id"] for r in got} == {
        0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 3, None: None}
    # a filter of a few bits sends more rows to the comparison and changes nothing
    assert rows_of(exact_dedup.exact_duplicates(odd_docs, bits=16).collect()) == rows_of(got)
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, 3, 6, 7, None}


def test_rows_without_copies_pass_straight_through(spark):
    for count in (2_000, 200_000):
        prints = spark.range(count).select("id", exact_dedup.text_digest(F.col("id").cast("string")).alias("digest"))
        bits = exact_dedup.filter_bits(count)
        maybe, alone = exact_dedup.split_by_filter(prints, F.col("digest"), exact_dedup.repeat_filter(prints, bits), bits)
        assert maybe.count() < 0.03 * count
        assert maybe.count() + alone.count() == count
    assert exact_dedup.filter_bits(10**12) == exact_dedup.MOST_BITS


def test_groups_join_whatever_their_size(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 3)
    rows = spark.range(2_000).select("id", F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 40).alias("k"))
    groups = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    got = common.join_groups(rows, groups, "k", "n").select("id", "k", "n", "least")
    assert rows_of(got.collect()) == rows_of(rows.join(groups, "k").select("id", "k", "n", "least").collect())


def test_one_row_of_each_text_stays(spark):
    # Texts made up for the test.
    rows = [(None, "no id"), (None, "no  id"), (None, "no id"), (4, "same row"), (4, "same row"),
            (None, "id once"), (6, "id once"), (4, "other text"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(0, "alone"), (0, "no id"), (4, "other text"), (4, "same row"), (6, "id once")]
    for bits in (16, None):
        kept = exact_dedup.drop_exact_duplicates(docs, bits).collect()
        assert sorted((r["doc_id"] or 0, " ".join(r["text"].split())) for r in kept) == want
        marked = exact_dedup.exact_duplicates(docs, bits).where("kept").collect()
        assert sorted(r["doc_id"] or 0 for r in marked) == [i for i, _ in want]
        assert len({r["text_sha256"] for r in marked}) == len(want)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [1, 64])
def test_close_fingerprints_are_connected(spark, distance, crowd):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for _ in range(6):
            v ^= 1 << rng.randrange(64)
            values.add(v)
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), distance, crowd)
    got = dict.fromkeys(values) | {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {v: r if r is not None else v for v, r in got.items()} == {v: find(v) for v in values}


def test_near_duplicates_keep_one_of_each_class(odd_docs):
    classes = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_classes(odd_docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 3, None: None}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 3, 6, 7, None}


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    # Texts made up for the test; letter case and spaces leave the fingerprint as it is.
    rows = [(1, "one two three four"), (None, "One two  three four"), (None, "quite another text without id"),
            (5, "one two three FOUR"), (5, "words that no other row has"), (7, "the same row twice"),
            (7, "the same row twice"), (None, "no id, twice"), (None, "No id, twice")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [
        (0, "no id, twice"), (0, "quite another text without id"), (1, "one two three four"),
        (5, "words that no other row has"), (7, "the same row twice")]


def test_plan_meets_the_pigeonhole_sum():
    bits = np.random.default_rng(0).integers(0, 2, (500, 64)).astype(float)
    for rows in (1_000, 10**7, 10**11):
        groups = simhash.plan_groups(bits, rows)
        assert sum(g.threshold + 1 for g in groups) == 3


def _random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    parts = ["the", "ing", " ", "  ", "\n", ".", "'s", "É", "é", "́", "\x1c", "\xa0", "²", "漢", "S", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=30)) for _ in range(count)] + [t or "" for t in ODD_TEXTS]


def test_tokens_equal_the_library():
    text = tokenizer_definition(None, bpe.TOKENIZER_FILE)
    own, library = bpe.ByteBpe(text), Tokenizer.from_str(text)
    for t in _random_texts(500):
        ids = library.encode(t, add_special_tokens=False).ids
        assert own.encode(t).tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == t


def test_kept_words_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 100_000)
    text = tokenizer_definition(None, bpe.TOKENIZER_FILE)
    own, library = bpe.ByteBpe(text), Tokenizer.from_str(text)
    rng = random.Random(3)
    # Made-up texts without spaces, as in Chinese, and one of many short words.
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in [150, 2_000] * 100]
    texts.append(" ".join(str(rng.random()) for _ in range(5_000)))
    for t in texts * 2:
        assert own.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids
        assert sum(len(k.encode()) + len(v) for c in (own._known, own._older) for k, v in c.items()) < 200_000


def test_packed_tokens_equal_the_library(spark, odd_docs):
    text = tokenizer_definition(None, packing.TOKENIZER_FILE)
    library, words = Tokenizer.from_str(text), packing.word_tokens(text)
    for t in _random_texts(500):
        assert np.frombuffer(words.text_tokens(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids
    rows = packing.pack_documents(odd_docs.where("doc_id > 0"), text).orderBy("doc_id", "start").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, t in enumerate(ODD_TEXTS[1:], 1):
        own = [r for r in rows if r["doc_id"] == i]
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == ids
        assert all(r["length"].bit_count() == 1 and r["length"] <= 2048 and r["offset"] == 0 for r in own)


def _held_out(scored, labels, label):
    rows = scored.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_and_toxicity_on_held_out_documents(spark, data_root, odd_docs):
    root = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    good, toxic = quality.train_quality(docs, labels), toxicity.train_toxicity(docs, labels)
    assert _held_out(quality.score_quality(docs, good), labels, "quality") > 0.98
    assert _held_out(toxicity.score_toxicity(docs, toxic), labels, "toxic") > 0.96
    for scored in (quality.score_quality(odd_docs, good), toxicity.score_toxicity(odd_docs, toxic)):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert quality.keep_good_quality(odd_docs, good).columns == odd_docs.columns


def test_long_texts_train_where_others_are_missing(spark):
    # Texts and labels made up for the test: label 1 has long texts only, label 0 has 3 short ones.
    rows = [(i, "x" * (15 if i % 2 or i > 4 else 5), i % 2) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = labelled_sample(docs, docs, "toxic", folds=1, fold=1, per_class=3, max_chars=10).collect()
    assert sorted((r["label"], len(r["text"]), r["weight"]) for r in sample) == [
        (0, 5, 2.0), (0, 5, 2.0), (0, 5, 2.0), (1, 15, 3.0), (1, 15, 3.0)]


def test_models_without_labels():
    assert quality.fit_rules(np.zeros((0, 12)), np.zeros(0), np.zeros(0)).rules == ()
    model = toxicity.fit_toxicity(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    assert model.scores(pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_sequences_and_distances_match_plain_python():
    def ranked(text):
        counts = {}
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            marked = f"^{word}^"
            for n in (1, 2, 3):
                for i in range(len(marked) - n + 1):
                    if marked[i:i + n] != "^":
                        counts[marked[i:i + n]] = counts.get(marked[i:i + n], 0) + 1
        return sorted(counts, key=lambda s: (-counts[s], code(s)))

    def code(sequence):
        value = 0
        for c in sequence:
            value = value << 21 | (1 if c == "^" else ord(c))
        return value

    texts = {"en": "the cat and the dog sat on the mat. ", "de": "der Hund und die Katze, der Ball! ", "x": "Éa 12 b3c "}
    for text in texts.values():
        assert language.ranked_sequences(text).tolist() == [code(s) for s in ranked(text)]
    profiles = language.Profiles({k: language.ranked_sequences(t) for k, t in texts.items()})
    for text in ("the hat ", "die Hand und ", "a "):
        own = ranked(text)
        distance = {}
        for lang in sorted(texts):
            theirs = {s: i for i, s in enumerate(ranked(texts[lang]))}
            distance[lang] = sum(abs(theirs[s] - i) if s in theirs else language.PROFILE_SIZE for i, s in enumerate(own))
        best = min(distance, key=distance.get)
        assert profiles.identify(text) == (best, 1 - distance[best] / (language.PROFILE_SIZE * len(own)))


def test_languages(spark, sf001, odd_docs):
    found = language.document_languages(spark, sf001).where("held_out")
    right = found.join(read_table(spark, sf001, "documents"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    none = language.identify_languages(odd_docs, language.Profiles({})).collect()
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}


def test_neighbours_find_nine_in_ten(spark, sf001):
    vectors = read_table(spark, sf001, "embeddings")
    rows = vectors.collect()
    ids = np.array([r["vec_id"] for r in rows])
    x = np.array([r["embedding"] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.embedding_neighbours(spark, sf001).collect()}
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = x @ x[q]
        score[q] = -2
        want |= {(ids[q], ids[i]) for i in np.lexsort((ids, -score))[:5]}
    assert len(got & want) >= 0.9 * len(want)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, 1), (0, 5), (1, 0), (1, 5), (5, 0), (5, 1)]


def test_licences(spark):
    texts = ["Licensed under the Apache Licence,\nVersion 2.0", "words\nReleased under the MIT license!", None, "..."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan_licences(df).collect()}
    assert got == {0: ("Apache-2.0", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}


def test_urls(spark):
    given = ["http://www.EXAMPLE.com/en/1", "https://a.example.com/en/2?x#y", "x://bad.org/a", "x://good.org/a",
             "no scheme", None, "x://shop.net/es/", "http://example.com"]
    df = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    marks = [("x://bad.org/", 0)] * 200 + [("x://good.org/", 1)] * 200 + [("x://other.de/", 1)] * 200
    outcomes = spark.createDataFrame(marks, "url string, good int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(df, outcomes).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("a.example.com", "/en/2", "example.com/en/", "block"), 2: ("bad.org", "/a", None, "block"),
        3: ("good.org", "/a", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("shop.net", "/es/", "net/es/", "block"), 7: ("example.com", "", None, "allow")}


def test_operators_take_empty_tables(odd_docs, spark):
    none = odd_docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicate_classes(none).count() == 0
    assert packing.pack_documents(none, tokenizer_definition(None, packing.TOKENIZER_FILE)).count() == 0
    assert licences.scan_licences(none).count() == 0
    assert bpe.encode_documents(none, tokenizer_definition(None, bpe.TOKENIZER_FILE)).count() == 0
    learned = language.learn_profiles(none.withColumn("lang", F.lit("en")))
    assert language.identify_languages(none, learned).count() == 0


def test_pipeline_ends_in_sequences(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.select("doc_id").distinct().count() > 500
    assert zlib.crc32(rows.first()["tokens"]) >= 0
