"""Repeated lines, spelling variants and hard negatives against brute force, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qsoline.llm import hard_negatives, line_dedup, neighbours, spellings
from tests.conftest import duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_lines_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = duck(root).execute(line_dedup.DOCUMENT_LINES_SQL).fetchall()
    assert rows_of(line_dedup.document_lines(spark, root).collect()) == rows_of(want)


def test_repeated_lines_stay_in_one_document(spark):
    # Texts made up for the test; the long line also comes with other case and white space.
    line = "Every page of this site ends with the same words."
    rows = [(1, f"a\n{line}\n\n{line}", "x"), (2, f"\t{line.upper()}\r\nb", "x"), (3, line, "x"), (4, f"{line}\nü\n{line}", "x"),
            (None, f"{line}\nno id", "x"), (5, "short\nshort", "x"), (6, None, "x"), (7, "", "x"), (8, "É" + line[1:], "x"),
            (3, line, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = line_dedup.drop_repeated_lines(docs)
    kept = sorted(((r["doc"]["doc_id"] or 0, r["doc"]["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()),
                  key=repr)
    assert kept == sorted([(1, "a\n", 4, 2), (2, "b", 2, 1), (3, "", 1, 1), (3, "", 1, 1), (4, f"{line}\nü\n{line}", 3, 0),
                           (0, "no id", 2, 1), (5, "short\nshort", 2, 0), (6, None, 1, 0), (7, "", 1, 0),
                           (8, "É" + line[1:], 1, 0)], key=repr)
    assert got.select("doc.*").columns == docs.columns
    assert line_dedup.drop_repeated_lines(docs.limit(0)).isEmpty()


def test_very_long_text_is_cut_at_its_positions(spark):
    # Made-up texts: many repeated lines between lines of their own.
    shared = [f"a notice that stands in every one of these documents, number {i}" for i in range(3000)]
    texts = ["\n".join(x for i, line in enumerate(shared) for x in (line, f"{d}-{i}")) for d in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc"]["doc_id"]: r["doc"]["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {d: texts[d] if d == 5 else "\n".join(f"{d}-{i}" for i in range(3000)) for d in range(6)}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("frequent", [1, 5, 64])
def test_close_words_match_all_pairs(spark, frequent):
    # Made-up words of few letters, so that many grams are frequent and many words are close.
    rng = random.Random(frequent)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 12))) for _ in range(700)}
    words |= {w[:i] + w[i + 1:] for w in list(words)[:200] if len(w) > 5 for i in (0, len(w) // 2, len(w) - 1)}
    counts = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = {tuple(sorted((r["a"], r["b"]))) for r in spellings.close_words(counts, frequent=frequent).collect()}
    assert got == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_odd_letters_tell_words_apart():
    # Made-up words, and each with a letter added, left out or replaced.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(5, 14))) for _ in range(300)]
    differ = lambda a, b: (spellings.odd_letters(a) ^ spellings.odd_letters(b)).bit_count()
    for word in words:
        i, letter = rng.randrange(len(word)), rng.choice("abzéÿ")
        assert max(differ(word, word[:i] + new + word[j:]) for new in ("", letter) for j in (i, i + 1)) <= 2
    assert sum(differ(a, b) <= 2 for a, b in zip(words, words[1:])) < 15


def test_forms_and_roots(spark):
    # Made-up words: a chain of forms, a tie, a word of one letter repeated and one without any close word.
    counts = {"colour": 40, "colours": 20, "colors": 6, "color": 3, "harbor": 8, "harbot": 8, "harbok": 4, "lonely": 5,
              "x" * 3000: 4, "x" * 2999: 2}
    got = {r["word"]: (r["n_near"], r["form"], r["root"]) for r in spellings.spelling_forms(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == {"colour": (2, None, "colour"), "colours": (2, "colour", "colour"), "colors": (2, "colours", "colour"),
                   "color": (2, "colour", "colour"), "harbor": (2, None, "harbor"), "harbot": (2, None, "harbot"),
                   "harbok": (2, "harbor", "harbor"), "lonely": (0, None, "lonely"), "x" * 3000: (1, None, "x" * 3000),
                   "x" * 2999: (1, "x" * 3000, "x" * 3000)}


def test_words_of_odd_texts(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(1, "Straße×ÉCOLE école", 1), (None, "ŒUVRE straße", 1), (2, None, 1), (3, "", 1)],
                                 "doc_id long, text string, word int")
    got = {r["word"]: r["n"] for r in spellings.corpus_words(docs).collect()}
    assert got == {"straße×École": 1, "école": 1, "uvre": 1, "straße": 1}
    assert spellings.document_spellings(docs.limit(0)).isEmpty()
    assert [r["word"] for r in spellings.document_spellings(docs, min_count=1).collect() if r["n_near"]] == []


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for size, top in ((1, 2), (8, 300), (13, 1 << 24)):
        anchors, rows = rng.integers(-top, top, (5, size)), rng.integers(-top, top, (40, size))
        got = hard_negatives.looked_up_scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
        assert (got == rows @ anchors.T).all()


def negatives_by_hand(rows):
    steps = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(steps[a][1], steps[b][1]))
    found = []
    for a in (i for i in steps if i % 5 == 0):
        others = sorted((i for i in steps if i != a and len(steps[i][1]) == len(steps[a][1])), key=lambda i: (-score(a, i), i))
        for p in [i for i in others if steps[i][0] == steps[a][0]][:5]:
            fit = [i for i in others if steps[i][0] != steps[a][0]
                   and 50 * score(a, p) <= 100 * score(a, i) <= 95 * score(a, p)]
            found += [(a, p, n + 1, i, score(a, p), score(a, i)) for n, i in enumerate(fit[:3])]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    # Made-up vectors with many equal scores, two lengths and unusable rows.
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(3 if i % 4 else 9)], rng.randint(0, 2)) for i in range(120)]
    unusable = [(None, [1.0] * 3, 1), (200, None, 1), (201, [1.0] * 3, None), (202, [1.0, None, 1.0], 1), (203, [], 1),
                (204, [float("nan"), 1.0, 1.0], 1), (205, [float("inf"), 1.0, 1.0], 1), (210, [1e30, 1.0, 1.0], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    vectors = spark.createDataFrame(rows + rows[:9] + unusable, schema).withColumn("score", F.lit("x"))
    for block in (hard_negatives.BLOCK_ROWS, 16):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
        assert sorted(map(tuple, got.collect())) == negatives_by_hand(rows)
    assert hard_negatives.embedding_negatives(vectors.limit(0)).isEmpty()


def test_few_vectors_are_all_neighbours(spark):
    # Made-up vectors: five of one length, all of them queries, and a lonely one of another length.
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(5)] + [(9, [1.0, 2.0])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    want = {i: sorted((j for j in range(5) if j != i), key=lambda j: -(unit[i] @ unit[j])) for i in range(5)}
    assert {i: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == i] for i in range(5)} == want
    assert len(got) == 20
