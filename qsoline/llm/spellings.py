"""Spelling variants: words one inserted, deleted or replaced letter apart, grouped by their usual form.

Close words are found with an index of variable-length grams.  A gram starts at each
letter of a word and grows while it is a frequent one, so that common beginnings such
as ``con`` are told apart by what follows.  Only the frequent grams, the dictionary,
are needed to cut up a word.  One edit can change no more grams of a word than lie over
its most covered letter; that bound says how many of its rarest grams a word must be
listed under so that it shares a list with every close word.  Lists are merged by a join
on gram, place and length.  Most pairs of a list have too many different letters to be
close; the others are verified by their edit distance.

The place of a gram left of an edit stays and that of one right of it moves along, so
only grams at matching places are compared.  Words are compared with words of the same
length and one letter longer, both cut up by the rules of the shorter length.

Null and empty texts hold no words, and an empty table gives no rows.  Repeated rows count
again.  Texts are read whole, however long, and counted partly before the shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qsoline.llm.common import byte_slices, staged

# Letters are A-Z, a-z and the characters from À to ÿ.  Every Latin-1 character maps to itself, to
# its lower case if it is one of A-Z, or to a space if it is no letter.
_LETTER_OR_SPACE = bytes(c if chr(c) in string.ascii_lowercase or c >= ord("À") else
                         c + 32 if chr(c) in string.ascii_uppercase else 32 for c in range(256))
MIN_LETTERS = 5
MIN_COUNT = 3
FORM_RATIO = 2  # a form is at least so many times as frequent as its variant
SHORTEST, LONGEST = 2, 5  # letters of a gram
FREQUENT = 64  # grams that more words hold are told apart by a further letter
# The dictionary is sent to every executor.  A gram is frequent if it makes up more than one in
# so many grams of its length, so each length has at most this many entries.
DICTIONARY_SIZE = 100_000


def runs_of_letters(text: str | None) -> list[str]:
    """The maximal runs of letters in a text, A-Z in lower case."""
    # characters beyond Latin-1 become "?", which is no letter either
    return (text or "").encode("latin-1", "replace").translate(_LETTER_OR_SPACE).decode("latin-1").split()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch.column(0)):
            counts = Counter()
            for text in part:
                counts.update(runs_of_letters(text.as_py()))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})


def corpus_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word stands in the texts."""
    return (docs.select("text").mapInArrow(_word_counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(word[start:start + size] for word in batch["word"] for size in range(SHORTEST, LONGEST)
                         for start in range(len(word) - size + 1))
        yield pd.DataFrame({"gram": list(counts), "words": list(counts.values())})


def frequent_grams(words: DataFrame, frequent: int = FREQUENT) -> dict[str, int]:
    """The gram dictionary: grams that stand in more than ``frequent`` places of ``words``, with their counts."""
    grams = (words.select("word").mapInPandas(_gram_counts, "gram string, words long")
             .groupBy("gram", F.length("gram").alias("size")).agg(F.sum("words").alias("words")))
    grams = staged(grams.where(F.col("words") > frequent), "spelling_grams")
    totals = grams.groupBy("size").agg(F.sum("words").alias("total"))
    # at most DICTIONARY_SIZE grams of each length
    kept = grams.join(F.broadcast(totals), "size").where(F.col("words") * DICTIONARY_SIZE > F.col("total"))
    return {r["gram"]: r["words"] for r in kept.select("gram", "words").toLocalIterator()}


def cut_into_grams(word: str, dictionary: dict[str, int], longest: int) -> list[str]:
    """The gram that starts at each letter; it grows while it is frequent and shorter than ``longest``."""
    grams = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(word) and end - start < longest and word[start:end] in dictionary:
            end += 1
        grams.append(word[start:end])
    return grams


def affected_grams(grams: list[str]) -> int:
    """The most grams that one edit can change: those over the most covered letter."""
    covered = [0] * (len(grams) + SHORTEST)
    for start, gram in enumerate(grams):
        for letter in range(start, start + len(gram)):
            covered[letter] += 1
    return max(covered)


def odd_letters(word: str) -> int:
    """A bit for each letter that stands an odd number of times in ``word``; one edit changes at most two bits."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 31  # tells a-z apart and fits an int
    return bits


def longest_gram(length: int) -> int:
    """Grams of at most half a word's letters leave enough rare ones to choose from."""
    return min(LONGEST, max(SHORTEST + 1, length // 2))


def list_keys(word: str, length: int, dictionary: dict[str, int]) -> list[tuple[str, int]]:
    """``(gram, place)`` of the lists that hold ``word`` among words of ``length`` letters and one more.

    One edit leaves all grams but :func:`affected_grams` as they are, so of that many and
    one more, taken in one order for all words, at least one is shared with every close word.
    """
    grams = cut_into_grams(word, dictionary, longest_gram(length))
    order = sorted(range(len(grams)), key=lambda i: (dictionary.get(grams[i], 0), grams[i], i))
    return [(grams[i], i) for i in order[:affected_grams(grams) + 1]]


def _list_entries(dictionary: dict[str, int], min_letters: int):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                size, letters = len(word), odd_letters(word)
                keys = list_keys(word, size, dictionary)
                rows += [(size, gram, place, word, n, letters) for gram, place in keys]
                if size > min_letters:
                    if longest_gram(size - 1) != longest_gram(size):
                        keys = list_keys(word, size - 1, dictionary)
                    # the letter more comes after the gram, or before it
                    rows += [(size - 1, gram, place, word, n, letters) for gram, place in keys if place + len(gram) < size]
                    rows += [(size - 1, gram, place - 1, word, n, letters) for gram, place in keys if place]
            yield pd.DataFrame(rows, columns=["length", "gram", "place", "word", "n", "letters"])

    return listed


def close_words(words: DataFrame, min_letters: int = MIN_LETTERS, frequent: int = FREQUENT) -> DataFrame:
    """Pairs ``a, a_n, b, b_n`` of words exactly one edit apart, each pair once.

    ``words`` has distinct words ``word`` of at least ``min_letters`` letters (five or more) with ``n``.
    """
    if min_letters < 2 * SHORTEST + 1:
        raise ValueError(f"words must have at least {2 * SHORTEST + 1} letters")
    dictionary = frequent_grams(words, frequent)
    entries = staged(words.select("word", "n").mapInPandas(
        _list_entries(dictionary, min_letters),
        "length int, gram string, place int, word string, n long, letters int"), "spelling_lists")
    key = ["length", "gram", "place"]
    a = entries.where(F.length("word") == F.col("length")).select(
        *key, F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("letters").alias("a_letters"))
    b = entries.select(*key, F.col("word").alias("b"), F.col("n").alias("b_n"), "letters")
    similar = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("letters"))) <= 2
    once = (F.length("b") > F.col("length")) | (F.col("a") < F.col("b"))
    found = a.join(b, key).where(similar & once & (F.levenshtein("a", "b", 1) == 1))
    return found.select("a", "a_n", "b", "b_n").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word`` with a ``form``: where the chain of forms ends.

    Chains must not run in circles.  Each step doubles the stretch that is followed, so a
    few steps are enough; each is checkpointed in the shared folder.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_forms(words: DataFrame, min_letters: int = MIN_LETTERS, ratio: int = FORM_RATIO) -> DataFrame:
    """Per word: ``word, n, n_near, form, form_n, root``.

    ``form`` is the most frequent close word (ties: the first in code-point order) if it is
    at least ``ratio`` (two or more) times as frequent; ``root`` is where following forms ends.
    """
    pairs = staged(close_words(words, min_letters), "spelling_pairs")
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "near", "near_n")
    best = (both.groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best")))
    usual = -F.col("best.fewer") >= ratio * F.col("n")
    near = staged(best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                              F.when(usual, -F.col("best.fewer")).alias("form_n")), "spelling_forms")
    roots = follow_forms(near.where(F.col("form").isNotNull()))
    return (words.select("word", "n").join(near, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form", "form_n",
                    F.coalesce("root", "word").alias("root")))


def document_spellings(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all documents that are long and frequent enough, each with its usual form."""
    words = corpus_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    return spelling_forms(staged(words, "spelling_words"), min_letters)
