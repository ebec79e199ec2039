"""Language identification by rank-order profiles.

A profile lists the most frequent letter sequences of one to three characters,
the most frequent first.  A text is given the language whose profile is nearest:
the distance adds up how far each of the text's own ranks is out of place, and a
sequence missing from the profile counts as fully out of place.

Only letters count; anything else ends a word.  A text that is null or has no
letter is ``und`` with score 0, and so is every text when nothing was learned.
Equal counts are ranked by code point, and equal distances go to the language
first in the alphabet.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from qsoline.llm.common import in_fold
from qsoline.sources.tables import read_table

PROFILE_SIZE = 400
TRAINING_ROWS_PER_LANGUAGE = 2000
UNKNOWN = "und"
HELD_OUT = (4, 2)  # folds, held-out fold
_MARK = 1  # edge of a word; no letter has this code

_RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for any other character."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            lower = c.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ranked_sequences(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent letter sequences of the whole text, coded as integers.

    A mark stands before and behind each word and counts as a part of its sequences.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")].astype(np.int64)
    keep = codes > 0
    keep[1:] |= keep[:-1]  # a word keeps one mark behind it
    codes = np.concatenate([[_MARK], np.maximum(codes[keep], _MARK)])
    if len(codes) == 1:
        return np.zeros(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    triples = triples[codes[1:-1] > _MARK]  # a word end is never in the middle
    found = np.sort(np.concatenate([codes[codes > _MARK], pairs, triples]))
    first = np.flatnonzero(np.diff(found, prepend=-1))
    counts = np.diff(first, append=len(found))
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        first, counts = first[counts >= least], counts[counts >= least]
    return found[first[np.argsort(-counts, kind="stable")][:size]]


class Profiles:
    """Ranked letter sequences of each language."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.languages = sorted(ranked)
        sequences = [ranked[k] for k in self.languages]
        self.known = np.unique(np.concatenate(sequences)) if sequences else np.zeros(0, np.int64)
        # one row per known sequence and a last one for all others
        self.ranks = np.full((len(self.known) + 1, len(sequences)), -1)
        for j, s in enumerate(sequences):
            self.ranks[np.searchsorted(self.known, s), j] = np.arange(len(s))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Nearest language and how near it is, from 0 (nothing in common) to 1."""
        ranked = ranked_sequences(text) if text else np.zeros(0, np.int64)
        if not len(ranked) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, ranked)
        at[self.known[np.minimum(at, len(self.known) - 1)] != ranked] = len(self.known)
        theirs = self.ranks[at]
        out_of_place = np.abs(theirs - np.arange(len(ranked))[:, None])
        distance = np.where(theirs < 0, PROFILE_SIZE, out_of_place).sum(0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(ranked))


def learn_profiles(docs: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> Profiles:
    """Profiles from at most ``rows_per_language`` texts per ``lang`` outside the held-out fold.

    The texts are the first by a hash of their id.  Each is reduced to its own
    ranked sequences where it lies, and a sequence's place in the profile
    follows from the ranks that it has in them.  All languages are learned together,
    with one reading of the texts.
    """
    usable = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()
        & ~in_fold(F.col("doc_id"), *HELD_OUT))

    def votes(batches):
        for batch in batches:
            langs, codes, weights = [], [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                ranked = ranked_sequences(text.as_py())
                langs += [lang] * len(ranked)
                codes.append(ranked)
                weights.append(1 / (np.arange(len(ranked)) + 10.0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate(codes) if codes else [], pa.int64()),
                 pa.array(np.concatenate(weights) if weights else [], pa.float64())],
                names=["lang", "sequence", "weight"])

    # Draw a few more ids than needed before ordering them, so that no language's ids meet in one task.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    counts = usable.groupBy("lang").count()
    drawn = (usable.select("lang", "doc_id").join(F.broadcast(counts), "lang")
             .where(draw.cast("double") * F.col("count") < (1.2 * rows_per_language + 100) * 2.0**32)
             .select("lang", "doc_id").distinct())
    first = Window.partitionBy("lang").orderBy(draw, "doc_id")
    ids = (drawn.withColumn("place", F.row_number().over(first))
           .where(F.col("place") <= rows_per_language).select("lang", "doc_id"))
    # rows_per_language ids for each language
    chosen = usable.join(F.broadcast(ids), ["lang", "doc_id"], "left_semi")
    heaviest = Window.partitionBy("lang").orderBy(F.desc("weight"), "sequence")
    top = (chosen.select("lang", "text").mapInArrow(votes, "lang string, sequence long, weight double")
           .groupBy("lang", "sequence").agg(F.round(F.sum("weight"), 6).alias("weight"))
           .withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= PROFILE_SIZE))
    ranked: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "place").select("lang", "sequence").collect():
        ranked.setdefault(r["lang"], []).append(r["sequence"])
    return Profiles({k: np.array(v, np.int64) for k, v in ranked.items()})


def language(text: Column, profiles: Broadcast) -> Column:
    """``struct(lang, score)`` of each whole text, by broadcast profiles of fixed size."""

    @F.arrow_udf(_RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.value.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Per row: ``doc_id, held_out, lang_pred, score``."""
    sent = docs.sparkSession.sparkContext.broadcast(profiles)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
                        language(F.col("text"), sent).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents whose language is known."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, learn_profiles(docs))
