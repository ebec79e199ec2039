"""Toxicity of whole texts by a bidirectional recurrent network over word windows.

Each word enters the network twice: as a whole, and through the character
sequences that it contains, so an insult is known by its spelling even in a form
never seen in training.  The network reads windows of 32 words that overlap by
half and cover the whole text; the document's score is that of its worst window.

What words and character sequences say is measured on a bounded sample of
labelled documents; each training document gets inputs measured on the others.
A null or empty text has one empty window and is scored like any other.
Without rows of both labels every score is the share of label 1 (0.5 without rows).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from qsoline.llm import recurrent
from qsoline.llm.common import byte_slices, in_fold, labelled_sample
from qsoline.sources.tables import read_table

WINDOW, STRIDE = 32, 16
SEQUENCE_BYTES = (5, 7)  # lengths of the character sequences, in UTF-8 bytes
TABLE_BITS = 19
TRAINING_ROWS_PER_LABEL = 3000
TRAINING_MAX_CHARS = 10_000
THRESHOLD = 0.3
HELD_OUT = (4, 2)  # folds, held-out fold

_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2**64."""
    up, down = np.full(size, _FACTOR), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_features(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed features of each word, letter case and outer punctuation aside.

    Returns one table index for every byte position and sequence length (-1
    where the sequence leaves the word), after one index per word; and the
    position where each word starts.
    """
    plain = pc.utf8_trim(pc.utf8_lower(words.cast(pa.large_string())), _PUNCTUATION)
    begin, end, nothing = (pa.scalar(c, pa.large_string()) for c in ("^", "$", ""))
    marked = pc.binary_join_element_wise(begin, plain, end, nothing)
    _, offsets, data = marked.buffers()
    bounds = np.frombuffer(offsets, np.int64)[marked.offset:marked.offset + len(marked) + 1]
    text = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    up, down = (x[:len(text)] for x in _powers(1 << int(len(text) - 1).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * up, out=sums[1:])

    def place(hashes: np.ndarray, kind: int) -> np.ndarray:
        mixed = (hashes + np.uint64(kind)) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
        return ((mixed * _FACTOR) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)

    starts = bounds[:-1]
    found = [place((sums[bounds[1:]] - sums[starts]) * down[starts], 0)]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text))
    for n in SEQUENCE_BYTES:
        index = np.full(len(text), -1, np.int32)
        if len(text) >= n:
            index[:len(text) - n + 1] = place((sums[n:] - sums[:-n]) * down[:len(text) - n + 1], n)
        index[left < n] = -1
        found.append(index)
    return found, starts


def word_inputs(features: list[np.ndarray], starts: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Network inputs of each word: its own value and the highest of its sequences."""
    columns = [tables[0][features[0]]]
    for table, index in zip(tables[1:], features[1:], strict=True):
        columns.append(np.maximum.reduceat(np.where(index >= 0, table[index], 0), starts))
    return np.column_stack(columns).astype(np.float32)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the index of each word of the texts, and where each text starts."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = lists.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    return coded.dictionary, coded.indices.to_numpy(), np.concatenate([[0], ends])


def window_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the first window of every text.

    Windows lie half over each other; the last one ends with the text.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    nth = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    latest = np.maximum(sizes - WINDOW, 0)
    return (np.repeat(bounds[:-1], counts) + np.minimum(nth * STRIDE, np.repeat(latest, counts)),
            first[:-1])


def _windows(inputs: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Word inputs ``(time, windows, inputs)`` and the places that hold a word."""
    at = np.arange(WINDOW)[:, None] + starts
    filled = at < ends
    if not len(codes):
        return np.zeros((*at.shape, inputs.shape[1]), np.float32), filled
    x = inputs[codes[np.minimum(at, len(codes) - 1)]]
    x[~filled] = 0
    return x, filled


@dataclass(frozen=True)
class ToxicityModel:
    """What words and character sequences say, and the network that reads them."""

    tables: np.ndarray
    network: recurrent.Parameters
    constant: float | None = None

    def window_log_odds(self, inputs: np.ndarray, codes: np.ndarray, starts: np.ndarray,
                        ends: np.ndarray, chunk: int = 4096) -> np.ndarray:
        return np.concatenate([recurrent.log_odds(self.network, *_windows(
            inputs, codes, starts[i:i + chunk], ends[i:i + chunk]))
            for i in range(0, len(starts), chunk)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        words, codes, bounds = split_words(texts)
        inputs = (word_inputs(*word_features(words), self.tables) if len(words)
                  else np.zeros((1, len(self.tables)), np.float32))
        starts, first = window_starts(bounds)
        ends = np.repeat(bounds[1:], np.diff(first, append=len(starts)))
        worst = np.maximum.reduceat(self.window_log_odds(inputs, codes, starts, ends), first)
        return 1 / (1 + np.exp(-worst.astype(float)))


def _says(hits: np.ndarray, others: np.ndarray, n_hits: float, n_others: float) -> np.ndarray:
    """Log-odds of label 1 given a feature, drawn to zero where it is rare."""
    seen = hits + others
    odds = np.log((hits + 0.1) / (n_hits + 1)) - np.log((others + 0.1) / (n_others + 1))
    return (np.clip(odds, -4, 6) * seen / (seen + 6)).astype(np.float32)


def _measure(features, starts, per_word: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Tables of what each feature says.  per_word: documents of each label with each word."""
    spread = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(features[1])))
    tables = []
    for k, index in enumerate(features):
        words = np.arange(len(starts)) if k == 0 else spread
        ok = index >= 0
        counts = [np.bincount(index[ok], per_word[c][words[ok]], 1 << TABLE_BITS) for c in (1, 0)]
        tables.append(_says(*counts, totals[1], totals[0]))
    return np.stack(tables)


def fit_toxicity(texts: pa.Array, y: np.ndarray, weight: np.ndarray, hidden: int = 6,
                 rounds: int = 3, epochs: int = 12, parts: int = 4) -> ToxicityModel:
    """Fit to whole texts with 0/1 labels, each text represented by its worst window."""
    if len(y) == 0 or y.min() == y.max():
        share = float(np.average(y, weights=weight)) if len(y) else 0.5
        return ToxicityModel(np.zeros((0, 0), np.float32), {}, share)
    words, codes, bounds = split_words(texts)
    features, word_starts = word_features(words)
    starts, first = window_starts(bounds)
    n_windows = np.diff(first, append=len(starts))
    ends = np.repeat(bounds[1:], n_windows)

    # documents of each label and part that hold each word
    doc = np.repeat(np.arange(len(y)), np.diff(bounds))
    pairs = np.unique(doc * np.int64(len(words)) + codes)
    doc_of, word_of = pairs // len(words), pairs % len(words)
    part = np.arange(len(y)) % parts
    group = part * 2 + y.astype(int)
    counts = np.stack([np.bincount(word_of[group[doc_of] == g], minlength=len(words))
                       for g in range(2 * parts)]).reshape(parts, 2, -1)
    totals = np.bincount(group, minlength=2 * parts).reshape(parts, 2)
    tables = _measure(features, word_starts, counts.sum(0), totals.sum(0))
    inputs = [word_inputs(features, word_starts,
                          _measure(features, word_starts, counts.sum(0) - counts[k],
                                   totals.sum(0) - totals[k])) for k in range(parts)]
    window_part = np.repeat(part, n_windows)
    of_part = [np.flatnonzero(window_part == k) for k in range(parts)]

    model = ToxicityModel(tables, recurrent.new_parameters(len(tables), hidden))
    odds = np.empty(len(starts), np.float32)
    for k, rows in enumerate(of_part):  # at first the worst window is the one with the worst word
        worst = inputs[k].sum(1)
        places = np.minimum(np.arange(WINDOW)[:, None] + starts[rows], ends[rows] - 1)
        odds[rows] = worst[codes[places]].max(0)
    for round_ in range(rounds):
        top = np.lexsort((odds, np.repeat(np.arange(len(y)), n_windows)))[first + n_windows - 1]
        x = np.empty((WINDOW, len(y), len(tables)), np.float32)
        filled = np.empty((WINDOW, len(y)), bool)
        for k in range(parts):
            at = top[part == k]
            x[:, part == k], filled[:, part == k] = _windows(inputs[k], codes, starts[at], ends[at])
        network = recurrent.train(model.network, x, filled, y, weight, epochs, seed=round_)
        model = ToxicityModel(tables, network)
        if round_ < rounds - 1:
            for k, rows in enumerate(of_part):
                odds[rows] = model.window_log_odds(inputs[k], codes, starts[rows], ends[rows])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame,
                   rows_per_label: int = TRAINING_ROWS_PER_LABEL) -> ToxicityModel:
    """Fit to a bounded sample of labelled documents outside the held-out fold.

    At most ``rows_per_label`` texts of each label, of ``TRAINING_MAX_CHARS``
    characters on average at most, reach the driver.  Longer texts take part
    where there are too few others.
    """
    sample = labelled_sample(docs, labels, "toxic", *HELD_OUT, per_class=rows_per_label,
                             max_chars=TRAINING_MAX_CHARS)
    rows = sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return fit_toxicity(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float32),
                        rows["weight"].to_numpy().astype(np.float32))


def toxicity_score(text: Column, model: Broadcast) -> Column:
    """Score of each text by a broadcast ``ToxicityModel`` of fixed size."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.scores(part) for part in byte_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Per row: ``doc_id, held_out, score, predicted``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
                        toxicity_score(F.col("text"), sent).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.where(toxicity_score(F.col("text"), sent) < threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels")))
