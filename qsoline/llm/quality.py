"""Text quality as a sparse ensemble of readable rules.

Statistics of the whole text (lengths, repetition, capitals, symbols) feed small
boosted trees.  Every path of a tree is a rule, a conjunction of thresholds on
those statistics; a lasso logistic regression gives most rules weight zero.  The
remaining ones become one Spark expression that scores a document.

A null text counts as empty, and an empty text has all statistics zero and is
scored like any other.  Without labelled rows every score is 0.5; with one
label only, it is that label's share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from qsoline.llm.common import in_fold, labelled_sample
from qsoline.sources.tables import read_table

STATISTICS = ("chars", "words", "word_length", "distinct_words", "repeated_words", "capitals",
              "digits", "symbols", "exclamations", "bars", "sentence_marks", "line_length")
_TYPE = StructType([StructField(s, DoubleType()) for s in STATISTICS])

TRAINING_ROWS_PER_LABEL = 6000
THRESHOLD = 0.3
HELD_OUT = (5, 0)  # folds, held-out fold

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~[]"


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text."""
    if not text:
        return (0.0,) * len(STATISTICS)
    data = text.encode("utf-8", "replace")
    words = data.split()
    size, n = len(data), max(len(words), 1)

    def share(chars: bytes) -> float:
        return (size - len(data.translate(None, chars))) / size

    return (float(np.log1p(size)), float(np.log1p(len(words))), (size - len(words)) / n,
            len(set(words)) / n, sum(map(eq, words, islice(words, 1, None))) / n,
            share(_CAPITALS), share(_DIGITS), share(_SYMBOLS), data.count(b"!") / n,
            data.count(b"|") / n, (data.count(b".") + data.count(b",")) / n,
            float(np.log1p(size / (data.count(b"\n") + 1))))


@F.arrow_udf(_TYPE)
def statistics(text: pa.Array) -> pa.Array:
    """``STATISTICS`` of each text, as a struct of doubles."""
    rows = np.array([text_statistics(t.as_py()) for t in text], dtype=float)
    rows = rows.reshape(len(text), len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, is_above, threshold)`` conditions and its weight."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([(x[:, j] > t) == above for j, above, t in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of label 1: ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 from a ``STATISTICS`` struct, as a Spark expression."""
        terms = [F.when(reduce(Column.__and__,
                               [stats[STATISTICS[j]] > t if above else stats[STATISTICS[j]] <= t
                                for j, above, t in rule.conditions]), rule.weight).otherwise(0.0)
                 for rule in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        return [f"{r.weight:+.2f} " + " and ".join(
            f"{STATISTICS[j]} {'>' if above else '<='} {t:.4g}" for j, above, t in r.conditions)
            for r in sorted(self.rules, key=lambda r: -abs(r.weight))]


def _best_split(codes: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, cuts: int):
    """``(gain, statistic, cut)`` of the split that lowers the logistic loss most."""
    best = (1e-6, -1, -1)
    total_g, total_h = gradient.sum(), hessian.sum()
    for j in range(codes.shape[1]):
        g = np.cumsum(np.bincount(codes[:, j], gradient, cuts + 1))[:-1]
        h = np.cumsum(np.bincount(codes[:, j], hessian, cuts + 1))[:-1]
        gain = g**2 / (h + 1) + (total_g - g)**2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
        gain[(h < 1) | (total_h - h < 1)] = 0
        if gain.max(initial=0) > best[0]:
            best = (float(gain.max()), j, int(gain.argmax()))
    return best


def tree_rules(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 40,
               depth: int = 3, cuts: int = 32) -> list[Rule]:
    """Distinct paths of boosted trees over the statistics."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, cuts + 2)[1:-1])) for c in x.T]
    codes = np.column_stack([np.searchsorted(e, c, side="left")
                             for e, c in zip(edges, x.T, strict=True)])
    margin, found = np.zeros(len(y)), {}
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = (y - p) * weight, p * (1 - p) * weight
        nodes = [((), np.arange(len(y)))]
        for level in range(depth + 1):
            grown = []
            for path, rows in nodes:
                if path:
                    found[tuple(sorted(path))] = None
                gain, j, cut = (_best_split(codes[rows], gradient[rows], hessian[rows], cuts)
                                if level < depth else (0, -1, -1))
                if j < 0 or cut >= len(edges[j]):
                    margin[rows] += 0.3 * gradient[rows].sum() / (hessian[rows].sum() + 1)
                    continue
                above = codes[rows, j] > cut
                threshold = float(edges[j][cut])
                grown += [((*path, (j, True, threshold)), rows[above]),
                          ((*path, (j, False, threshold)), rows[~above])]
            nodes = grown
    return [Rule(conditions) for conditions in found]


def lasso_logistic(features: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float,
                   steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of an L1-penalised logistic regression (accelerated proximal steps)."""
    weight = weight / weight.sum()
    design = np.column_stack([np.ones(len(y)), features]).astype(float)
    v = np.ones(design.shape[1])
    for _ in range(20):
        v = design.T @ (weight * (design @ v))
        norm = np.linalg.norm(v)
        v /= norm
    step = 4 / norm
    coef = previous = np.zeros(design.shape[1])
    for k in range(steps):
        ahead = coef + k / (k + 3) * (coef - previous)
        error = 1 / (1 + np.exp(-(design @ ahead))) - y
        moved = ahead - step * (design.T @ (weight * error))
        shrunk = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        shrunk[0] = moved[0]
        previous, coef = coef, shrunk
    return float(coef[0]), coef[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 5e-4) -> RuleModel:
    """Fit the ensemble to statistics ``x`` and 0/1 labels ``y``."""
    if len(y) == 0:
        return RuleModel(0.0, ())
    share = float(np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3))
    if y.min() == y.max():
        return RuleModel(float(np.log(share / (1 - share))), ())
    candidates = tree_rules(x, y, weight / weight.mean())
    if not candidates:
        return RuleModel(float(np.log(share / (1 - share))), ())
    intercept, coef = lasso_logistic(np.column_stack([r.holds(x) for r in candidates]), y, weight,
                                     penalty)
    rules = [Rule(r.conditions, float(w)) for r, w in zip(candidates, coef, strict=True) if abs(w) > 1e-6]
    return RuleModel(intercept, tuple(rules))


def train_quality(docs: DataFrame, labels: DataFrame,
                  rows_per_label: int = TRAINING_ROWS_PER_LABEL) -> RuleModel:
    """Fit to a bounded sample of labelled documents outside the held-out fold.

    Only the statistics of at most ``rows_per_label`` documents of each label
    reach the driver.
    """
    sample = labelled_sample(docs, labels, "quality", *HELD_OUT, per_class=rows_per_label)
    rows = (sample.select("doc_id", "label", "weight", statistics("text").alias("s"))
            .select("doc_id", "label", "weight", "s.*").toPandas().sort_values(["doc_id", "label"]))
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float),
                     rows["weight"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per row: ``doc_id, held_out, score, predicted``."""
    return (docs.select("doc_id", statistics("text").alias("s"))
            .select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"),
                    model.score(F.col("s")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good_quality(docs: DataFrame, model: RuleModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    values = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return (docs.select(values, statistics("text").alias("s"))
            .where(model.score(F.col("s")) >= threshold).select("row.*"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, root, "labels")))
