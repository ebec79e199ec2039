"""Hard negatives for contrastive training: rows of another label that score close to a positive.

A score is the exact inner product of vectors whose components are rounded down to
whole steps.  Scores are looked up instead of multiplied (the method of Four Russians):
for every group of eight dimensions, a table holds the sum of each subset of an
anchor's components.  The candidates' components are packed into bit planes, so one
byte of a plane picks the subset whose components have that bit; the sums, shifted by
the bit's place, add up to the full score.

Rows are dealt out in blocks, and each block of anchors meets each block of candidates in a task
of its own, which returns only the few best rows for each anchor.  So no label, however
common, is gathered in one task.

Rows without id or label take no part, nor do vectors that are null or hold a null,
non-finite or huge component.  Vectors of different lengths are never compared.  Rows that
repeat id, label and vector count once; equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qsoline.llm.common import staged

STEPS = 256  # steps in a component of 1.0
LARGEST = 1 << 25  # steps of a component; larger ones could overflow a score
ANCHOR_STEP = 50  # rows whose id this number divides are the anchors
POSITIVES, NEGATIVES = 5, 3
LOWEST_SHARE, HIGHEST_SHARE = 50, 95  # percent of the positive's score
BLOCK_ROWS = 4096
ANCHORS_AT_ONCE = 128
GROUP = 8  # dimensions that share a table

_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def bit_planes(steps: np.ndarray) -> np.ndarray:
    """``(planes, groups, rows)`` bytes: the bits of each component in two's complement, eight dimensions a byte."""
    count = int(max(steps.max(initial=0), -1 - steps.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits(((steps >> bit) & 1).astype(np.uint8), axis=1).T for bit in range(count)])


def subset_sums(steps: np.ndarray) -> np.ndarray:
    """``(groups, 256, anchors)`` sums of every subset of each eight components."""
    padded = np.pad(steps, ((0, 0), (0, -steps.shape[1] % GROUP)))
    return np.stack([_SUBSETS @ padded[:, g:g + GROUP].T for g in range(0, padded.shape[1], GROUP)])


def looked_up_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``(rows, anchors)`` exact inner products, from the highest bit, which counts as negative, down."""
    total = None
    for place, plane in enumerate(planes[::-1]):
        part = sums[0][plane[0]]
        for group in range(1, len(plane)):
            part += sums[group][plane[group]]
        total = -part if place == 0 else (total << 1) + part
    return total


def _matrix(block: pd.DataFrame) -> np.ndarray:
    return np.stack(block["steps"].to_numpy()).astype(np.int64)


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Some anchors at a time with their scores for all ``rows``, one line of scores for each anchor."""
    planes = bit_planes(_matrix(rows))
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[start:start + ANCHORS_AT_ONCE]
        yield some, np.ascontiguousarray(looked_up_scores(subset_sums(_matrix(some)), planes).T)


def _first(scores: np.ndarray, usable: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest usable scores; rows are in the order of their ids, which settles ties."""
    places = np.flatnonzero(usable)
    if len(places) > count:
        limit = np.partition(scores[places], -count)[-count]
        places = places[scores[places] >= limit]
    return places[np.argsort(-scores[places], kind="stable")][:count]


FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _best_positives(count: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for label, same in anchors.groupby("label"):
            alike = rows[rows["label"] == label]
            if alike.empty:
                continue
            ids = alike["vec_id"].to_numpy()
            for some, scores in _scored(same, alike):
                for anchor, line in zip(some["vec_id"], scores, strict=True):
                    found += [(anchor, None, None, ids[i], line[i]) for i in _first(line, ids != anchor, count)]
        return found

    return search


def _best_negatives(count: int, lowest: int, highest: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, ids, labels = [], rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for some, scores in _scored(anchors, rows):
            for anchor, label, positives, line in zip(some["vec_id"], some["label"], some["positives"], scores, strict=True):
                other, percent = labels != label, 100 * line
                for positive in positives:
                    least, most = lowest * positive["score"], highest * positive["score"]
                    found += [(anchor, positive["vec_id"], positive["score"], ids[i], line[i])
                              for i in _first(line, other & (percent >= least) & (percent <= most), count)]
        return found

    return search


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by a hash to ``block``, as many for each vector length as its rows need."""
    sizes = rows.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    # one row for each length of a vector
    return rows.join(sizes, "size").withColumn("block", F.pmod(F.xxhash64("vec_id", "label", "steps"), F.col("blocks")))


def _met(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """What ``search`` finds for every block of anchors and every block of rows."""
    pair = ["size", "anchor_block", "row_block"]

    def dealt(side: DataFrame, own: str, other: DataFrame, others: str) -> DataFrame:
        counts = other.select("size", F.col("blocks").alias("others")).distinct()
        return (side.join(counts, "size").withColumnRenamed("block", own)
                .withColumn(others, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1)))
                .drop("blocks", "others"))

    def both(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [] if anchors.empty or rows.empty else search(anchors, rows.sort_values("vec_id"))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"]).astype("Int64")

    return (dealt(anchors, "anchor_block", rows, "row_block").groupBy(*pair)
            .cogroup(dealt(rows, "row_block", anchors, "anchor_block").groupBy(*pair)).applyInPandas(both, FOUND))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST_SHARE, highest: int = HIGHEST_SHARE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` selects the anchors.  An
    anchor's positives are the ``positives`` best other rows of its label.  For each, the
    ``negatives`` best rows of another label are returned whose score is ``lowest`` to ``highest``
    percent of the positive's (both inclusive).
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * STEPS))
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * STEPS) < LARGEST, F.lit(False)))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & small & (F.size("embedding") > 0))
            .select("vec_id", "label", steps.alias("steps"), F.size("embedding").alias("size"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).distinct())
    rows = staged(_in_blocks(rows), "negative_rows")
    anchors = staged(_in_blocks(rows.where("is_anchor").select("vec_id", "label", "steps", "size")), "negative_anchors")
    rows = rows.drop("is_anchor")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = (_met(anchors, rows, _best_positives(positives)).withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    known = staged(anchors.join(chosen, "vec_id"), "negative_positives")
    band = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (_met(known, rows, _best_negatives(negatives, lowest, highest))
            .withColumn("rank", F.row_number().over(band)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def embedding_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding."""
    return hard_negatives(vectors, F.col("vec_id") % ANCHOR_STEP == 0)
