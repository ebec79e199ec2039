"""Near-duplicate texts by SimHash and the generalised pigeonhole principle.

A document's fingerprint has a bit set where more than half of its word
shingles have it set in their 64-bit hash.  Two fingerprints link when they
differ in at most ``max_distance`` bits (2 at most), and a document's class is
the smallest ``doc_id`` reachable over links.

Links are found without comparing all pairs.  The bits are cut into groups,
correlated bits together, and every group gets a threshold of its own such that
a pair within the distance must meet the threshold in some group; a cheapest
set of thresholds is chosen from estimated numbers of candidates.  Each
fingerprint probes the values within the threshold and candidates are verified.
Where too many fingerprints share a value, they are linked through the values
one bit away from them instead: two fingerprints differ in at most two bits
exactly when they have such a value in common.

A null text counts as empty; texts without words have fingerprint zero.  Equal
fingerprints are compared once, however many documents have them.  Rows that
repeat a ``doc_id`` each get its class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from qsoline.llm.common import join_groups, keyed_rows, row_to_keep, staged
from qsoline.llm.components import connected_components
from qsoline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SAMPLE_ROWS = 20_000  # fingerprints that the thresholds are planned on
CROWD = 64  # fingerprints that may share a value before they are linked through neighbours

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the whole text, A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), 42) for s in zip(*(words[i:] for i in range(n)))),
                         np.dtype("<u8"), len(words) - n + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf(LongType())
    def prints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py(), words_per_shingle) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return prints(text)


@dataclass(frozen=True)
class BitGroup:
    """Some bits of the fingerprint, and how many of them a probe may change (-1: none is made)."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def changes(self) -> list[int]:
        """Every change of at most ``threshold`` bits of the group."""
        found = [0]
        if self.threshold >= 1:
            found += [1 << b for b in self.bits]
        if self.threshold >= 2:
            found += [1 << a | 1 << b for a in self.bits for b in self.bits if a < b]
        return [_signed(c) for c in found]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def group_bits(bits: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Cut the 64 columns of 0/1 samples into equal groups, the most correlated together."""
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, found = set(range(64)), []
    for k in range(groups):
        size = len(left) // (groups - k)
        free = sorted(left)
        seed = free[int(related[np.ix_(free, free)].sum(1).argmax())]
        members = [seed]
        left.discard(seed)
        while len(members) < size:
            free = sorted(left)
            best = free[int(related[np.ix_(free, members)].sum(1).argmax())]
            members.append(best)
            left.discard(best)
        found.append(tuple(sorted(members)))
    return found


def _match_share(bits: np.ndarray, group: tuple[int, ...], changed: int) -> float:
    """Estimated share of pairs that differ in exactly or fewer than ``changed`` bits of a group."""
    part = bits[:, group]
    differ = 2 * part.mean(0) * (1 - part.mean(0))
    reach = np.zeros(changed + 1)
    reach[0] = 1.0
    for d in differ:  # chance of 0, 1, ... differing bits, taken as independent
        reach[1:] = reach[1:] * (1 - d) + reach[:-1] * d
        reach[0] *= 1 - d
    codes = np.packbits(part.astype(np.uint8), axis=1)
    counts = np.unique(codes, axis=0, return_counts=True)[1].astype(float)
    seen = (counts * (counts - 1)).sum() / max(len(bits) * (len(bits) - 1.0), 1.0)
    return max(float(reach.sum()), seen)


def plan_groups(bits: np.ndarray, rows: int, max_distance: int = MAX_DISTANCE) -> list[BitGroup]:
    """Groups and thresholds with the fewest estimated probes and candidates.

    By the generalised pigeonhole principle the thresholds, each plus one, must
    add up to ``max_distance + 1``.  For every number of groups a dynamic program
    allots that sum; the cheapest plan wins.
    """
    best: tuple[float, list[BitGroup]] | None = None
    for groups in range(1, max_distance + 2):
        parts = group_bits(bits, groups)
        # cost and thresholds of the groups so far, by the sum allotted to them
        plans: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for part in parts:
            grown: dict[int, tuple[float, tuple[int, ...]]] = {}
            for spent, (cost, thresholds) in plans.items():
                for t in range(-1, max_distance - spent + 1):
                    more = cost
                    if t >= 0:
                        probes = len(BitGroup(part, t).changes())
                        more += rows * (probes + rows * _match_share(bits, part, t) / 2)
                    if spent + t + 1 not in grown or more < grown[spent + t + 1][0]:
                        grown[spent + t + 1] = (more, (*thresholds, t))
            plans = grown
        cost, thresholds = plans[max_distance + 1]
        if best is None or cost < best[0]:
            best = (cost, [BitGroup(p, t) for p, t in zip(parts, thresholds, strict=True)])
    return [g for g in best[1] if g.threshold >= 0]


def _values(part: int, group: BitGroup, changes: list[int]) -> Column:
    """Array of ``(part, value)``: the group's bits of ``fp`` after each change."""
    value = F.col("fp").bitwiseAND(F.lit(group.mask))
    return F.transform(F.array(*[F.lit(c).cast("bigint") for c in changes]),
                       lambda change: F.struct(F.lit(part).alias("part"),
                                               value.bitwiseXOR(change).alias("value")))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) that connect all close ones.

    Every pair within ``max_distance`` bits is linked directly, or over others
    that are that close to one another.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    sample = prints.orderBy(F.xxhash64("fp")).limit(SAMPLE_ROWS).toPandas()["fp"].to_numpy(np.int64)
    bits = np.unpackbits(sample.view(np.uint8), bitorder="little").reshape(-1, 64).astype(float)
    groups = plan_groups(bits if len(bits) else np.zeros((1, 64)), prints.count(), max_distance)
    own = F.concat(*[_values(i, g, [0]) for i, g in enumerate(groups)])
    near = F.concat(*[_values(i, g, g.changes()) for i, g in enumerate(groups)])
    index = prints.select(F.col("fp").alias("b"), F.inline(own))
    probes = prints.select(F.col("fp").alias("a"), F.inline(near))
    crowded = staged(index.groupBy("part", "value").count().where(F.col("count") > crowd)
                     .select("part", "value"), "simhash_crowded")
    crowds = not crowded.isEmpty()
    if crowds:
        index = index.join(crowded, ["part", "value"], "left_anti")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = (probes.join(index, ["part", "value"])
             .where((F.col("a") < F.col("b")) & (differing <= max_distance)).select("a", "b"))
    if not crowds or max_distance == 0:
        return found
    members = probes.join(crowded, ["part", "value"], "left_semi").select("a").distinct()
    return found.unionByName(_links_by_neighbours(members, max_distance))


def _links_by_neighbours(members: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints ``a`` that have a value at most one bit away in common.

    At most 65 fingerprints lie that close to any value.  For distance 1 only a
    value that is itself a fingerprint links the ones around it.
    """
    steps = F.array(*[F.lit(_signed(c)).cast("bigint") for c in [0, *(1 << b for b in range(64))]])
    around = members.select("a", F.explode(steps).alias("step"))
    value = F.col("a").bitwiseXOR(F.col("step"))
    if max_distance == 2:
        hub, exists = F.min("a"), F.lit(True)
    else:
        hub, exists = F.max(F.when(F.col("step") == 0, F.col("a"))), F.col("hub").isNotNull()
    return (around.groupBy(value.alias("value")).agg(hub.alias("hub"), F.collect_set("a").alias("all"))
            .where((F.size("all") > 1) & exists)
            .select(F.col("hub").alias("a"), F.explode("all").alias("b")).where("a <> b"))


def _prints(rows: DataFrame, max_distance: int) -> DataFrame:
    """Per fingerprint of ``rows``: its ``copies``, ``component_id`` and ``keep_key``, the row of its class that stays.

    That is a row with the smallest ``doc_id``, or any row where none has an id.
    """
    prints = staged(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), row_to_keep("row_key", "doc_id"),
                                             F.count(F.lit(1)).alias("copies")), "simhash_prints")
    roots = connected_components(close_pairs(prints.select("fp"), max_distance))
    linked = staged(prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "copies", "first_id", "keep_key", F.coalesce("root", "fp").alias("root")), "simhash_linked")
    smallest = staged(linked.groupBy("root").agg(F.min("first_id").alias("component_id"),
                                                 row_to_keep("keep_key", "first_id"),
                                                 F.count(F.lit(1)).alias("prints")), "simhash_roots")
    return staged(join_groups(linked.select("fp", "copies", "root"), smallest, "root", "prints")
                  .select("fp", "copies", "component_id", "keep_key"), "simhash_classes")


def near_duplicate_classes(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``."""
    rows = staged(docs.select("doc_id", simhash(F.col("text"), words_per_shingle).alias("fp"),
                              F.monotonically_increasing_id().alias("row_key")), "simhash_rows")
    return (join_groups(rows, _prints(rows, max_distance), "fp", "copies")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with exactly one row of each class, one with the smallest ``doc_id``.

    A row without ``doc_id`` stays only when its class has none.  Rows are told
    apart by a key written with them, since ids can be missing or repeated.
    """
    rows = keyed_rows(docs, "simhash_docs", fp=simhash(F.col("text"), words_per_shingle))
    prints = _prints(rows.select("doc.doc_id", "fp", "row_key"), max_distance)
    dropped = staged(join_groups(rows.select("fp", "row_key"), prints, "fp", "copies").where("row_key <> keep_key")
                     .select("row_key"), "simhash_dropped")
    return rows.join(dropped, "row_key", "left_anti").select("doc.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicate texts."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
