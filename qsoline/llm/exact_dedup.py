"""Exact duplicates of whole texts, found with a two-pass Bloom filter.

The first pass hashes every text into a fixed number of slots and keeps, as
bitmaps, the slots hit more than once.  The second pass tests each row against
those bitmaps: a row with a slot of its own cannot have a copy and passes
straight through; only the others are shuffled and compared by their digest.
The filter never misses a copy.  It grows with the number of rows up to a fixed
size; from then on more rows without copies are compared too, and the result
stays the same.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space.  A null text counts as empty.  Of equal texts exactly one
row stays: one with the smallest ``doc_id``, or any of them where none has an id.
Ids can be missing or repeated, so rows are told apart by a key written with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.llm.common import join_groups, keyed_rows, row_to_keep, staged
from qsoline.sources.tables import read_table

HASHES = 2
BITS_PER_ROW = 16
# The filter is sent to every executor: 128 MB at most, enough for 67 million rows at full strength.
MOST_BITS = 1 << 30


def filter_bits(rows: int) -> int:
    """Bits of a filter for so many rows: a power of two."""
    return min(MOST_BITS, max(1 << 16, 1 << (BITS_PER_ROW * rows - 1).bit_length()))


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with white space runs made one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced.cast("binary"), 256)


def _slots(digest: Column, bits: int) -> list[Column]:
    """One slot per hash function, each in its own part of the filter."""
    share = bits // HASHES
    return [F.pmod(F.xxhash64(F.lit(i), digest), F.lit(share)) + F.lit(i * share)
            for i in range(HASHES)]


def repeat_filter(digests: DataFrame, bits: int) -> DataFrame:
    """First pass: bitmaps of the slots that more than one row of ``digest`` falls into."""
    repeated = (digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
                .groupBy("slot").count().where("count > 1"))
    return (repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))


def _bit_is_set(bits: Column, slot: Column) -> Column:
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1, F.lit(False))


def split_by_filter(rows: DataFrame, digest: Column, filter_: DataFrame,
                    bits: int) -> tuple[DataFrame, DataFrame]:
    """Second pass: ``(rows that may have a copy, rows that have none)``."""
    values = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    tested = rows.select(values, digest.alias("digest"))
    flags = []
    for i, slot in enumerate(_slots(F.col("digest"), bits)):
        first, last = (F.bitmap_bucket_number(F.lit(s)) for s in
                       (i * (bits // HASHES), (i + 1) * (bits // HASHES) - 1))
        part = (filter_.where(F.col("bucket").between(first, last))
                .select(F.col("bucket").alias(f"bucket{i}"), F.col("bits").alias(f"bits{i}")))
        # bounded by the size of the filter
        tested = tested.join(F.broadcast(part), F.bitmap_bucket_number(slot) == F.col(f"bucket{i}"),
                             "left")
        flags.append(_bit_is_set(F.col(f"bits{i}"), slot))
    maybe = reduce(Column.__and__, flags)
    return tested.where(maybe).select("row.*"), tested.where(~maybe).select("row.*")


def _groups(maybe: DataFrame) -> DataFrame:
    return staged(maybe.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), row_to_keep("row_key", "doc_id"),
                                              F.count(F.lit(1)).alias("group_size")),
                  "exact_dedup_groups")


def exact_duplicates(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256``; one row of each text is ``kept``.

    ``bits`` sets the size of the filter, which otherwise follows from the number of rows.
    """
    prints = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                                F.monotonically_increasing_id().alias("row_key")), "exact_dedup")
    bits = bits or filter_bits(prints.count())
    filter_ = staged(repeat_filter(prints, bits), "exact_dedup_filter")
    maybe, alone = split_by_filter(prints, F.col("digest"), filter_, bits)
    compared = (join_groups(maybe, _groups(maybe), "digest", "group_size")
                .select("doc_id", "keep_id", "group_size",
                        (F.col("row_key") == F.col("keep_key")).alias("kept"),
                        F.col("digest").alias("text_sha256")))
    straight = alone.select("doc_id", F.col("doc_id").alias("keep_id"),
                            F.lit(1).cast("bigint").alias("group_size"),
                            F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    return compared.unionByName(straight)


def drop_exact_duplicates(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """``docs`` with exactly one row of each text.

    Texts that have no copy are not shuffled.  Those that may have one are
    matched to the keys of the rows that stay.
    """
    rows = keyed_rows(docs, "exact_dedup_docs", digest=text_digest(F.col("text")))
    prints = rows.select("doc.doc_id", "digest", "row_key")
    bits = bits or filter_bits(prints.count())
    filter_ = staged(repeat_filter(prints, bits), "exact_dedup_filter")
    stay = _groups(split_by_filter(prints, F.col("digest"), filter_, bits)[0])
    maybe, alone = split_by_filter(rows, F.col("digest"), filter_, bits)
    kept = maybe.join(stay.select(F.col("keep_key").alias("row_key")), "row_key", "left_semi")
    return kept.unionByName(alone).select("doc.*")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal text that stays, to drop copies before training."""
    return exact_duplicates(read_table(spark, root, "documents"))


# What document_duplicates returns, as SQL over the documents table.
DOCUMENT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS s
           FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY s ORDER BY doc_id NULLS LAST) = 1 AS kept, s AS text_sha256
FROM t WINDOW w AS (PARTITION BY s)
"""
