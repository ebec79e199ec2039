"""Texts that mention any term of a long list, as a substring.

The list may be as long as the data: it is never sent to the executors.  They get a filter of
bounded size, which lets only substrings through that look like a term; these are joined
with the list and verified.  Shuffled are the mentions, not the texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qsoline.functions.substrings import FIRST_BYTES, KEY_BYTES, possible_keys, term_slots

# The filter has at least 512 bits a term, so that little else passes, but 2^27 bits (16 MB) at most.
MOST_FILTER_BITS = 27


def mentions(rows: DataFrame, text: Column, terms: DataFrame, keep=("line_id",)) -> DataFrame:
    """``keep`` columns and ``term`` for each row and each term that its ``text`` contains, once.

    ``terms`` has the column ``term``.  The test is case-sensitive and takes every character as it
    is.  Nulls and terms of fewer than three characters are left out; repeated terms count
    once.  Rows that are equal in ``keep`` count as one.
    """
    listed = (terms.select("term").where(F.length("term") >= FIRST_BYTES).distinct()
              .withColumn("bytes", F.col("term").cast("binary")))
    sizes = (listed.groupBy(F.least(F.octet_length("term"), F.lit(KEY_BYTES)).alias("length"))
             .agg(F.count(F.lit(1)).alias("terms"), F.max(F.octet_length("term")).alias("longest")).collect())
    bits = min(MOST_FILTER_BITS, max(15, sum(r["terms"] for r in sizes).bit_length() + 9))
    slots = listed.select("bytes").mapInArrow(term_slots(bits), "slot long")
    number = F.col("slot") + 1  # bitmaps count buckets and values from 1
    parts = (slots.groupBy((F.bitmap_bucket_number(number) - 1).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("part")))
    filter_ = np.zeros((1 << bits) // 8, np.uint8)
    for r in parts.toLocalIterator():  # the filter's bits, 4 KB a row
        filter_[r["bucket"] * 4096:(r["bucket"] + 1) * 4096] = np.frombuffer(r["part"], np.uint8)
    search = possible_keys(filter_, bits, frozenset(r["length"] for r in sizes), max((r["longest"] for r in sizes), default=0))
    kept = rows.select(*keep, text.cast("binary").alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    found = kept.mapInArrow(search, f"{schema}, key binary, found binary")
    keyed = listed.withColumn("key", F.substring("bytes", 1, KEY_BYTES))
    return found.join(keyed, "key").where(F.startswith("found", "bytes")).select(*keep, "term").distinct()
