"""Words of log text: splitting, counting, heavy hitters and vocabularies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qsoline.functions.text import space_tokens


def word_split(lines: DataFrame, line: str = "line", keep=("line_id",)) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return (lines.select(*keep, F.posexplode(space_tokens(F.col(line))).alias("pos", "token"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "token"))


def first_token(lines: DataFrame, order: str = "line_id", line: str = "line") -> DataFrame:
    """The first token of the first line (by ``order``) that has a token; no row if none.

    Only lines with at least one token qualify, and their first token is at
    position 0, so this is a top-1 over lines rather than over exploded tokens.
    """
    tokens = lines.select(F.col(order), space_tokens(F.col(line)).alias("_t"))
    return (tokens.where(F.size("_t") > 0)
            .select(F.col(order), F.col("_t")[0].alias("token"))
            .orderBy(F.col(order).asc()).limit(1))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per distinct non-empty token: ``occurrences`` and ``lines`` (distinct lines).

    One scan and one shuffle.  Each line emits its tokens followed by its
    distinct tokens; the position says which half a row came from, so summing
    per token counts occurrences and lines at once.  Both sums are combined on
    the map side, so a token found on a third of all lines crosses the shuffle
    as one partial count per task, not one row per line.
    """
    tokens = lines.select(space_tokens(F.col(line)).alias("_t"))
    both = (tokens.select(F.size("_t").alias("_n"),
                          F.posexplode(F.concat("_t", F.array_distinct("_t"))).alias("_pos", "token"))
            .where(F.length("token") > 0))
    return (both.groupBy("token")
            .agg(F.count_if(F.col("_pos") < F.col("_n")).alias("occurrences"),
                 F.count_if(F.col("_pos") >= F.col("_n")).alias("lines")))


def _nonempty_tokens(lines: DataFrame, line: str, keep=()) -> DataFrame:
    return (lines.select(*keep, F.explode(space_tokens(F.col(line))).alias("token"))
            .where(F.length("token") > 0))


def token_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every non-empty token."""
    return (_nonempty_tokens(lines, line)
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def top_tokens(lines: DataFrame, share: float = 0.01, line: str = "line") -> DataFrame:
    """Tokens holding at least ``share`` of all non-empty token occurrences.

    The counts come from a heavy-hitter sketch, taken in the same
    pass as the total, so only sketches cross the shuffle however large the
    vocabulary is.  Tokens are kept from three quarters of the share on, which
    leaves room for the sketch's error.  The sketch grows as the share gets smaller, which
    must be 0.0005 at least.
    """
    if share < 0.0005:
        raise ValueError("share must be at least 0.0005")
    most = math.ceil(1 / (0.75 * share))  # more tokens can't have so large a share
    tracked = 1 << math.ceil(math.log2(160 / share))
    sketch = (_nonempty_tokens(lines, line)
              .agg(F.count(F.lit(1)).alias("total"),
                   F.expr(f"approx_top_k(token, {most}, {tracked})").alias("top")))
    return (sketch.select("total", F.inline("top"))
            .where(F.col("count") >= F.lit(0.75 * share) * F.col("total"))
            .select(F.col("item").alias("token"), F.col("count").alias("approx_occurrences")))


def distinct_tokens_by_host(lines: DataFrame, rsd: float = 0.02,
                            line: str = "line") -> DataFrame:
    """Per host, a HyperLogLog++ estimate of distinct non-empty tokens.

    Sketches merge on the map side, so a host with a large share of the rows
    sends one small sketch per partition, not its tokens.  Every host gets a
    row; one whose lines hold no non-empty token gets 0.
    """
    tokens = lines.select("host", F.explode_outer(space_tokens(F.col(line))).alias("token"))
    return (tokens.groupBy("host")
            .agg(F.approx_count_distinct(F.when(F.length("token") > 0, F.col("token")), rsd)
                 .alias("distinct_tokens")))
