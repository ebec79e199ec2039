"""Call-sign prefix ranges and the prefix-to-country lookup.

The range file lists inclusive upper bounds of blocks of three-character
prefixes in byte order (``0`` < ``9`` < ``A`` < ``Z``); a block starts after the
previous bound and the last bound is ``ZZZ``.  Since the bounds are unique
three-character strings, a valid file has at most 36^3 = 46,656 lines, and its
expansion to every prefix has exactly 46,656 rows.  That proven bound is what
lets the lookup be broadcast to every task of a large fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qsoline.functions.callsign import callsign_prefix, prefix_index, prefix_of_index

# A trailing administrative note on a country name, such as "(WRC-07)".
_NOTE = r"\(WRC-[0-9]+\)$"
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


class RangeTableError(ValueError):
    """The range file breaks the rules a prefix lookup depends on."""


def clean_range_lines(raw: DataFrame, line: str = "line") -> DataFrame:
    """``line_no, upper_bound, country`` from raw ``<BOUND>, <country>`` lines.

    The bound is the text before the first comma with white space removed.  The
    country is the text after it, without a trailing ``(WRC-nn)`` note and with
    leading and trailing spaces and tabs stripped; inner commas are kept.
    """
    text = F.col(line)
    cut = F.instr(text, ",")
    bound = F.regexp_replace(F.substring_index(text, ",", 1), r"\s", "")
    rest = F.when(cut > 0, F.expr(f"substr({line}, instr({line}, ',') + 1)"))
    stripped = F.regexp_replace(F.regexp_replace(rest, _EDGE_BLANKS, ""), _NOTE, "")
    country = F.regexp_replace(stripped, _EDGE_BLANKS, "")
    return raw.select(F.col("line_no").cast("int").alias("line_no"),
                      bound.alias("upper_bound"), country.alias("country"))


def _with_checks(cleaned: DataFrame) -> DataFrame:
    """Add ``lower_bound`` and ``_problem``: why a row breaks the rules, or null.

    Bounds must be three characters of 0-9A-Z, strictly ascending by line_no
    (so also unique), and the last must be ``ZZZ``.  One window over the file
    (no partition key: the table is small and, once valid, bounded by the
    number of prefixes) gives each row its neighbours, so every rule is a
    per-row test.
    """
    w = Window.orderBy("line_no")
    ub = F.col("upper_bound")
    lower, upper_next = F.lag("upper_bound").over(w), F.lead("line_no").over(w)
    staged = cleaned.select("line_no", lower.alias("lower_bound"), "upper_bound", "country",
                            upper_next.alias("_next_line"))
    lb = F.col("lower_bound")
    where = F.concat(F.lit(" at line "), F.col("line_no").cast("string"))
    problem = (F.when(~F.coalesce(ub.rlike("^[0-9A-Z]{3}$"), F.lit(False)),
                      F.concat(F.lit("bound is not three of 0-9A-Z"), where))
               .when(lb.isNotNull() & (lb >= ub),
                     F.concat(F.lit("bound not above the previous one"), where))
               .when(F.col("_next_line").isNull() & (ub != "ZZZ"),
                     F.concat(F.lit("last bound is not ZZZ"), where)))
    return staged.withColumn("_problem", problem).drop("_next_line")


def validate_ranges(cleaned: DataFrame) -> None:
    """Raise :class:`RangeTableError` now unless the cleaned range table is usable.

    One small job over the range file; only a row of counters reaches the
    driver.  An empty file is rejected too.
    """
    row = (_with_checks(cleaned)
           .agg(F.count(F.lit(1)).alias("rows"), F.count("_problem").alias("bad"),
                F.min("_problem").alias("first")).first())
    if row["rows"] == 0:
        raise RangeTableError("range table rejected: no lines")
    if row["bad"]:
        raise RangeTableError(f"range table rejected: {row['bad']} bad lines, e.g. {row['first']}")


def range_table(cleaned: DataFrame) -> DataFrame:
    """``line_no, lower_bound, upper_bound, country``; a prefix p belongs to a row
    when ``lower_bound < p <= upper_bound`` (no lower bound on the first row).

    The rules of :func:`validate_ranges` are also checked inside the plan: a
    broken row makes the job that reads the table fail with its reason, so a
    lookup never runs on a bad file even without the eager check.
    """
    checked = _with_checks(cleaned)
    guarded = F.when(F.col("_problem").isNull(), F.col("upper_bound")).otherwise(
        F.raise_error(F.concat(F.lit("range table rejected: "), F.col("_problem"))))
    return checked.select("line_no", "lower_bound", guarded.alias("upper_bound"), "country")


def prefix_country_map(ranges: DataFrame) -> DataFrame:
    """Every three-character prefix with the smallest bound at or above it.

    Each range is expanded to the prefixes it covers, from just after its
    lower bound up to its upper bound.  The result has one row per prefix.
    """
    lo = F.coalesce(prefix_index(F.col("lower_bound")) + 1, F.lit(0))
    hi = prefix_index(F.col("upper_bound"))
    return (ranges.select(F.explode(F.sequence(lo, hi)).alias("_idx"), "upper_bound", "country")
            .select(prefix_of_index(F.col("_idx")).alias("prefix"), "upper_bound", "country"))


def with_callsign_country(facts: DataFrame, prefix_map: DataFrame,
                          callsign: str = "callsign") -> DataFrame:
    """Add ``prefix`` and ``country`` to every fact row; the row count is unchanged.

    The lookup is an equi-join on the prefix against the broadcast prefix map
    (at most 46,656 rows, a few megabytes), so the fact side is never shuffled
    and a hot call sign causes no skew.  Rows without a valid prefix keep a
    null prefix and country.
    """
    lookup = F.broadcast(prefix_map.select(F.col("prefix").alias("_prefix"), "country"))
    keyed = facts.withColumn("prefix", callsign_prefix(F.col(callsign)))
    return keyed.join(lookup, keyed["prefix"] == lookup["_prefix"], "left").drop("_prefix")


def unmatched_callsigns(enriched: DataFrame, callsign: str = "callsign") -> DataFrame:
    """Raw call signs (exact text, null its own group) that got no country."""
    return (enriched.where(F.col("country").isNull())
            .groupBy(callsign).agg(F.count(F.lit(1)).alias("rows")))
