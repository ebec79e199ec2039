"""Log triage, counting, parsing and de-duplication over log lines.

Inputs are tables with one row per physical log line (``line_id``, ``host``,
``file_name``, ``line_no``, ``line``, ``received_at``).  Matching is a
case-sensitive substring test and nothing is de-duplicated unless the function
says so: blank lines and re-shipped copies count like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qsoline.functions.logline import contact_event, parse_log_line
from qsoline.functions.text import contains_term, matched_terms
from qsoline.functions.timeparts import seconds_between, utc_day, utc_hour
from qsoline.operators.ordering import with_previous

ALERT_TERMS = ["error", "warning"]


def term_matches(lines: DataFrame, term: str, line: str = "line") -> DataFrame:
    """Rows whose ``line`` contains ``term``; every row counts, none is merged."""
    return lines.where(F.col(line).contains(F.lit(term)))


def triage_bag(lines: DataFrame, terms: list[str], line: str = "line",
               keep=("line_id",)) -> DataFrame:
    """One row per (line, term position) where the line contains that term.

    The input is scanned once for all terms: each row gets the array of terms it
    matches, which is exploded.  This is the bag union of one filter per term,
    duplicates kept, without reading the input once per term.  ``term_index``
    is the term's position in ``terms`` (the list may repeat a term).
    """
    hits = matched_terms(F.col(line), terms)
    return (lines.select(*keep, F.col(line), F.inline(hits))
            .select(*keep, "term_index", "term", line))


def triage_count(lines: DataFrame, terms: list[str], line: str = "line") -> DataFrame:
    """One row: size of the triage bag, counted without materialising it."""
    per_row = sum((F.when(contains_term(F.col(line), t), 1).otherwise(0) for t in terms),
                  F.lit(0))
    return lines.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("matches"))


def first_rows(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows in ``order``; unique order columns make it deterministic.

    Planned as a top-n per partition and a merge of those, not a full sort.
    """
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def line_count(lines: DataFrame) -> DataFrame:
    """One row: number of physical lines, blank lines and copies included."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def line_count_by_file(lines: DataFrame) -> DataFrame:
    """Per (host, file): rows, and distinct line positions (copies counted once)."""
    return (lines.groupBy("host", "file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("line_no").alias("distinct_lines")))


def parse_lines(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Split structured lines into ``event_time, level, component, message``.

    Unstructured lines (blank, continuation, free text) keep their row with
    all four null.
    """
    parsed = lines.select(*keep, parse_log_line(F.col("line")).alias("_parsed"))
    return parsed.select(*keep, "_parsed.*")


def level_counts(lines: DataFrame) -> DataFrame:
    """Rows per (host, level); unstructured lines are the null level."""
    parsed = lines.select("host", parse_log_line(F.col("line"))["level"].alias("level"))
    return parsed.groupBy("host", "level").agg(F.count(F.lit(1)).alias("lines"))


def component_errors(lines: DataFrame, error_level: str = "ERROR") -> DataFrame:
    """Per component of structured lines and UTC day of their time: lines and error lines."""
    parsed = parse_log_line(F.col("line"))
    return (lines.select(parsed["component"].alias("component"),
                         utc_day(parsed["event_time"]).alias("day"),
                         (parsed["level"] == error_level).alias("_error"))
            .where(F.col("component").isNotNull())
            .groupBy("component", "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_error").alias("error_lines")))


def logged_contacts_by_band(lines: DataFrame) -> DataFrame:
    """Per band and mode of logged-contact events: contacts and distinct call signs.

    A contact is one file position (host, file_name, line_no), so re-shipped
    copies of a line count once; call signs are compared upper-cased.
    """
    event = contact_event(parse_log_line(F.col("line"))["message"])
    events = (lines.select("host", "file_name", "line_no", event.alias("_e"))
              .where(F.col("_e").isNotNull()))
    return (events.groupBy(F.col("_e.band").alias("band"), F.col("_e.mode").alias("mode"))
            .agg(F.count_distinct("host", "file_name", "line_no").alias("contacts"),
                 F.count_distinct(F.upper(F.col("_e.call"))).alias("callsigns")))


def logged_contact_events(lines: DataFrame) -> DataFrame:
    """Logged-contact events, one per file position: host, file, line_no, time, call, band, mode.

    Of re-shipped copies the one with the smallest ``line_id`` counts.
    """
    parsed = parse_log_line(F.col("line"))
    event = F.struct(parsed["event_time"].alias("event_time"),
                     contact_event(parsed["message"]).alias("_e"))
    return (lines.select("host", "file_name", "line_no", "line_id", event.alias("_event"))
            .groupBy("host", "file_name", "line_no")
            .agg(F.min_by("_event", "line_id").alias("_event"))
            .where(F.col("_event._e").isNotNull())
            .select("host", "file_name", "line_no", "_event.event_time", "_event._e.call",
                    "_event._e.band", "_event._e.mode"))


def error_patterns(lines: DataFrame, error_level: str = "ERROR") -> DataFrame:
    """Kinds of error: per component and message with its numbers masked, where and when it occurs.

    Every run of digits 0-9 becomes one ``#``.  Of re-shipped copies the one with the
    smallest ``line_id`` counts.  Lines that are no errors are reduced to a null before
    the copies are removed, so only error messages cross the shuffle.
    """
    parsed = parse_log_line(F.col("line"))
    error = F.when(parsed["level"] == error_level, F.struct(
        parsed["component"].alias("component"),
        F.regexp_replace(parsed["message"], "[0-9]+", "#").alias("pattern"),
        parsed["event_time"].alias("event_time")))
    errors = (lines.select("host", "file_name", "line_no", "line_id", error.alias("_error"))
              .groupBy("host", "file_name", "line_no")
              .agg(F.min("line_id").alias("line_id"), F.min_by("_error", "line_id").alias("_error"))
              .where(F.col("_error").isNotNull())
              .select("host", "line_id", "_error.*"))
    return (errors.groupBy("component", "pattern")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("host").alias("hosts"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.min("line_id").alias("example_line_id")))


def silences(lines: DataFrame, min_seconds: float = 3600.0) -> DataFrame:
    """Per host, stretches longer than ``min_seconds`` between consecutive arrivals.

    Exact, yet no host's lines are ordered in one task: arrivals are first
    reduced to the first and last one per host and span of ``min_seconds`` (one
    second at least), a partial aggregation.  A longer silence cannot lie inside
    one span, so ordering the busy spans of a host is enough.
    """
    if min_seconds < 1:
        raise ValueError("min_seconds must be at least 1")
    span = F.floor(F.unix_micros(F.col("received_at")) / F.lit(min_seconds * 1e6))
    spans = (lines.groupBy("host", span.alias("_span"))
             .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last")))
    w = Window.partitionBy("host").orderBy("_span")
    prev = spans.select("host", F.lag("_last").over(w).alias("silent_from"),
                        F.col("_first").alias("silent_until"))
    return (prev.where(F.col("silent_from").isNotNull())
            .select("host", "silent_from", "silent_until",
                    seconds_between(F.col("silent_until"), F.col("silent_from")).alias("seconds"))
            .where(F.col("seconds") > min_seconds))


def late_lines(lines: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Structured lines received more than ``max_delay_seconds`` after their time."""
    parsed = lines.select("line_id", "host", "received_at",
                          parse_log_line(F.col("line"))["event_time"].alias("event_time"))
    delay = seconds_between(F.col("received_at"), F.col("event_time"))
    return (parsed.select("line_id", "host", "event_time", "received_at",
                          delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > max_delay_seconds))


def dedup_positions(lines: DataFrame) -> DataFrame:
    """One row per (host, file_name, line_no): the copy with the smallest line_id.

    ``copies`` counts the rows at that position.  Written as an aggregation
    (``min_by``), which Spark combines on the map side, so a line re-shipped
    a million times crosses the shuffle once per task rather than once per
    copy.
    """
    pos = ["host", "file_name", "line_no"]
    return (lines.groupBy(*pos)
            .agg(F.min("line_id").alias("line_id"), F.min_by("line", "line_id").alias("line"),
                 F.count(F.lit(1)).alias("copies"))
            .select("line_id", *pos, "line", "copies"))


# Line positions of a file that are ordered together when looking for gaps.
GAP_BLOCK_LINES = 65_536


def file_gaps(lines: DataFrame) -> DataFrame:
    """Per (host, file_name): each run of missing line positions as ``gap_start..gap_end``.

    A position is missing when it lies between 1 and the highest ``line_no``
    collected for the file and no row has it.  Positions are de-duplicated with a
    partial aggregation and compared with the one before them, block by block.
    """
    file = ["host", "file_name"]
    positions = lines.where(F.col("line_no") >= 1).select(*file, "line_no").distinct()
    ordered = with_previous(positions, file, ["line_no"],
                            F.floor(F.col("line_no") / GAP_BLOCK_LINES))
    before = F.coalesce(F.col("previous.line_no"), F.lit(0))
    return (ordered.select(*file, (before + 1).alias("gap_start"),
                           (F.col("row.line_no") - 1).alias("gap_end"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
            .where(F.col("missing") > 0))


def hourly_counts(lines: DataFrame, term: str = "error") -> DataFrame:
    """Per (host, UTC hour of arrival): rows and rows containing ``term``."""
    return (lines.groupBy(F.col("host"), utc_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(contains_term(F.col("line"), term)).alias("error_lines")))


def triage_rate_by_host(lines: DataFrame) -> DataFrame:
    """Per host: rows, rows with ``error``, rows with ``warning``, and the error share."""
    line = F.col("line")
    return (lines.groupBy("host")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(contains_term(line, "error")).alias("error_lines"),
                 F.count_if(contains_term(line, "warning")).alias("warning_lines"))
            .withColumn("error_share", F.try_divide(F.col("error_lines").cast("double"),
                                                    F.col("lines"))))


def sessions(events: DataFrame, quiet_seconds: int = 1800) -> DataFrame:
    """Per host, runs of events with at most ``quiet_seconds`` between them: start, end and ``contacts``.

    Events within one span of ``quiet_seconds`` always belong together, so they are first reduced to
    one row per host and span; only these are ordered, so a busy host stays small.
    """
    span = F.floor(F.unix_micros(F.col("event_time")) / F.lit(quiet_seconds * 1_000_000))
    spans = (events.where(F.col("event_time").isNotNull()).groupBy("host", span.alias("_span"))
             .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                  F.count(F.lit(1)).alias("_events")))
    order = Window.partitionBy("host").orderBy("_span")
    quiet = seconds_between(F.col("_first"), F.lag("_last").over(order)) > quiet_seconds
    numbered = (spans.withColumn("_new", F.coalesce(quiet, F.lit(False)).cast("int"))
                .withColumn("_session", F.sum("_new").over(order)))
    return (numbered.groupBy("host", "_session")
            .agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"),
                 F.sum("_events").alias("contacts")).drop("_session"))
