"""Jobs over ``log_lines``: triage, counts, parsing, de-duplication and words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.operators import changes, logs, templates, text
from qsoline.session import fresh_output_dir
from qsoline.sources.tables import read_table
from qsoline.sources.text import read_text_lines

# Both branches test "error": every error line appears twice, warning-only lines never.
ERROR_TWICE_TERMS = ["error", "error"]
HEAD_ROWS = 10


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


# --- Triage --------------------------------------------------------------------

@dataclass
class TriageReport:
    """The triage bag with its size and its first rows by term position, then line."""

    bag: DataFrame
    count: DataFrame
    head: DataFrame


def run_log_triage(lines: DataFrame, terms: list[str], head_rows: int = HEAD_ROWS,
                   keep=("line_id",)) -> TriageReport:
    """Triage job: the bag of (line, term) matches, its row count and first rows.

    ``keep`` names the columns that identify a line and order the first rows; for
    raw files read with ``read_text_lines`` that is ``["file_name", "line"]``.

    All three are lazy.  The bag reads the input once for all terms; the count
    sums per-row match counts without building the bag; the head is a top-n.
    """
    ids = [c for c in keep if c != "line"]
    bag = logs.triage_bag(lines, terms, keep=ids)
    return TriageReport(
        bag=bag,
        count=logs.triage_count(lines, terms),
        head=logs.first_rows(bag, ["term_index", *keep], head_rows)
        .select("term_index", *ids, "term", "line"))


def log_triage(spark: SparkSession, root: str) -> DataFrame:
    """Lines matching each of ``error`` and ``warning``, one row per match."""
    return run_log_triage(_lines(spark, root), logs.ALERT_TERMS).bag


LOG_TRIAGE_SQL = """
SELECT line_id, 0 AS term_index, 'error' AS term, line FROM log_lines WHERE contains(line, 'error')
UNION ALL
SELECT line_id, 1, 'warning', line FROM log_lines WHERE contains(line, 'warning')
"""


def log_triage_error_twice(spark: SparkSession, root: str) -> DataFrame:
    """Triage with the term list ``error``, ``error``: each error line once per position."""
    return run_log_triage(_lines(spark, root), ERROR_TWICE_TERMS).bag


LOG_TRIAGE_ERROR_TWICE_SQL = """
SELECT line_id, 0 AS term_index, 'error' AS term, line FROM log_lines WHERE contains(line, 'error')
UNION ALL
SELECT line_id, 1, 'error', line FROM log_lines WHERE contains(line, 'error')
"""


def log_triage_count(spark: SparkSession, root: str) -> DataFrame:
    """Size of the triage bag."""
    return run_log_triage(_lines(spark, root), logs.ALERT_TERMS).count


LOG_TRIAGE_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE contains(line, 'error'))
          + COUNT(*) FILTER (WHERE contains(line, 'warning')) AS BIGINT) AS matches
FROM log_lines
"""


def log_triage_head(spark: SparkSession, root: str) -> DataFrame:
    """First ten triage rows by term position, then line id."""
    return run_log_triage(_lines(spark, root), logs.ALERT_TERMS).head


LOG_TRIAGE_HEAD_SQL = f"""
SELECT term_index, line_id, term, line FROM ({LOG_TRIAGE_SQL}) b
ORDER BY term_index, line_id LIMIT 10
"""


def log_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing ``error``."""
    return logs.term_matches(_lines(spark, root), "error").select("line_id", "line")


LOG_FILTER_SQL = "SELECT line_id, line FROM log_lines WHERE contains(line, 'error')"


def log_union(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the ``error`` lines (branch 0) and ``warning`` lines (branch 1)."""
    return (logs.triage_bag(_lines(spark, root), logs.ALERT_TERMS)
            .select("line_id", F.col("term_index").alias("branch"), "line"))


LOG_UNION_SQL = """
SELECT line_id, 0 AS branch, line FROM log_lines WHERE contains(line, 'error')
UNION ALL
SELECT line_id, 1, line FROM log_lines WHERE contains(line, 'warning')
"""


def log_head(spark: SparkSession, root: str) -> DataFrame:
    """First ten log lines by line id."""
    return logs.first_rows(_lines(spark, root).select("line_id", "line"), ["line_id"], HEAD_ROWS)


LOG_HEAD_SQL = "SELECT line_id, line FROM log_lines ORDER BY line_id LIMIT 10"


def triage_rate_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host: lines, error and warning lines, and the error share."""
    return logs.triage_rate_by_host(_lines(spark, root))


TRIAGE_RATE_BY_HOST_SQL = """
SELECT host, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE contains(line, 'error')) AS error_lines,
       COUNT(*) FILTER (WHERE contains(line, 'warning')) AS warning_lines,
       CAST(COUNT(*) FILTER (WHERE contains(line, 'error')) AS DOUBLE) / COUNT(*) AS error_share
FROM log_lines GROUP BY host
"""


# --- Counts ----------------------------------------------------------------------

def text_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of physical log lines."""
    return logs.line_count(_lines(spark, root))


TEXT_LINE_COUNT_SQL = "SELECT COUNT(*) AS lines FROM log_lines"


def count_text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of raw log text files under ``path`` (LF, CRLF or CR endings).

    Blank lines and lines of spaces count; the files are split across tasks.
    """
    return logs.line_count(read_text_lines(spark, path))


def line_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines per host and file, with and without re-shipped copies."""
    return logs.line_count_by_file(_lines(spark, root))


LINE_COUNT_BY_FILE_SQL = """
SELECT host, file_name, COUNT(*) AS lines, COUNT(DISTINCT line_no) AS distinct_lines
FROM log_lines GROUP BY host, file_name
"""


def hourly_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and error lines per host and UTC hour of arrival."""
    return logs.hourly_counts(_lines(spark, root))


HOURLY_LINE_COUNTS_SQL = """
SELECT host, timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour,
       COUNT(*) AS lines, COUNT(*) FILTER (WHERE contains(line, 'error')) AS error_lines
FROM log_lines GROUP BY ALL
"""


# --- Parsing and de-duplication --------------------------------------------------

_LOG_PATTERN_SQL = r"'(?s)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})Z ([A-Z]+) ([^: ]+): (.*)$'"
PARSED_LOG_QUERY = f"""
SELECT *, regexp_matches(line, {_LOG_PATTERN_SQL}) AS ok,
       CASE WHEN regexp_matches(line, {_LOG_PATTERN_SQL}) THEN
         timezone('UTC', CAST(regexp_extract(line, {_LOG_PATTERN_SQL}, 1) AS TIMESTAMP)) END
         AS event_time,
       CASE WHEN regexp_matches(line, {_LOG_PATTERN_SQL})
            THEN regexp_extract(line, {_LOG_PATTERN_SQL}, 2) END AS level,
       CASE WHEN regexp_matches(line, {_LOG_PATTERN_SQL})
            THEN regexp_extract(line, {_LOG_PATTERN_SQL}, 3) END AS component,
       CASE WHEN regexp_matches(line, {_LOG_PATTERN_SQL})
            THEN regexp_extract(line, {_LOG_PATTERN_SQL}, 4) END AS message
FROM log_lines
"""


def log_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Time, level, component and message of every log line (null if unstructured)."""
    return logs.parse_lines(_lines(spark, root))


LOG_LINE_PARSE_SQL = f"SELECT line_id, event_time, level, component, message FROM ({PARSED_LOG_QUERY}) p"


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per host and level; unstructured lines under a null level."""
    return logs.level_counts(_lines(spark, root))


LOG_LEVEL_COUNTS_SQL = f"SELECT host, level, COUNT(*) AS lines FROM ({PARSED_LOG_QUERY}) p GROUP BY ALL"


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Structured lines stored more than an hour after they were written."""
    return logs.late_lines(_lines(spark, root))


LATE_LOG_LINES_SQL = f"""
SELECT line_id, host, event_time, received_at,
       CAST(epoch_us(received_at) - epoch_us(event_time) AS DOUBLE) / 1e6 AS delay_seconds
FROM ({PARSED_LOG_QUERY}) p
WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000
"""


def log_component_errors(spark: SparkSession, root: str) -> DataFrame:
    """Structured lines and ERROR-level lines per component and UTC day."""
    return logs.component_errors(_lines(spark, root))


LOG_COMPONENT_ERRORS_SQL = f"""
SELECT component, CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE level = 'ERROR') AS error_lines
FROM ({PARSED_LOG_QUERY}) p WHERE component IS NOT NULL GROUP BY ALL
"""


def log_error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of error, with numbers masked, and their spread over hosts and time."""
    return logs.error_patterns(_lines(spark, root))


LOG_ERROR_PATTERNS_SQL = f"""
WITH p AS (SELECT p.*, l.host AS h FROM ({PARSED_LOG_QUERY}) p JOIN (
  SELECT line_id, host FROM log_lines
  QUALIFY row_number() OVER (PARTITION BY host, file_name, line_no ORDER BY line_id) = 1) l
  USING (line_id))
SELECT component, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, COUNT(*) AS lines,
       COUNT(DISTINCT h) AS hosts, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen,
       MIN(line_id) AS example_line_id
FROM p WHERE level = 'ERROR' GROUP BY ALL
"""


def log_templates(spark: SparkSession, root: str) -> DataFrame:
    """Message templates behind the logs, with how often and where they occur."""
    return templates.log_templates(_lines(spark, root))


def logged_contacts_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and distinct call signs per band and mode, from logged-contact log events."""
    return logs.logged_contacts_by_band(_lines(spark, root))


LOGGED_CONTACTS_BY_BAND_SQL = f"""
WITH e AS (
  SELECT host, file_name, line_no,
         regexp_extract(message, '^contact logged call=([^ ]+) band=([^ ]+) mode=([^ ]+)$', 1) AS call,
         regexp_extract(message, '^contact logged call=([^ ]+) band=([^ ]+) mode=([^ ]+)$', 2) AS band,
         regexp_extract(message, '^contact logged call=([^ ]+) band=([^ ]+) mode=([^ ]+)$', 3) AS mode
  FROM ({PARSED_LOG_QUERY}) p
  WHERE regexp_matches(message, '^contact logged call=([^ ]+) band=([^ ]+) mode=([^ ]+)$')
)
SELECT band, mode, COUNT(DISTINCT (host, file_name, line_no)) AS contacts,
       COUNT(DISTINCT upper(call)) AS callsigns
FROM e GROUP BY band, mode
"""


def host_silence(spark: SparkSession, root: str) -> DataFrame:
    """Per host, stretches of more than an hour between consecutive arrivals."""
    return logs.silences(_lines(spark, root))


HOST_SILENCE_SQL = """
SELECT host, silent_from, silent_until,
       CAST(epoch_us(silent_until) - epoch_us(silent_from) AS DOUBLE) / 1e6 AS seconds
FROM (SELECT host, lag(received_at) OVER (PARTITION BY host ORDER BY received_at) AS silent_from,
             received_at AS silent_until FROM log_lines) g
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
"""


def host_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per host, periods of steady log volume, cut where the volume shifts to a new level."""
    return changes.rate_changes(_lines(spark, root))


def log_file_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of line positions missing from each collected log file."""
    return logs.file_gaps(_lines(spark, root))


LOG_FILE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT host, file_name, line_no FROM log_lines WHERE line_no >= 1),
l AS (SELECT *, lag(line_no, 1, 0) OVER (PARTITION BY host, file_name ORDER BY line_no) AS prev
      FROM p)
SELECT host, file_name, prev + 1 AS gap_start, line_no - 1 AS gap_end, line_no - prev - 1 AS missing
FROM l WHERE line_no - prev > 1
"""


def dedup_log_table(lines: DataFrame, out: str) -> DataFrame:
    """Write the de-duplicated log table (one row per file position) to ``out``."""
    logs.dedup_positions(lines).write.mode("errorifexists").parquet(out)
    return lines.sparkSession.read.parquet(out)


def log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per (host, file, line_no), from its smallest line id, with its copy count."""
    return dedup_log_table(_lines(spark, root), fresh_output_dir(spark, "log_dedup"))


LOG_DEDUP_SQL = """
SELECT MIN(line_id) AS line_id, host, file_name, line_no, arg_min(line, line_id) AS line,
       COUNT(*) AS copies
FROM log_lines GROUP BY host, file_name, line_no
"""


# --- Words -------------------------------------------------------------------------

_TOKENS_SQL = """
SELECT line_id, host,
       CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
FROM log_lines
"""


def word_split(spark: SparkSession, root: str) -> DataFrame:
    """Every space-separated token of every line, with its position."""
    return text.word_split(_lines(spark, root))


WORD_SPLIT_SQL = f"""
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
FROM (SELECT line_id, tokens, generate_subscripts(tokens, 1) AS i FROM ({_TOKENS_SQL}) t) s
"""


def first_token(spark: SparkSession, root: str) -> DataFrame:
    """First token of the first log line that has one."""
    return text.first_token(_lines(spark, root))


FIRST_TOKEN_SQL = f"""
SELECT line_id, tokens[1] AS token FROM ({_TOKENS_SQL}) t
WHERE len(tokens) > 0 ORDER BY line_id LIMIT 1
"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct lines of every non-empty token."""
    return text.word_count(_lines(spark, root))


WORD_COUNT_SQL = f"""
SELECT token, COUNT(*) AS occurrences, COUNT(DISTINCT line_id) AS lines
FROM (SELECT line_id, unnest(tokens) AS token FROM ({_TOKENS_SQL}) t) u
WHERE token <> '' GROUP BY token
"""


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with at least 1% of all token occurrences."""
    return text.top_tokens(_lines(spark, root), share=0.01)


def approx_distinct_tokens_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary size per host."""
    return text.distinct_tokens_by_host(_lines(spark, root))
