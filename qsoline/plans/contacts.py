"""Jobs over the contact log, the call-sign range file and coordinate lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.functions.callsign import normalized_callsign
from qsoline.functions.coords import parse_coordinate_line
from qsoline.functions.geodesic import with_geodesic_distance
from qsoline.functions.logline import parse_log_line
from qsoline.operators import contacts as ops
from qsoline.operators import logs as log_ops
from qsoline.operators import ranges, stations
from qsoline.operators.quantiles import exact_quantiles
from qsoline.operators.watchlist import mentions
from qsoline.plans.logs import PARSED_LOG_QUERY
from qsoline.session import fresh_output_dir, join_path
from qsoline.sources.tables import read_table

# Reports received before this instant form the stored table in the merge job;
# later ones are the batch merged into it.
MERGE_CUTOFF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def _contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contacts")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_revisions(_contacts(spark, root))


# --- Range table and prefix lookup -----------------------------------------------------

def load_range_table(raw: DataFrame) -> DataFrame:
    """Clean the range file into the lookup table; jobs reading it fail on a bad file."""
    return ranges.range_table(ranges.clean_range_lines(raw))


def write_range_table(raw: DataFrame, out: str) -> DataFrame:
    """Validate the range file, failing before any write, and write the table to ``out``."""
    cleaned = ranges.clean_range_lines(raw)
    ranges.validate_ranges(cleaned)
    ranges.range_table(cleaned).write.mode("errorifexists").parquet(out)
    return raw.sparkSession.read.parquet(out)


def range_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, validated range table with each block's lower and upper bound."""
    return write_range_table(read_table(spark, root, "range_lines"),
                             fresh_output_dir(spark, "range_table_load"))


_RANGES_SQL = r"""
SELECT line_no,
       regexp_replace(split_part(line, ',', 1), '\s', '', 'g') AS upper_bound,
       regexp_replace(regexp_replace(regexp_replace(
           CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END,
           '^[ \t]+|[ \t]+$', '', 'g'), '\(WRC-[0-9]+\)$', ''), '^[ \t]+|[ \t]+$', '', 'g')
         AS country
FROM range_lines
"""

RANGE_TABLE_LOAD_SQL = f"""
SELECT line_no, lag(upper_bound) OVER (ORDER BY line_no) AS lower_bound, upper_bound, country
FROM ({_RANGES_SQL}) r
"""


def _prefix_map(spark: SparkSession, root: str) -> DataFrame:
    return ranges.prefix_country_map(load_range_table(read_table(spark, root, "range_lines")))


def prefix_country_map(spark: SparkSession, root: str) -> DataFrame:
    """Country of every three-character prefix."""
    return _prefix_map(spark, root)


_ALPHABET = "'0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_PREFIXES_SQL = f"""
SELECT substr({_ALPHABET}, CAST(i // 1296 AS INTEGER) + 1, 1)
    || substr({_ALPHABET}, CAST(i // 36 % 36 AS INTEGER) + 1, 1)
    || substr({_ALPHABET}, CAST(i % 36 AS INTEGER) + 1, 1) AS prefix
FROM range(46656) t(i)
"""

PREFIX_COUNTRY_MAP_SQL = f"""
WITH r AS ({_RANGES_SQL}), p AS ({_PREFIXES_SQL}),
m AS (SELECT p.prefix, MIN(r.upper_bound) AS upper_bound
      FROM p JOIN r ON r.upper_bound >= p.prefix GROUP BY p.prefix)
SELECT m.prefix, m.upper_bound, r.country FROM m JOIN r USING (upper_bound)
"""

_SIGN_PREFIX_SQL = """
CASE WHEN regexp_matches(upper(substr(callsign, 1, 3)), '^[0-9A-Z]{3}$')
     THEN upper(substr(callsign, 1, 3)) END
"""


def callsign_country(spark: SparkSession, root: str) -> DataFrame:
    """Every contact row with its call sign's prefix and country."""
    enriched = ranges.with_callsign_country(_contacts(spark, root), _prefix_map(spark, root))
    return enriched.select("contact_id", "revision", "callsign", "prefix", "country")


CALLSIGN_COUNTRY_SQL = f"""
WITH pm AS ({PREFIX_COUNTRY_MAP_SQL}),
c AS (SELECT *, {_SIGN_PREFIX_SQL} AS prefix FROM contacts)
SELECT c.contact_id, c.revision, c.callsign, c.prefix, pm.country
FROM c LEFT JOIN pm ON c.prefix = pm.prefix
"""


def unmatched_callsigns(spark: SparkSession, root: str) -> DataFrame:
    """Call signs without a country, with their row counts."""
    enriched = ranges.with_callsign_country(_contacts(spark, root).select("callsign"),
                                            _prefix_map(spark, root))
    return ranges.unmatched_callsigns(enriched)


UNMATCHED_CALLSIGNS_SQL = f"""
SELECT callsign, COUNT(*) AS rows FROM ({CALLSIGN_COUNTRY_SQL}) e
WHERE country IS NULL GROUP BY callsign
"""


# --- Distances -----------------------------------------------------------------------

def contact_distance(spark: SparkSession, root: str) -> DataFrame:
    """Metres between each contact and the logging station."""
    return ops.contact_distances(_contacts(spark, root))


def coord_line_distance(spark: SparkSession, root: str) -> DataFrame:
    """Metres for each raw ``lon1,lat1,lon2,lat2`` line."""
    coords = (read_table(spark, root, "coord_lines")
              .select("line_id", parse_coordinate_line(F.col("line")).alias("_c"))
              .select("line_id", "_c.*"))
    return with_geodesic_distance(coords, lat1="lat1", lon1="lon1", lat2="lat2",
                                  lon2="lon2").select("line_id", "distance_m")


# --- Latest revisions, merge and the enrichment job ----------------------------------------

def contact_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest revision of every contact."""
    return _latest(spark, root)


CONTACT_DEDUP_LATEST_SQL = """
SELECT * FROM contacts
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY revision DESC) = 1
"""


def store_contact_table(latest: DataFrame, out: str) -> DataFrame:
    """Store one-row-per-contact data as a contact table."""
    latest.write.mode("errorifexists").parquet(out)
    return latest.sparkSession.read.schema(latest.schema).parquet(out)


def merge_into_table(spark: SparkSession, table_path: str, batch: DataFrame, out: str) -> DataFrame:
    """Upsert ``batch`` into the contact table stored at ``table_path``, writing ``out``.

    Adaptive execution sizes the join's tasks to the data.  The old table is
    never rewritten in place: a failed merge leaves it intact and a rerun starts
    from it again.
    """
    return store_contact_table(ops.merge_contacts(spark.read.parquet(table_path), batch), out)


def contact_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """Contacts received before the cutoff, stored, then merged with the later batch."""
    contacts = _contacts(spark, root)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
    base = fresh_output_dir(spark, "contact_table_merge")
    stored = join_path(base, "v0")
    store_contact_table(ops.latest_revisions(contacts.where(F.col("received_at") < cutoff)), stored)
    batch = contacts.where(F.col("received_at") >= cutoff)
    return merge_into_table(spark, stored, batch, join_path(base, "v1"))


CONTACT_TABLE_MERGE_SQL = CONTACT_DEDUP_LATEST_SQL


def enrich_contacts(contacts: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Latest revisions with call-sign country and distance (no write)."""
    prefix_map = ranges.prefix_country_map(load_range_table(range_lines))
    latest = ops.latest_revisions(contacts.select(
        "contact_id", "revision", "callsign", "contactlat", "contactlong", "mylat", "mylong",
        "logged_at"))
    enriched = ops.with_distance(ranges.with_callsign_country(latest, prefix_map))
    return enriched.select("contact_id", "revision", "callsign", "country", "distance_m",
                           "logged_at")


def run_contact_log_enrich(contacts: DataFrame, range_lines: DataFrame, out: str) -> DataFrame:
    """Contact log job: validate the ranges, enrich the latest revisions, write ``out``.

    Rows with bad call signs or coordinates are kept with nulls.  The output
    depends only on the input, so a rerun writes the same table.
    """
    ranges.validate_ranges(ranges.clean_range_lines(range_lines))
    enrich_contacts(contacts, range_lines).write.mode("errorifexists").parquet(out)
    return contacts.sparkSession.read.parquet(out)


def contact_log_enrich(spark: SparkSession, root: str) -> DataFrame:
    """The enriched contact table: country and distance for each contact's latest report."""
    return run_contact_log_enrich(_contacts(spark, root), read_table(spark, root, "range_lines"),
                                  fresh_output_dir(spark, "contact_log_enrich"))


def contacts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Contacts, distinct stations and mean distance per country."""
    return ops.by_country(enrich_contacts(_contacts(spark, root),
                                          read_table(spark, root, "range_lines")))


def distance_by_callsign(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and total and longest distance per station worked."""
    latest = ops.latest_revisions(_contacts(spark, root).select(
        "contact_id", "revision", "callsign", "contactlat", "contactlong", "mylat", "mylong"))
    return ops.distance_by_callsign(ops.with_distance(latest))


def contact_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and distinct stations per UTC day."""
    latest = ops.latest_revisions(_contacts(spark, root).select(
        "contact_id", "revision", "callsign", "logged_at"))
    return ops.daily_counts(latest)


CONTACT_DAILY_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, COUNT(*) AS contacts,
       COUNT(DISTINCT CASE WHEN upper(trim(callsign, ' ')) <> ''
                           THEN upper(trim(callsign, ' ')) END) AS callsigns
FROM ({CONTACT_DEDUP_LATEST_SQL}) l GROUP BY ALL
"""


def export_contact_json(latest: DataFrame, out: str) -> DataFrame:
    """Write contact records as JSON Lines, nulls kept; return ``contact_id, json``.

    Each written line holds the contact id and the record fields; the returned
    ``json`` is the record object alone, read back from the files.
    """
    spark = latest.sparkSession
    (latest.select("contact_id", "callsign", "contactlat", "contactlong", "mylat", "mylong")
     .write.mode("errorifexists").option("ignoreNullFields", "false").json(out))
    back = spark.read.schema(
        "contact_id BIGINT, callsign STRING, contactlat DOUBLE, contactlong DOUBLE, "
        "mylat DOUBLE, mylong DOUBLE").json(out)
    return ops.contact_json(back)


def contact_json_export(spark: SparkSession, root: str) -> DataFrame:
    """The latest contact records exported as JSON Lines."""
    return export_contact_json(_latest(spark, root), fresh_output_dir(spark, "contact_json_export"))


def approx_distinct_callsigns(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct normalised call signs."""
    return ops.approx_distinct_callsigns(_contacts(spark, root))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of latest-revision contact distances."""
    latest = ops.latest_revisions(_contacts(spark, root).select(
        "contact_id", "revision", "contactlat", "contactlong", "mylat", "mylong"))
    return ops.distance_quantiles(ops.contact_distances(latest))


# --- Further contact-log reports ----------------------------------------------------------

def contact_report_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per logging station: reports and median, 90th percentile and longest arrival delay."""
    return ops.report_latency(_contacts(spark, root))


def callsign_suffix_counts(spark: SparkSession, root: str) -> DataFrame:
    """Latest contacts and distinct stations per call-sign suffix such as /P or /MM."""
    return ops.suffix_counts(_latest(spark, root))


CALLSIGN_SUFFIX_COUNTS_SQL = f"""
WITH l AS (SELECT CASE WHEN upper(trim(callsign, ' ')) <> '' THEN upper(trim(callsign, ' ')) END
                  AS sign FROM ({CONTACT_DEDUP_LATEST_SQL}) x)
SELECT CASE WHEN contains(sign, '/') THEN regexp_extract(sign, '/([^/]*)$', 1) END AS suffix,
       COUNT(*) AS contacts, COUNT(DISTINCT sign) AS callsigns
FROM l WHERE sign IS NOT NULL GROUP BY ALL
"""


def contact_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with several revisions, and whether the latest changed sign or position."""
    return ops.corrections(_contacts(spark, root))


CONTACT_CORRECTIONS_SQL = """
SELECT contact_id, COUNT(DISTINCT revision) AS revisions, MIN(revision) AS first_revision,
       MAX(revision) AS latest_revision,
       arg_min_null(callsign, revision) IS DISTINCT FROM arg_max_null(callsign, revision) AS callsign_changed,
       (arg_min_null(contactlat, revision) IS DISTINCT FROM arg_max_null(contactlat, revision))
         OR (arg_min_null(contactlong, revision) IS DISTINCT FROM arg_max_null(contactlong, revision))
         AS position_changed
FROM contacts GROUP BY contact_id HAVING COUNT(DISTINCT revision) > 1
"""


def contact_station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per logging station and UTC day: latest contacts and distinct countries worked."""
    latest = ops.latest_revisions(_contacts(spark, root).select(
        "contact_id", "revision", "callsign", "mylat", "mylong", "logged_at"))
    prefix_map = ranges.prefix_country_map(load_range_table(read_table(spark, root, "range_lines")))
    return ops.station_activity(ranges.with_callsign_country(latest, prefix_map))


CONTACT_STATION_ACTIVITY_SQL = f"""
WITH pm AS ({PREFIX_COUNTRY_MAP_SQL}),
l AS (SELECT *, {_SIGN_PREFIX_SQL} AS prefix FROM ({CONTACT_DEDUP_LATEST_SQL}) x)
SELECT l.mylat, l.mylong, CAST(timezone('UTC', l.logged_at) AS DATE) AS day,
       COUNT(*) AS contacts, COUNT(DISTINCT pm.country) AS countries
FROM l LEFT JOIN pm ON l.prefix = pm.prefix GROUP BY ALL
"""


def late_contact_reports(spark: SparkSession, root: str) -> DataFrame:
    """Contact reports that reached the log more than an hour after the contact."""
    return ops.late_reports(_contacts(spark, root))


LATE_CONTACT_REPORTS_SQL = """
SELECT contact_id, revision, callsign, logged_at, received_at,
       CAST(epoch_us(received_at) - epoch_us(logged_at) AS DOUBLE) / 1e6 AS delay_seconds
FROM contacts WHERE epoch_us(received_at) - epoch_us(logged_at) > 3600000000
"""


def logged_contact_countries(spark: SparkSession, root: str) -> DataFrame:
    """Logged-contact log events per band and call-sign country (null when unresolved)."""
    events = log_ops.logged_contact_events(read_table(spark, root, "log_lines"))
    located = ranges.with_callsign_country(events, _prefix_map(spark, root), callsign="call")
    return (located.groupBy("band", "country")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_distinct(F.upper(F.col("call"))).alias("callsigns")))


_EVENT_RE = "'^contact logged call=([^ ]+) band=([^ ]+) mode=([^ ]+)$'"

LOGGED_CONTACT_COUNTRIES_SQL = f"""
WITH m AS (SELECT DISTINCT host, file_name, line_no, message FROM ({PARSED_LOG_QUERY}) p),
e AS (SELECT regexp_extract(message, {_EVENT_RE}, 1) AS callsign,
             regexp_extract(message, {_EVENT_RE}, 2) AS band
      FROM m WHERE regexp_matches(message, {_EVENT_RE})),
pm AS ({PREFIX_COUNTRY_MAP_SQL}),
c AS (SELECT *, {_SIGN_PREFIX_SQL} AS prefix FROM e)
SELECT c.band, pm.country, COUNT(*) AS contacts, COUNT(DISTINCT upper(c.callsign)) AS callsigns
FROM c LEFT JOIN pm ON c.prefix = pm.prefix GROUP BY ALL
"""


def contact_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day, latest contacts with and without a station log event within 10 minutes."""
    events = log_ops.logged_contact_events(read_table(spark, root, "station_log"))
    latest = ops.latest_revisions(_contacts(spark, root).select(
        "contact_id", "revision", "callsign", "logged_at"))
    return ops.reconcile_with_events(latest, events)


CONTACT_LOG_RECONCILIATION_SQL = f"""
WITH m AS (SELECT DISTINCT host, file_name, line_no, event_time, message FROM ({PARSED_LOG_QUERY.replace("log_lines", "station_log")}) p),
e AS (SELECT CASE WHEN upper(trim(regexp_extract(message, {_EVENT_RE}, 1), ' ')) <> ''
                  THEN upper(trim(regexp_extract(message, {_EVENT_RE}, 1), ' ')) END AS sign,
             event_time
      FROM m WHERE regexp_matches(message, {_EVENT_RE})),
l AS (SELECT contact_id, CAST(timezone('UTC', logged_at) AS DATE) AS day, logged_at,
             CASE WHEN upper(trim(callsign, ' ')) <> '' THEN upper(trim(callsign, ' ')) END AS sign
      FROM ({CONTACT_DEDUP_LATEST_SQL}) x),
f AS (SELECT l.day, EXISTS (SELECT 1 FROM e WHERE e.sign = l.sign
              AND abs(epoch_us(e.event_time) - epoch_us(l.logged_at)) <= 600000000) AS matched
      FROM l)
SELECT day, COUNT(*) AS contacts, COUNT(*) FILTER (WHERE matched) AS matched,
       COUNT(*) - COUNT(*) FILTER (WHERE matched) AS unmatched
FROM f GROUP BY day
"""


def contact_band_activity(spark: SparkSession, root: str) -> DataFrame:
    """Bands in use per day, country and station: station log events joined to their contacts."""
    events = log_ops.logged_contact_events(read_table(spark, root, "station_log"))
    return ops.band_activity(events, _latest(spark, root), _prefix_map(spark, root))


_SIGN_SQL = "nullif(upper(trim({}, ' ')), '')"

CONTACT_BAND_ACTIVITY_SQL = f"""
WITH s AS (SELECT * FROM station_log
           QUALIFY row_number() OVER (PARTITION BY host, file_name, line_no ORDER BY line_id) = 1),
p AS ({PARSED_LOG_QUERY.replace("log_lines", "s")}),
e AS (SELECT line_id, event_time, {_SIGN_SQL.format(f"regexp_extract(message, {_EVENT_RE}, 1)")} AS sign,
             regexp_extract(message, {_EVENT_RE}, 2) AS band
      FROM p WHERE regexp_matches(message, {_EVENT_RE})),
pm AS ({PREFIX_COUNTRY_MAP_SQL}),
l AS (SELECT *, {_SIGN_PREFIX_SQL} AS prefix, {_SIGN_SQL.format("callsign")} AS sign
      FROM ({CONTACT_DEDUP_LATEST_SQL}) x),
m AS (SELECT e.band, l.* FROM e JOIN l ON e.sign = l.sign
        AND abs(epoch_us(e.event_time) - epoch_us(l.logged_at)) <= 600000000
      QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY
        abs(epoch_us(e.event_time) - epoch_us(l.logged_at)), l.contact_id) = 1)
SELECT CAST(timezone('UTC', m.logged_at) AS DATE) AS day, m.band, pm.country, m.mylat, m.mylong,
       COUNT(*) AS events, COUNT(DISTINCT m.contact_id) AS contacts
FROM m LEFT JOIN pm ON m.prefix = pm.prefix GROUP BY ALL
"""


def callsign_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Probably mistyped call signs, with the much more worked sign each one resembles."""
    return ops.callsign_suspects(_latest(spark, root))


CALLSIGN_SUSPECTS_SQL = f"""
WITH s AS (SELECT {_SIGN_SQL.format("callsign")} AS sign, COUNT(*) AS n
           FROM ({CONTACT_DEDUP_LATEST_SQL}) l GROUP BY 1 HAVING sign IS NOT NULL)
SELECT a.sign AS callsign, a.n AS contacts, b.sign AS likely, b.n AS likely_contacts
FROM s a JOIN s b ON length(a.sign) = length(b.sign) AND b.n >= 20 * a.n
WHERE len(list_filter(range(1, length(a.sign) + 1),
                      lambda i: substr(a.sign, i, 1) <> substr(b.sign, i, 1))) = 1
QUALIFY row_number() OVER (PARTITION BY a.sign ORDER BY b.n DESC, b.sign) = 1
"""


def callsign_travel_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive contacts with one call sign from places too far apart for the time between."""
    return ops.travel_conflicts(_latest(spark, root))


def station_new_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per logging station, its countries in the order they were first worked."""
    return ops.new_countries(ranges.with_callsign_country(_latest(spark, root),
                                                          _prefix_map(spark, root)))


STATION_NEW_COUNTRIES_SQL = f"""
WITH pm AS ({PREFIX_COUNTRY_MAP_SQL}),
l AS (SELECT *, {_SIGN_PREFIX_SQL} AS prefix FROM ({CONTACT_DEDUP_LATEST_SQL}) x),
c AS (SELECT l.*, pm.country, COUNT(*) OVER (PARTITION BY mylat, mylong, pm.country) AS contacts
      FROM l JOIN pm ON l.prefix = pm.prefix
      WHERE pm.country IS NOT NULL AND mylat IS NOT NULL AND mylong IS NOT NULL),
f AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY mylat, mylong, country ORDER BY logged_at, contact_id) = 1)
SELECT mylat, mylong, country,
       row_number() OVER (PARTITION BY mylat, mylong ORDER BY logged_at, contact_id) AS country_no,
       contact_id AS first_contact_id, callsign AS first_callsign, logged_at AS first_logged_at,
       contacts
FROM f
"""


def log_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Every log line that mentions a call sign of the contact log, with the sign."""
    signs = _contacts(spark, root).select(normalized_callsign(F.col("callsign")).alias("term"))
    text = F.coalesce(parse_log_line(F.col("line"))["message"], F.col("line"))
    return (mentions(read_table(spark, root, "log_lines"), text, signs)
            .withColumnRenamed("term", "callsign"))


LOG_WATCHLIST_SQL = f"""
WITH s AS (SELECT DISTINCT {_SIGN_SQL.format("callsign")} AS callsign FROM contacts
           WHERE length({_SIGN_SQL.format("callsign")}) >= 3),
t AS (SELECT line_id, coalesce(message, line) AS text FROM ({PARSED_LOG_QUERY}) p)
SELECT t.line_id, s.callsign FROM t JOIN s ON contains(t.text, s.callsign)
"""


def station_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """For each logging station, the nearest other one and the metres to it."""
    return stations.nearest_stations(_latest(spark, root))


def exact_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of latest-revision contact distances."""
    latest = ops.latest_revisions(_contacts(spark, root).select(
        "contact_id", "revision", "contactlat", "contactlong", "mylat", "mylong"))
    path = fresh_output_dir(spark, "exact_distance_quantiles")
    ops.contact_distances(latest).select("distance_m").write.parquet(path)
    n, found = exact_quantiles(spark.read.schema("distance_m DOUBLE").parquet(path), "distance_m", [0.5, 0.9, 0.99])
    return spark.createDataFrame([(n, *found)], "n BIGINT, p50 DOUBLE, p90 DOUBLE, p99 DOUBLE")


def add_callsign_summaries(contacts: DataFrame, table: str) -> DataFrame:
    """Add the daily call-sign summaries of new ``contacts`` to the stored ``table`` and return all of it.

    Earlier reports of a day are not read again: a day that gets late reports has one more summary.
    """
    ops.daily_callsign_sketches(contacts).write.mode("append").parquet(table)
    return contacts.sparkSession.read.schema("day DATE, signs BINARY").parquet(table)


def callsigns_in_period(spark: SparkSession, root: str) -> DataFrame:
    """About how many distinct call signs were worked in the 30 days up to each day, from daily summaries.

    The contacts come in two batches, by the time they were received.
    """
    contacts, table = _contacts(spark, root), fresh_output_dir(spark, "callsigns_in_period")
    late = F.col("received_at") >= F.lit(MERGE_CUTOFF).cast("timestamp")
    add_callsign_summaries(contacts.where(~late), table)
    return ops.callsigns_in_periods(add_callsign_summaries(contacts.where(late), table))
