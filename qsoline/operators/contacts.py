"""The contact log: latest revisions, merges, distances and per-station summaries.

A contact may be reported several times: corrections carry a higher
``revision`` and exact copies repeat a row.  The latest revision of a contact
is its row with the highest revision; copies of it are identical, so which
copy is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qsoline.functions.callsign import normalized_callsign
from qsoline.functions.geodesic import with_geodesic_distance
from qsoline.functions.timeparts import seconds_between, utc_day, utc_hour
from qsoline.operators.ordering import nearest_in_time, with_previous
from qsoline.operators.ranges import with_callsign_country


def latest_revisions(contacts: DataFrame, key: str = "contact_id",
                     revision: str = "revision") -> DataFrame:
    """One row per contact: the row with the highest revision.

    Written as a rank-1 filter over a window, which Spark plans with a partial
    per-key limit before the shuffle, so copies and superseded revisions are
    dropped on the map side.  Arrival order plays no part.
    """
    w = Window.partitionBy(key).orderBy(F.col(revision).desc())
    return (contacts.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def merge_contacts(target: DataFrame, batch: DataFrame, key: str = "contact_id",
                   revision: str = "revision") -> DataFrame:
    """Upsert ``batch`` into ``target`` by contact id, the higher revision winning.

    ``target`` holds one row per contact.  New ids are inserted, a stored row is
    replaced only by a higher revision, and copies or lower revisions change
    nothing, so applying the same batch again gives the same table.  The batch
    is reduced to its latest revisions and full-outer-joined to the target.
    """
    cols = target.columns
    newest = latest_revisions(batch.select(*cols), key, revision)
    renamed = newest.select(*[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = target.join(renamed, target[key] == renamed[f"_new_{key}"], "full_outer")
    take_new = target[key].isNull() | (renamed[f"_new_{key}"].isNotNull()
                                       & (renamed[f"_new_{revision}"] > target[revision]))
    return joined.select(*[F.when(take_new, renamed[f"_new_{c}"]).otherwise(target[c]).alias(c)
                           for c in cols])


def contact_distances(contacts: DataFrame, keep=("contact_id", "revision")) -> DataFrame:
    """Metres from each contact's position to the logging station's position."""
    return with_geodesic_distance(contacts.select(*keep, "contactlat", "contactlong",
                                                  "mylat", "mylong"),
                                  lat1="contactlat", lon1="contactlong",
                                  lat2="mylat", lon2="mylong").select(*keep, "distance_m")


def with_distance(contacts: DataFrame) -> DataFrame:
    """All columns plus ``distance_m``."""
    return with_geodesic_distance(contacts, lat1="contactlat", lon1="contactlong",
                                  lat2="mylat", lon2="mylong")


def daily_counts(latest: DataFrame) -> DataFrame:
    """Per UTC day of ``logged_at``: contacts and distinct normalised call signs."""
    return (latest.groupBy(utc_day(F.col("logged_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_distinct(normalized_callsign(F.col("callsign"))).alias("callsigns")))


def distance_by_callsign(latest_with_distance: DataFrame) -> DataFrame:
    """Per normalised call sign: contacts, total and longest distance."""
    return (latest_with_distance
            .withColumn("_sign", normalized_callsign(F.col("callsign")))
            .where(F.col("_sign").isNotNull())
            .groupBy(F.col("_sign").alias("callsign"))
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.sum("distance_m").alias("total_distance_m"),
                 F.max("distance_m").alias("max_distance_m")))


def by_country(enriched: DataFrame) -> DataFrame:
    """Per country (null is one group): contacts, distinct stations, mean distance."""
    return (enriched.groupBy("country")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_distinct(normalized_callsign(F.col("callsign"))).alias("callsigns"),
                 F.avg("distance_m").alias("mean_distance_m")))


def contact_json(latest: DataFrame) -> DataFrame:
    """``contact_id`` and the record as JSON: call sign and four coordinates, nulls kept."""
    obj = F.struct("callsign", "contactlat", "contactlong", "mylat", "mylong")
    return latest.select("contact_id", F.to_json(obj, {"ignoreNullFields": "false"})
                         .alias("json"))


def approx_distinct_callsigns(contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised call signs."""
    return contacts.agg(F.approx_count_distinct(normalized_callsign(F.col("callsign")), rsd)
                        .alias("callsigns"))


def distance_quantiles(distances: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count of distances and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy)
    return (distances.agg(F.count("distance_m").alias("n"), q.alias("_q"))
            .select("n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def report_latency(contacts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per logging station (its position): reports and how long they took to arrive.

    Delay is ``received_at - logged_at`` in seconds over every received report,
    copies and corrections included.  Quantiles are sketch-based, so a busy
    station is summarised without gathering its reports in one task.
    """
    delay = seconds_between(F.col("received_at"), F.col("logged_at"))
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (contacts.groupBy("mylat", "mylong")
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"),
                 F.max(delay).alias("max_delay_s"))
            .select("mylat", "mylong", "reports", F.col("_q")[0].alias("p50_delay_s"),
                    F.col("_q")[1].alias("p90_delay_s"), "max_delay_s"))


# A portable or maritime suffix after the last slash of a call sign, e.g. /P or /MM.
SUFFIX_PATTERN = r"/([^/]*)$"


def suffix_counts(latest: DataFrame) -> DataFrame:
    """Per call-sign suffix (text after the last ``/``, null when none): contacts and stations."""
    signs = (latest.select(normalized_callsign(F.col("callsign")).alias("_sign"))
             .where(F.col("_sign").isNotNull()))
    sign = F.col("_sign")
    suffix = F.when(sign.contains("/"), F.regexp_extract(sign, SUFFIX_PATTERN, 1))
    return (signs.groupBy(suffix.alias("suffix"))
            .agg(F.count(F.lit(1)).alias("contacts"), F.count_distinct(sign).alias("callsigns")))


def corrections(contacts: DataFrame) -> DataFrame:
    """Contacts reported in more than one revision, and what the latest one changed.

    Compares the lowest and highest revision of each contact: whether the call
    sign or the contact position differs (null-safe).
    """
    rec = F.struct("callsign", "contactlat", "contactlong")
    per = (contacts.groupBy("contact_id")
           .agg(F.count_distinct("revision").alias("revisions"),
                F.min("revision").alias("first_revision"),
                F.max("revision").alias("latest_revision"),
                F.min_by(rec, "revision").alias("_first"),
                F.max_by(rec, "revision").alias("_last"))
           .where(F.col("revisions") > 1))
    first, last = F.col("_first"), F.col("_last")
    return per.select(
        "contact_id", "revisions", "first_revision", "latest_revision",
        (~first["callsign"].eqNullSafe(last["callsign"])).alias("callsign_changed"),
        (~(first["contactlat"].eqNullSafe(last["contactlat"])
           & first["contactlong"].eqNullSafe(last["contactlong"]))).alias("position_changed"))


def station_activity(enriched: DataFrame) -> DataFrame:
    """Per logging station (its position) and UTC day: contacts and distinct countries."""
    return (enriched.groupBy("mylat", "mylong", utc_day(F.col("logged_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_distinct("country").alias("countries")))


def late_reports(contacts: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Reports received more than ``max_delay_seconds`` after the contact was logged."""
    delay = seconds_between(F.col("received_at"), F.col("logged_at"))
    return (contacts.select("contact_id", "revision", "callsign", "logged_at", "received_at",
                            delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > max_delay_seconds))


def with_confirmation(contacts: DataFrame, events: DataFrame, keep: list[str],
                      tolerance_seconds: int = 600) -> DataFrame:
    """``keep`` columns of each contact and whether a logged-contact event ``matched`` it.

    A contact matches when an event has the same normalised call sign and a
    time within ``tolerance_seconds`` of ``logged_at``.  Events are first reduced
    to the first and last time per call sign and span of the tolerance's width.
    That is enough: an event in the contact's own span always matches, and of the
    two neighbouring spans only the nearer end can decide.  So a contact meets at
    most three rows, however busy its call sign is.
    """
    width = F.lit(tolerance_seconds)
    span = F.floor(F.unix_seconds(F.col("logged_at")) / width)
    probes = contacts.select(*keep, F.col("logged_at").alias("_at"),
                             normalized_callsign(F.col("callsign")).alias("_sign"),
                             F.explode(F.array(span - 1, span, span + 1)).alias("_span"))
    spans = (events.select(normalized_callsign(F.col("call")).alias("_sign"), "event_time",
                           F.floor(F.unix_seconds(F.col("event_time")) / width).alias("_span"))
             .groupBy("_sign", "_span")
             .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last")))
    gaps = [F.abs(seconds_between(F.col(end), F.col("_at"))) for end in ("_first", "_last")]
    close = F.least(*gaps) <= tolerance_seconds
    return (probes.join(spans, ["_sign", "_span"], "left").groupBy(*keep)
            .agg(F.max(F.coalesce(close, F.lit(False))).alias("matched")))


def reconcile_with_events(latest: DataFrame, events: DataFrame,
                          tolerance_seconds: int = 600) -> DataFrame:
    """Per UTC day of logging: contacts, and those that a logged-contact event matches."""
    dated = latest.withColumn("day", utc_day(F.col("logged_at")))
    return (with_confirmation(dated, events, ["contact_id", "day"], tolerance_seconds).groupBy("day")
            .agg(F.count(F.lit(1)).alias("contacts"), F.count_if("matched").alias("matched"))
            .withColumn("unmatched", F.col("contacts") - F.col("matched")))


def unconfirmed_contacts(latest: DataFrame, events: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """``contact_id, revision, callsign, logged_at`` of the contacts that no logged-contact event matches."""
    keep = ["contact_id", "revision", "callsign", "logged_at"]
    return with_confirmation(latest, events, keep, tolerance_seconds).where(~F.col("matched")).drop("matched")


def band_activity(events: DataFrame, latest: DataFrame, prefix_map: DataFrame,
                  tolerance_seconds: int = 600) -> DataFrame:
    """Per day, band, country and logging station: logged-contact events and their contacts.

    An event belongs to the contact of the same normalised call sign that was logged
    nearest to it, at most ``tolerance_seconds`` away; other events are left out.
    Day, country and station are the contact's.
    """
    calls = events.select(normalized_callsign(F.col("call")).alias("sign"),
                          F.col("event_time").alias("at"), "band")
    logged = latest.select(normalized_callsign(F.col("callsign")).alias("sign"),
                           F.col("logged_at").alias("at"), "contact_id", "callsign", "mylat", "mylong")
    matched = (nearest_in_time(calls, logged, "sign", "at", "contact_id", tolerance_seconds)
               .select("band", "nearest.*"))
    return (with_callsign_country(matched, prefix_map)
            .groupBy(utc_day(F.col("at")).alias("day"), "band", "country", "mylat", "mylong")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("contact_id").alias("contacts")))


def callsign_suspects(latest: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Call signs that are one character away from a sign worked ``min_ratio`` times as often.

    Signs that differ in one position are equal without it, so each sign is put under
    every (position, remaining characters) of its own.  Such a group holds at most one
    sign per character, and its most worked sign is the only one that can make
    the others suspect.
    """
    sign = F.col("callsign")
    signs = (latest.select(normalized_callsign(sign).alias("callsign")).where(sign.isNotNull())
             .groupBy("callsign").agg(F.count(F.lit(1)).alias("contacts")))
    position = F.col("_position")
    without = F.concat(F.substr(sign, F.lit(1), position - 1), F.substr(sign, position + 1))
    # Most contacts first, then the first sign in byte order.
    rank = F.struct((-F.col("contacts")).alias("fewer"), sign.alias("likely"))
    alike = (signs.select("*", F.explode(F.sequence(F.lit(1), F.length(sign))).alias("_position"))
             .select("callsign", "contacts",
                     F.min(rank).over(Window.partitionBy(position, without)).alias("_top")))
    return (alike.where(-F.col("_top.fewer") >= min_ratio * F.col("contacts"))
            .groupBy("callsign", "contacts").agg(F.min("_top").alias("_top"))
            .select("callsign", "contacts", "_top.likely",
                    (-F.col("_top.fewer")).alias("likely_contacts")))


# No two points of the WGS-84 ellipsoid are farther apart (half a meridian, rounded up).
LONGEST_DISTANCE_M = 20_004_000.0


def travel_conflicts(latest: DataFrame, free_metres: float = 50_000.0,
                     metres_per_second: float = 300.0) -> DataFrame:
    """Consecutive contacts with one call sign that lie too far apart for the time between them.

    A pair conflicts when its distance exceeds ``free_metres`` plus what
    ``metres_per_second`` covers in the time.  Contacts without a call sign or a valid
    position are skipped.  Distances are computed only for pairs close enough in time
    to conflict at all.
    """
    located = (latest.select(normalized_callsign(F.col("callsign")).alias("callsign"),
                             "logged_at", "contact_id", "contactlat", "contactlong")
               .where(F.col("callsign").isNotNull() & F.col("contactlat").between(-90, 90)
                      & F.col("contactlong").between(-180, 180)))
    ordered = with_previous(located, ["callsign"], ["logged_at", "contact_id"],
                            utc_hour(F.col("logged_at")))
    allowed = free_metres + metres_per_second * F.col("seconds")
    pairs = (ordered.where(F.col("previous").isNotNull())
             .select("callsign", F.col("previous.contact_id").alias("from_contact_id"),
                     F.col("row.contact_id").alias("to_contact_id"),
                     seconds_between(F.col("row.logged_at"), F.col("previous.logged_at"))
                     .alias("seconds"),
                     F.col("previous.contactlat").alias("_lat1"),
                     F.col("previous.contactlong").alias("_lon1"),
                     F.col("row.contactlat").alias("_lat2"), F.col("row.contactlong").alias("_lon2"))
             .where(allowed < LONGEST_DISTANCE_M))
    return (with_geodesic_distance(pairs, lat1="_lat1", lon1="_lon1", lat2="_lat2", lon2="_lon2")
            .where(F.col("distance_m") > allowed)
            .select("callsign", "from_contact_id", "to_contact_id", "seconds", "distance_m"))


def new_countries(enriched: DataFrame) -> DataFrame:
    """Per logging station, its countries numbered in the order they were first worked.

    ``enriched`` holds one row per contact with its ``country``.  Only the first
    contact per station and country is ordered, so a busy station stays small.
    """
    station = ["mylat", "mylong"]
    first = F.min(F.struct("logged_at", "contact_id", "callsign"))
    reached = (enriched.dropna(subset=[*station, "country"]).groupBy(*station, "country")
               .agg(first.alias("_first"), F.count(F.lit(1)).alias("contacts")))
    number = F.row_number().over(Window.partitionBy(*station).orderBy("_first"))
    return reached.select(*station, "country", number.cast("bigint").alias("country_no"),
                          F.col("_first.contact_id").alias("first_contact_id"),
                          F.col("_first.callsign").alias("first_callsign"),
                          F.col("_first.logged_at").alias("first_logged_at"), "contacts")


# Size of a call-sign sketch: 2^14 registers estimate within about 1%.
SKETCH_SIZE = 14


def daily_callsign_sketches(contacts: DataFrame) -> DataFrame:
    """``day, signs``: a summary of the call signs logged on each UTC day, which can be merged with others."""
    return (contacts.groupBy(utc_day(F.col("logged_at")).alias("day"))
            .agg(F.hll_sketch_agg(normalized_callsign(F.col("callsign")), SKETCH_SIZE).alias("signs")))


def callsigns_in_periods(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per day of the summaries, about how many distinct call signs the ``days`` days that end with it hold.

    Only summaries are read.  A day may have several, such as one for reports that came late.
    """
    ends = summaries.select("day").distinct()
    reached = summaries.select("signs", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    return (reached.join(ends, "day").groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("signs")).alias("callsigns")))
