"""CSV and JSON Lines records: parsing raw lines, quarantining bad ones, exporting.

Each raw line is parsed on its own, in the JVM, with the column expressions
of :mod:`qsoline.functions.csvline` and :mod:`qsoline.functions.jsonline`.
Good and malformed lines are split by a flag computed once, so one scan feeds
both the record table and the reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qsoline.functions.csvline import csv_fields, csv_line_is_well_formed
from qsoline.functions.jsonline import PERSON_FIELDS, json_objects, person_struct, stray_keys


# --- CSV -------------------------------------------------------------------

def csv_records(lines: DataFrame, keep=("line_id", "file_name", "line_no"),
                line: str = "line") -> DataFrame:
    """Well-formed lines as ``key, fields, n_fields``; the key is the first field."""
    fields = csv_fields(F.col(line))
    return (lines.where(csv_line_is_well_formed(F.col(line)))
            .select(*keep, fields.alias("fields"))
            .select(*keep, F.col("fields")[0].alias("key"), "fields",
                    F.size("fields").alias("n_fields")))


def csv_rejects(lines: DataFrame, keep=("line_id", "file_name", "line_no"),
                line: str = "line") -> DataFrame:
    """Malformed lines, raw and unchanged, for inspection."""
    return lines.where(~csv_line_is_well_formed(F.col(line))).select(*keep, line)


def parse_csv_lines(lines: DataFrame, keep=("line_id", "file_name", "line_no"),
                    line: str = "line") -> DataFrame:
    """Every raw line, parsed once, with ``status`` ``record`` or ``reject``.

    Records carry ``key, fields, n_fields``; rejects carry the raw ``line``.
    The well-formedness test runs once per line and feeds both halves, so an
    ingest can write records and rejects in a single pass over the input.
    """
    flagged = lines.select(*keep, F.col(line), csv_line_is_well_formed(F.col(line)).alias("_ok"))
    ok = F.col("_ok")
    parsed = flagged.select(*keep, ok, F.when(ok, csv_fields(F.col(line))).alias("fields"),
                            F.when(~ok, F.col(line)).alias(line))
    return parsed.select(*keep, F.when(ok, "record").otherwise("reject").alias("status"),
                         F.col("fields")[0].alias("key"), "fields",
                         F.when(ok, F.size("fields")).alias("n_fields"), line)


def csv_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``lines``, well-formed ``records`` and ``malformed`` lines."""
    ok = csv_line_is_well_formed(F.col(line))
    return (lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("records"))
            .withColumn("malformed", F.col("lines") - F.col("records")))


def csv_fields_long(records: DataFrame, keep=("line_id",)) -> DataFrame:
    """One row per field of each record with its 0-based position."""
    return (records.select(*keep, F.posexplode("fields").alias("pos", "field"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "field"))


def csv_file_report(parsed: DataFrame) -> DataFrame:
    """Per file of :func:`parse_csv_lines` output: lines, records, malformed lines, keys, widths."""
    record = F.col("status") == "record"
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(record).alias("records"),
                 F.count_if(~record).alias("malformed"), F.count_distinct("key").alias("keys"),
                 F.min("n_fields").alias("min_fields"), F.max("n_fields").alias("max_fields")))


def csv_key_counts(records: DataFrame) -> DataFrame:
    """Per exact key: records and the smallest and largest field counts."""
    return (records.groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("n_fields").alias("min_fields"), F.max("n_fields").alias("max_fields")))


def csv_key_variants(records: DataFrame) -> DataFrame:
    """Keys that differ only by case or surrounding spaces, grouped.

    Per normalised key (trimmed, lower-cased) with more than one spelling:
    the spellings in byte order and the number of records.  The variants per
    normalised key are few, so collecting them is bounded.
    """
    norm = F.lower(F.trim(F.col("key")))
    spellings = (records.groupBy(norm.alias("normalized_key"), F.col("key"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (spellings.groupBy("normalized_key")
            .agg(F.array_sort(F.collect_list("key")).alias("variants"),
                 F.sum("_n").alias("records"))
            .where(F.size("variants") > 1))


# --- JSON Lines --------------------------------------------------------------

def person_records(lines: DataFrame, keep=("line_id",), line: str = "line") -> DataFrame:
    """Well-formed person lines as ``name, age, birth`` strings plus ``stray_keys``."""
    parsed = lines.select(*keep, line, F.explode(json_objects(F.col(line))).alias("_fields"))
    person = person_struct(F.col(line), F.col("_fields"))
    return parsed.select(*keep, *[person[f].alias(f) for f in PERSON_FIELDS],
                         stray_keys(F.map_keys("_fields")).alias("stray_keys"))


def person_rejects(lines: DataFrame, keep=("line_id",), line: str = "line") -> DataFrame:
    """Lines that do not hold exactly one JSON object, unchanged."""
    return lines.where(F.size(json_objects(F.col(line))) == 0).select(*keep, line)


def person_json(persons: DataFrame, keep=("line_id",)) -> DataFrame:
    """Each person as a JSON object ``name, age, birth`` in that order, nulls written."""
    obj = F.struct(*[F.col(f) for f in PERSON_FIELDS])
    return persons.select(*keep, F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def schema_drift(persons: DataFrame) -> DataFrame:
    """How many well-formed lines carry each unexpected top-level key."""
    return (persons.select(F.explode("stray_keys").alias("stray_key"))
            .groupBy("stray_key").agg(F.count(F.lit(1)).alias("lines")))


# An age given as a decimal number with an integral value, such as 34 or 34.0.
INTEGRAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def age_stats(persons: DataFrame) -> DataFrame:
    """Per non-null name: records, records with an integral age, their mean age."""
    number = F.when(F.col("age").rlike(INTEGRAL_NUMBER), F.col("age").cast("double"))
    integral = F.when(number % 1 == 0, number)
    return (persons.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("persons"), F.count(integral).alias("aged"),
                 F.avg(integral).alias("mean_age")))
