"""Jobs over ``csv_lines`` and ``person_json``: ingest, rejects, exports, summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.functions.jsonline import PERSON_FIELDS, PERSON_SCHEMA
from qsoline.operators import records
from qsoline.session import fresh_output_dir
from qsoline.sources.tables import read_table


def _csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_json")


# --- CSV ingest ----------------------------------------------------------------------

@dataclass
class CsvIngestResult:
    """The written ingest: records, rejects, and how many rows each received."""

    path: str
    records: DataFrame
    rejects: DataFrame
    record_count: int
    malformed_count: int


def ingest_csv_lines(lines: DataFrame, out: str,
                     keep=("line_id", "file_name", "line_no")) -> CsvIngestResult:
    """Parse raw CSV lines into a keyed record table and a reject table under ``out``.

    Each line is parsed on its own: no header, any width.  One pass parses every
    line once and writes both tables, as the ``status=record`` and
    ``status=reject`` folders of ``out``.  Both keep the columns in ``keep``; raw
    files read with ``read_text_lines`` have only ``file_name``.  The counts come from
    the written files' footers.
    """
    spark = lines.sparkSession
    parsed = records.parse_csv_lines(lines, keep)
    parsed.write.mode("errorifexists").partitionBy("status").parquet(out)
    written = spark.read.schema(parsed.schema).parquet(out)
    counts = {r["status"]: r["count"] for r in written.groupBy("status").count().collect()}
    return CsvIngestResult(
        path=out,
        records=written.where(F.col("status") == "record").select(
            *keep, "key", "fields", "n_fields"),
        rejects=written.where(F.col("status") == "reject").select(
            *keep, "line"),
        record_count=counts.get("record", 0), malformed_count=counts.get("reject", 0))


def csv_keyed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines parsed into records keyed by their first field."""
    return ingest_csv_lines(_csv(spark, root), fresh_output_dir(spark, "csv_keyed_ingest")).records


def csv_record_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lines, well-formed records and malformed lines."""
    return records.csv_counts(_csv(spark, root))


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The malformed CSV lines, unchanged."""
    return records.csv_rejects(_csv(spark, root))


def csv_fields_long(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every well-formed CSV line with its position."""
    return records.csv_fields_long(records.csv_records(_csv(spark, root)))


def csv_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per key with the smallest and largest field counts."""
    return records.csv_key_counts(records.csv_records(_csv(spark, root)))


def csv_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """CSV keys spelled in several ways (case, spaces), with their spellings and records."""
    return records.csv_key_variants(records.csv_records(_csv(spark, root)))


def export_csv_json(lines: DataFrame, out: str) -> DataFrame:
    """Write each parsed CSV record as a JSON line ``{"line_id", "key", "values"}``.

    Returns ``line_id`` and the record object ``{"key", "values"}`` as JSON,
    read back from the written files.
    """
    spark = lines.sparkSession
    recs = records.csv_records(lines)
    (recs.select("line_id", F.col("key"), F.slice("fields", 2, F.size("fields") - 1).alias("values"))
     .write.mode("errorifexists").json(out))
    back = spark.read.schema("line_id BIGINT, key STRING, `values` ARRAY<STRING>").json(out)
    return back.select("line_id", F.to_json(F.struct("key", "values")).alias("json"))


def csv_to_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Parsed CSV records exported as JSON Lines."""
    return export_csv_json(_csv(spark, root), fresh_output_dir(spark, "csv_to_json_export"))


# --- Person JSON Lines -----------------------------------------------------------------

def person_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Person records read as strings, with their stray keys; bad lines left out."""
    return records.person_records(_people(spark, root))


def person_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Person lines that are not a single JSON object."""
    return records.person_rejects(_people(spark, root))


def export_person_json(persons: DataFrame, out: str) -> DataFrame:
    """Write persons as JSON Lines with nulls kept; return ``line_id, json`` read back.

    Each written line is ``{"line_id", "name", "age", "birth"}``, so reading the
    folder with the person schema gives the person rows again.
    """
    spark = persons.sparkSession
    (persons.select("line_id", *PERSON_FIELDS)
     .write.mode("errorifexists").option("ignoreNullFields", "false").json(out))
    back = spark.read.schema(f"line_id BIGINT, {PERSON_SCHEMA}").json(out)
    return records.person_json(back)


def person_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Person records written back out as JSON Lines, nulls kept."""
    return export_person_json(records.person_records(_people(spark, root)),
                              fresh_output_dir(spark, "person_json_export"))


def person_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """How many lines carry each unexpected key."""
    return records.schema_drift(records.person_records(_people(spark, root)))


def person_age_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per name: records, records with an integral age, and their mean age."""
    return records.age_stats(records.person_records(_people(spark, root)))
