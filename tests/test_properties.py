"""Properties: layout independence, null predicates, composition, round trips."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from qsoline.functions.csvline import csv_fields, csv_line_is_well_formed
from qsoline.functions.text import contains_term, space_tokens
from qsoline.operators import contacts, logs, records, summaries, text
from qsoline.sources.tables import read_table
from tests.conftest import rows_of


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "log_lines")
    tallies = read_table(spark, sf001, "tallies")
    cons = read_table(spark, sf001, "contacts")
    for parts in (1, 7):
        l2, t2, c2 = lines.repartition(parts), tallies.repartition(parts), cons.repartition(parts)
        assert rows_of(logs.first_rows(l2.select("line_id", "line"), ["line_id"]).collect()) == \
            rows_of(logs.first_rows(lines.select("line_id", "line"), ["line_id"]).collect())
        assert rows_of(text.first_token(l2).collect()) == rows_of(text.first_token(lines).collect())
        assert rows_of(summaries.joined_values(t2).collect()) == rows_of(summaries.joined_values(tallies).collect())
        assert rows_of(contacts.latest_revisions(c2).collect()) == rows_of(contacts.latest_revisions(cons).collect())
        assert rows_of(logs.dedup_positions(l2).collect()) == rows_of(logs.dedup_positions(lines).collect())


def test_null_predicate_drops_the_row(spark):
    df = spark.createDataFrame([(1, None), (2, "error"), (3, "fine")], "line_id long, line string")
    assert [r["line_id"] for r in logs.term_matches(df, "error").collect()] == [2]
    assert logs.triage_count(df, ["error", "error"]).first()["matches"] == 2


def test_functions_compose_with_user_functions(spark):
    @F.pandas_udf("string")
    def shout(s: pd.Series) -> pd.Series:
        return s.str.upper()

    df = spark.createDataFrame([("an error  here",)], "line string")
    row = df.select(space_tokens(shout(F.col("line"))).alias("t"),
                    contains_term(shout(F.col("line")), "ERROR").alias("m")).first()
    assert row["t"] == ["AN", "ERROR", "", "HERE"] and row["m"] is True


def test_csv_text_written_by_spark_parses_back(spark):
    # Made-up fields with commas, both quote styles and empty values.
    values = [("k1", "a,b", 'say "hi"', ""), ("k2", "plain", "back\\slash", "x")]
    df = spark.createDataFrame(values, "a string, b string, c string, d string")
    text_lines = df.select(F.to_csv(F.struct("a", "b", "c", "d"), {"quoteAll": "true", "escape": '"'})
                           .alias("line"))
    parsed = text_lines.select(csv_line_is_well_formed(F.col("line")).alias("ok"),
                               csv_fields(F.col("line")).alias("f")).collect()
    assert all(r["ok"] for r in parsed)
    assert sorted(tuple(r["f"]) for r in parsed) == sorted(values)


def test_person_export_keeps_nulls(spark):
    persons = spark.createDataFrame([(1, "B", "31", None)], "line_id long, name string, age string, birth string")
    row = records.person_json(persons).first()
    assert json.loads(row["json"]) == {"name": "B", "age": "31", "birth": None}
    assert row["json"] == '{"name":"B","age":"31","birth":null}'
