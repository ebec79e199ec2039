"""CSV line parsing against a character-by-character parser written from the rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from qsoline.functions.csvline import csv_fields, csv_line_is_well_formed
from qsoline.operators import records
from qsoline.sources.tables import read_table


def parse_by_hand(line: str):
    """Fields of ``line``, or None when it is malformed."""
    if line is None or line.strip(" \t\n\r\f\v") == "":
        return None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line.startswith('""', i) or line.startswith('\\"', i):
                    buf.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(line[i])
                    i += 1
            j = line.find(",", i)
            j = n if j < 0 else j
            buf.append(line[i:j])
            i = j
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


# Made-up lines for the test, covering the quoting and width rules.
EDGE_LINES = [
    'a,"b,c",d', "a,,", 'a,"b""x"', 'a,"b\\"x"', "", "   ", "\t", 'a,"b', '"a\\"',
    '"a\\\\"', ',a', ',', 'x"y,z', '"ab"cd,e', '"a""', '""', '"",""', 'a, b ,c ',
    '"a,b"x"y",z', '\\,"\\\\"', "é,ü,　", '"' + "x" * 50_000 + '"', "y" * 60_000,
    '"' + 'ab""' * 5_000 + '",' + '"' + "\\" * 10_001 + '"',
]


def test_edge_lines_match_hand_parser(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(EDGE_LINES)], "line_id long, line string")
    got = {r["line_id"]: (r["fields"] if r["ok"] else None) for r in df.select(
        "line_id", csv_line_is_well_formed(F.col("line")).alias("ok"),
        csv_fields(F.col("line")).alias("fields")).collect()}
    for i, s in enumerate(EDGE_LINES):
        assert got[i] == parse_by_hand(s), s[:80]


def test_examples():
    assert parse_by_hand('a,"b,c",d') == ["a", "b,c", "d"]
    assert parse_by_hand("a,,") == ["a", "", ""]
    assert parse_by_hand('a,"b""x"') == ["a", 'b"x'] == parse_by_hand('a,"b\\"x"')
    assert parse_by_hand("") is None and parse_by_hand('a,"b') is None


def _check_table(spark, root):
    lines = read_table(spark, root, "csv_lines")
    raw = {r["line_id"]: r["line"] for r in lines.select("line_id", "line").collect()}
    recs = {r["line_id"]: r for r in records.csv_records(lines).collect()}
    rejects = {r["line_id"] for r in records.csv_rejects(lines).collect()}
    for line_id, line in raw.items():
        expected = parse_by_hand(line)
        if expected is None:
            assert line_id in rejects and line_id not in recs
        else:
            r = recs[line_id]
            assert r["fields"] == expected and r["key"] == expected[0]
            assert r["n_fields"] == len(expected)
    counts = records.csv_counts(lines).first()
    assert counts["lines"] == len(raw) == counts["records"] + counts["malformed"]
    assert counts["malformed"] == len(rejects)


def test_tables_match_hand_parser(spark, sf001, odd):
    _check_table(spark, sf001)
    _check_table(spark, odd)


def test_key_counts_and_long_form(spark, sf001):
    recs = records.csv_records(read_table(spark, sf001, "csv_lines"))
    rows = recs.collect()
    expected = {}
    for r in rows:
        e = expected.setdefault(r["key"], [0, 10**9, 0])
        e[0] += 1
        e[1] = min(e[1], r["n_fields"])
        e[2] = max(e[2], r["n_fields"])
    got = {r["key"]: [r["records"], r["min_fields"], r["max_fields"]]
           for r in records.csv_key_counts(recs).collect()}
    assert got == expected
    long = records.csv_fields_long(recs).collect()
    assert len(long) == sum(r["n_fields"] for r in rows)
    by_id = {r["line_id"]: r["fields"] for r in rows}
    assert all(by_id[r["line_id"]][r["pos"]] == r["field"] for r in long)


def test_ingest_writes_records_and_rejects(spark, odd):
    from qsoline.plans.records import ingest_csv_lines
    from qsoline.session import fresh_output_dir
    lines = read_table(spark, odd, "csv_lines")
    result = ingest_csv_lines(lines, fresh_output_dir(spark, "test_csv_ingest"))
    counts = records.csv_counts(lines).first()
    assert (result.record_count, result.malformed_count) == (counts["records"], counts["malformed"])
    assert sorted(result.records.collect()) == sorted(records.csv_records(lines).collect())
    assert sorted(result.rejects.collect()) == sorted(records.csv_rejects(lines).collect())


def test_random_lines_match_hand_parser(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    lines_strategy = st.lists(st.text(alphabet='a,"\\ \t', max_size=12), min_size=300, max_size=300)

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines_strategy)
    def check(lines):
        df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
        got = {r["line_id"]: (r["fields"] if r["ok"] else None) for r in df.select(
            "line_id", csv_line_is_well_formed(F.col("line")).alias("ok"),
            csv_fields(F.col("line")).alias("fields")).collect()}
        for i, s in enumerate(lines):
            assert got[i] == parse_by_hand(s), repr(s)

    check()
