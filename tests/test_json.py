"""Person JSON Lines against Python's json module."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from qsoline.functions.jsonline import json_objects
from qsoline.operators import records
from qsoline.plans import records as jobs
from qsoline.session import fresh_output_dir
from qsoline.sources.tables import read_table


def read_by_hand(line: str):
    """(name, age, birth, stray keys) or None when the line is not one JSON object."""
    try:
        obj = json.loads(line, parse_int=str, parse_float=str)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None

    def text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v)

    stray = sorted(set(obj) - {"name", "age", "birth"})
    return (text(obj.get("name")), text(obj.get("age")), text(obj.get("birth")), stray)


def _check(spark, root):
    lines = read_table(spark, root, "person_json")
    raw = {r["line_id"]: r["line"] for r in lines.collect()}
    got = {r["line_id"]: (r["name"], r["age"], r["birth"], r["stray_keys"])
           for r in records.person_records(lines).collect()}
    rejects = {r["line_id"] for r in records.person_rejects(lines).collect()}
    for line_id, line in raw.items():
        expected = read_by_hand(line)
        if expected is None:
            assert line_id in rejects and line_id not in got, line
        else:
            assert got[line_id] == expected, line


def test_tables_match_json_module(spark, sf001, odd):
    _check(spark, sf001)
    _check(spark, odd)


def test_made_up_lines(spark):
    # Made-up person lines for the test: drift, escapes, bad lines.
    lines = ['{"name":"B","age":31,"brth":4}', "{bad", "", "null", "[1,2]",
             '{"Name":"x","name":"A \\"Jr\\" \\u00e9","age":"34.0","birth":null,"z":{"k":[1]}}',
             '{"age": 22 ,  "name" : "C"}', '{"name":"D"} trailing']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r["line_id"]: (r["name"], r["age"], r["birth"], r["stray_keys"])
           for r in records.person_records(df).collect()}
    assert got[0] == ("B", "31", None, ["brth"])
    assert got[5] == ('A "Jr" é', "34.0", None, ["Name", "z"])
    assert got[6] == ("C", "22", None, [])
    assert set(got) == {0, 5, 6}


def test_export_round_trip(spark, sf001):
    persons = records.person_records(read_table(spark, sf001, "person_json"))
    out = jobs.export_person_json(persons, fresh_output_dir(spark, "test_person_export"))
    exported = {r["line_id"]: json.loads(r["json"]) for r in out.collect()}
    expected = {r["line_id"]: {"name": r["name"], "age": r["age"], "birth": r["birth"]}
                for r in persons.collect()}
    assert exported == expected
    assert all(list(v) == ["name", "age", "birth"] for v in exported.values())


def test_age_stats_and_drift(spark, sf001):
    persons = records.person_records(read_table(spark, sf001, "person_json")).collect()
    stats = {}
    for p in persons:
        if p["name"] is None:
            continue
        s = stats.setdefault(p["name"], [0, 0, 0.0])
        s[0] += 1
        a = p["age"]
        try:
            ok = a is not None and a.lstrip("+-").replace(".", "", 1).isdigit() \
                and float(a) == int(float(a))
        except ValueError:
            ok = False
        if ok:
            s[1] += 1
            s[2] += float(a)
    got = {r["name"]: r for r in jobs.person_age_stats(spark, sf001).collect()}
    assert set(got) == set(stats)
    for name, (n, aged, total) in stats.items():
        r = got[name]
        assert (r["persons"], r["aged"]) == (n, aged)
        assert (r["mean_age"] is None) if aged == 0 else abs(r["mean_age"] - total / aged) < 1e-9
    drift = {}
    for p in persons:
        for k in p["stray_keys"]:
            drift[k] = drift.get(k, 0) + 1
    assert {r["stray_key"]: r["lines"] for r in jobs.person_schema_drift(spark, sf001).collect()} == drift


def test_only_one_whole_object_is_a_record(spark):
    """Lines made up for the test."""
    bad = ['{"name":"A"} {"name":"B"}', '{"name":"A"},{"b":1}', '{"name":"A"}}', "{'name':'A'}", "[]", "null", ""]
    good = ['\t{"name":"A"}\t', ' {"name":"A","x":{"y":[1]}} ', "{}"]
    df = spark.createDataFrame([(line,) for line in bad + good], "line string")
    got = {r[0]: len(r[1]) == 1 for r in df.select("line", json_objects(F.col("line"))).collect()}
    assert got == {**dict.fromkeys(bad, False), **dict.fromkeys(good, True)}


def test_a_repeated_key_gives_its_last_value(spark):
    """Lines made up for the test."""
    df = spark.createDataFrame([(1, '{"name":"A","name":"B","age":1,"age":2.50}'), (2, '{"name":"A","x":0,"name":null}'),
                                (3, '{"name":"A"},"mark":1}'), (4, None)], "line_id long, line string")
    got = {r["line_id"]: (r["name"], r["age"]) for r in records.person_records(df).collect()}
    assert got == {1: ("B", "2.50"), 2: (None, None)}
    assert {r["line_id"] for r in records.person_rejects(df).collect()} == {3, 4}


def test_numbers_stay_as_written(spark):
    # Made-up person lines with unusual numbers, and digits inside strings and nested values.
    lines = ['{"name":"A 1.50 \\" 2e1","age":1.50,"birth":-1e2}', '{"name":1E+3,"age":[1,2],"birth":{"y":7}}',
             '{"name":"[1.0","age":-0,"birth":12345678901234567890123}', '{"name":"B","z":[1.0,"2"],"age":"3.0"}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [tuple(r) for r in records.person_records(df).orderBy("line_id")
           .select("name", "age", "birth").collect()]
    assert got == [('A 1.50 " 2e1', "1.50", "-1e2"), ("1E+3", "[1,2]", '{"y":7}'),
                   ("[1.0", "-0", "12345678901234567890123"), ("B", "3.0", None)]
