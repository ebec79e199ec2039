"""Range file cleaning, validation and the prefix lookup."""

from __future__ import annotations

import pytest

from qsoline.functions.callsign import PREFIX_COUNT
from qsoline.operators import ranges
from qsoline.plans import contacts as jobs


def _raw(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no int, line string")


def test_clean_and_lookup(spark):
    # A made-up miniature range file with a split block, a note and a comma in a name.
    raw = _raw(spark, ["3DM, Alpha", "3DZ, Beta  \t(WRC-07)", "KZZ, Gamma, Islands ",
                       "PZZ, Delta", "RZZ, Epsilon", "ZZZ, Zeta (North)"])
    table = jobs.load_range_table(raw)
    rows = [tuple(r) for r in table.orderBy("line_no").collect()]
    assert rows[1] == (2, "3DM", "3DZ", "Beta")
    assert rows[2][3] == "Gamma, Islands" and rows[5][3] == "Zeta (North)"
    pmap = ranges.prefix_country_map(table)
    assert pmap.count() == PREFIX_COUNT == 46656
    # Made-up call signs, valid and malformed.
    facts = spark.createDataFrame([(s,) for s in ["3DM1A", "3dn1a", "ZZZ9", "K", "QA1", " K1A",
                                                  "ｋ1ABC", None, "K1A/P"]], "callsign string")
    got = {r["callsign"]: (r["prefix"], r["country"])
           for r in ranges.with_callsign_country(facts, pmap).collect()}
    assert got["3DM1A"] == ("3DM", "Alpha") and got["3dn1a"] == ("3DN", "Beta")
    assert got["ZZZ9"] == ("ZZZ", "Zeta (North)") and got["QA1"] == ("QA1", "Epsilon")
    assert got["K1A/P"] == ("K1A", "Gamma, Islands")
    for bad in ("K", " K1A", "ｋ1ABC", None):
        assert got[bad] == (None, None)


@pytest.mark.parametrize("lines", [
    ["ZZZ, A", "AAA, B"],            # not ascending
    ["AAA, A", "AAA, B", "ZZZ, C"],  # repeated bound
    ["AAA, A", "ZZY, B"],            # does not end at ZZZ
    ["AA, A", "ZZZ, B"],             # too short
    ["a1z, A", "ZZZ, B"],            # lower case
])
def test_validation_rejects(spark, lines):
    raw = _raw(spark, lines)
    with pytest.raises(ranges.RangeTableError):
        ranges.validate_ranges(ranges.clean_range_lines(raw))
    with pytest.raises(Exception, match="range table rejected"):
        ranges.prefix_country_map(jobs.load_range_table(raw)).collect()


def test_empty_file_rejected(spark):
    with pytest.raises(ranges.RangeTableError):
        ranges.validate_ranges(ranges.clean_range_lines(_raw(spark, [])))


def test_lookup_is_a_broadcast_hash_join(spark, sf001):
    plan = jobs.callsign_country(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_every_contact_row_kept(spark, odd):
    from qsoline.sources.tables import read_table
    assert jobs.callsign_country(spark, odd).count() == read_table(spark, odd, "contacts").count()
