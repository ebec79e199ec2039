"""Physical plans: pruning, one scan per job, one exchange per aggregation, bounded joins."""

from __future__ import annotations

from qsoline.plans import contacts, logs, records, tallies


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mean_by_key_reads_two_columns_and_shuffles_once(spark, sf001):
    p = plan(tallies.mean_by_key(spark, sf001))
    assert "ReadSchema: struct<key:string,value:int>" in p
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in p


def test_builtin_jobs_stay_in_the_jvm(spark, sf001):
    for df in (tallies.mean_by_key(spark, sf001), logs.word_count(spark, sf001),
               logs.log_line_parse(spark, sf001), records.csv_rejects(spark, sf001),
               records.person_json_ingest(spark, sf001), contacts.callsign_country(spark, sf001)):
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_latest_revision_limits_before_the_shuffle(spark, sf001):
    p = plan(contacts.contact_dedup_latest(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_word_count_has_one_exchange(spark, sf001):
    assert plan(logs.word_count(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_head_is_a_top_n_not_a_sort(spark, sf001):
    p = plan(logs.log_head(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_hash_sample_has_no_shuffle(spark, sf001):
    assert "Exchange" not in plan(tallies.hash_sample(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    df = logs.log_filter(spark, sf001).where(F.col("line_id") > 5)
    assert "StringContains(line,error), GreaterThan(line_id,5)]" in plan(df)


def test_reconciliation_is_an_equi_join(spark, sf001):
    p = plan(contacts.contact_log_reconciliation(spark, sf001))
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p or "ShuffledHashJoin" in p
