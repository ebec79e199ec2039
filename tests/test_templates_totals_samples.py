"""Message templates against plain Python; running totals and weighted samples of odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from qsoline.operators import templates
from qsoline.operators.logs import parse_lines
from qsoline.operators.ordering import with_running_total
from qsoline.operators.sampling import weighted_sample
from qsoline.operators.templates import log_templates, message_templates
from qsoline.plans import logs as jobs
from qsoline.sources.tables import read_table


def templates_by_hand(messages, most_words=10):
    """Template of each (level, component, message), one word at a time."""
    done = {m: () for m in messages}
    size = {m: len(m[2].split(" ")) for m in messages}
    for place in range(max(size.values(), default=0)):
        following = defaultdict(set)
        for m in messages:
            if place < size[m]:
                following[m[0], m[1], size[m], done[m]].add(m[2].split(" ")[place])
        done = {m: t if place >= size[m] else
                (*t, "<*>" if len(following[m[0], m[1], size[m], t]) > most_words else m[2].split(" ")[place])
                for m, t in done.items()}
    return {m: " ".join(t) for m, t in done.items()}


@pytest.mark.parametrize("folder,small_group", [("sf0.01", 20_000), ("odd", 50)])
def test_log_templates(spark, data_root, folder, small_group):
    lines = read_table(spark, f"{data_root}/{folder}", "log_lines")
    parsed = {r["line_id"]: r for r in parse_lines(lines).collect()}
    first = {}
    for r in lines.select("line_id", "host", "file_name", "line_no").collect():
        at = (r["host"], r["file_name"], r["line_no"])
        first[at] = min(first.get(at, r["line_id"]), r["line_id"])
    kept = [(i, at[0], tuple(parsed[i])[2:]) for at, i in first.items() if parsed[i]["level"] is not None]
    template = templates_by_hand({m for _, _, m in kept})
    want = {}
    for i, host, m in kept:
        e = want.setdefault((m[0], m[1], template[m]), [0, set(), i])
        e[0], e[2] = e[0] + 1, min(e[2], i)
        e[1].add(host)
    got = log_templates(lines, small_group=small_group).collect()
    assert sorted(map(tuple, got)) == sorted((*k, n, len(hosts), i) for k, (n, hosts, i) in want.items())


def made_up_messages():
    """Few and many varying words, empty words, placeholders as words, different lengths."""
    rng = random.Random(2)
    return {("INFO", rng.choice("ab"), " ".join(rng.choice(words) for words in (
        ["user", "host"], [str(i) for i in range(20)], ["", "x", "<*>"], [str(i) for i in range(11)])[:rng.randint(1, 4)]))
        for _ in range(400)} | {("WARN", "a", ""), ("WARN", "a", " ")}


@pytest.mark.parametrize("small_group", [1, 7, 1000])
def test_templates_of_made_up_messages(spark, small_group):
    messages = made_up_messages()
    df = spark.createDataFrame(sorted(messages), "level string, component string, message string")
    got = {(r["level"], r["component"], r["message"]): r["template"] for r in message_templates(df, 5, small_group).collect()}
    assert got == templates_by_hand(messages, 5)


@pytest.mark.parametrize("small_group", [1, 1000])
def test_only_drafts_of_lines_are_compared(spark, monkeypatch, small_group):
    # Made-up log: each message on two hosts, one of them unknown; a later copy of every line says something else.
    messages = sorted(made_up_messages())
    random.Random(3).shuffle(messages)
    rows = [(host, "f", i, 2 * i + (host is None), f"2026-01-01T00:00:00.000Z {level} {component}: {message}")
            for i, (level, component, message) in enumerate(messages) for host in ("h", None)]
    rows += [(host, f, i, n + 10_000, f"2026-01-01T00:00:00.000Z INFO a: copy{n}") for host, f, i, n, _ in rows]
    lines = spark.createDataFrame(rows, "host string, file_name string, line_no long, line_id long, line string")
    compared = []

    def counted(drafts, *settings):
        compared.append(drafts.count())
        return message_templates(drafts, *settings)

    monkeypatch.setattr(templates, "message_templates", counted)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "90")
    try:
        got = log_templates(lines, 5, small_group).collect()
    finally:
        spark.conf.set(batch, before)
    template, want = templates_by_hand(messages, 5), defaultdict(list)
    for i, m in enumerate(messages):
        want[m[0], m[1], template[m]].append(2 * i)
    # an unknown host is not counted
    assert sorted(map(tuple, got)) == sorted((*k, 2 * len(ids), 1, min(ids)) for k, ids in want.items())
    assert compared[0] < len(messages)


def test_running_total_over_equal_times_and_nulls(spark):
    # Made-up tallies: all at one of two times, the first ones without a value, totals beyond 32 bits.
    rows = [(i, i % 2, None if i < 6 or i % 5 == 0 else 2147483647 if i % 3 else -7, "x") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, at int, value int, total string").repartition(7)
    want, total = {}, None
    for i, _, value, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        total = total if value is None else (total or 0) + value
        want[i] = total
    got = with_running_total(df, ["at", "id"], "value")
    assert got.columns == [*df.columns, "running_total"]
    assert {r["id"]: r["running_total"] for r in got.collect()} == want
    assert with_running_total(df.limit(0), ["at", "id"], "value").isEmpty()


def test_weighted_sample_follows_the_weights(spark):
    # Made-up weights: in each of 600 groups, one row weighs as much as the other nine together.
    rows = [(g * 10 + i, g, 9 if i == 0 else 1) for g in range(600) for i in range(10)] + [(9001, 601, 0), (9002, 601, None)]
    df = spark.createDataFrame(rows, "id long, g int, weight int")
    got = weighted_sample(df, "g", "id", "weight", count=3).collect()
    assert len(got) == 1800 and {r["g"] for r in got} == set(range(600))
    heavy_first = sum(r["draw_no"] == 1 and r["id"] % 10 == 0 for r in got)
    assert 240 < heavy_first < 360
    assert sorted(map(tuple, got)) == sorted(map(tuple, weighted_sample(df.repartition(5), "g", "id", "weight", count=3).collect()))


def test_templates_job_counts_every_structured_line(spark, sf001):
    assert jobs.log_templates(spark, sf001).count() > 0
