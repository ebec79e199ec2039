"""Streaming jobs over small made-up landing folders: restarts and upserts."""

from __future__ import annotations

import datetime as dt
import os
import re
from qsoline.session import fresh_output_dir, join_path
from qsoline.streaming.sinks import compact_upsert_log, read_upsert_log

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)


def test_command_line_stream(spark):
    from qsoline.__main__ import main

    work = fresh_output_dir(spark, "test_stream_cli")
    landing, out, ckpt = (join_path(work, p) for p in ("landing", "out", "ckpt"))
    schema = "tally_id long, key string, value int, reading double, recorded_at timestamp"
    _land(spark, [(1, "a", 2, None, T0), (2, "a", 4, None, T0)], schema, join_path(landing, "c0"))
    assert main(["stream", "running_mean_by_key", join_path(landing, "*"), out, ckpt]) == 0
    _land(spark, [(3, "b", 1, None, T0)], schema, join_path(landing, "c1"))
    assert main(["stream", "running_mean_by_key", join_path(landing, "*"), out, ckpt]) == 0
    got = {r["key"]: r["mean"] for r in read_upsert_log(spark, out, ["key"]).collect()}
    assert got == {"a": 3.0, "b": 1.0}


def test_compacting_a_revision_ordered_log(spark):
    work = fresh_output_dir(spark, "test_compact_revisions")
    log, snap = join_path(work, "log"), join_path(work, "snap")
    # Made-up enriched contact rows, appended in arrival order.
    schema = "contact_id long, revision int, callsign string"
    spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (2, 1, "x")], schema).write.parquet(log)
    compact_upsert_log(spark, log, ["contact_id"], snap, order=["revision"])
    spark.createDataFrame([(1, 2, "b"), (2, 2, "y")], schema).write.mode("append").parquet(log)
    full = sorted(tuple(r) for r in read_upsert_log(spark, log, ["contact_id"], order=["revision"]).collect())
    fast = sorted(tuple(r) for r in read_upsert_log(spark, log, ["contact_id"], order=["revision"],
                                                    snapshot=snap).collect())
    assert full == fast == [(1, 3, "c"), (2, 2, "y")]


def test_command_line_enrichment_stream(spark, odd):
    from qsoline.__main__ import main

    work = fresh_output_dir(spark, "test_stream_cli_enrich")
    landing, out, ckpt = (join_path(work, p) for p in ("landing", "out", "ckpt"))
    contacts = spark.read.parquet(f"{odd}/contacts.parquet")
    contacts.coalesce(1).write.parquet(join_path(landing, "c0"))
    assert main(["stream", "enrich_contact_stream", join_path(landing, "*"), out, ckpt,
                 "--ranges", f"{odd}/range_lines.parquet"]) == 0
    got = read_upsert_log(spark, out, ["contact_id"], order=["revision"])
    assert got.count() == contacts.select("contact_id").distinct().count()
