"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from qsoline.__main__ import _jobs, main
from qsoline.plans import tallies
from qsoline.session import fresh_output_dir
from tests.conftest import rows_of


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in _jobs())
    assert "contacts.contacts_by_country" in printed


def test_run_writes_the_result(spark, odd):
    out = fresh_output_dir(spark, "test_cli_run")
    assert main(["tallies.mean_by_key", odd, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out).collect()) == rows_of(tallies.mean_by_key(spark, odd).collect())


def test_stream_over_raw_text_files(spark, tmp_path):
    # Made-up raw files: a CSV export and a station log in its host's folder.
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text('k,1\n"bad\n')
    (tmp_path / "logs" / "host=h1").mkdir(parents=True)
    (tmp_path / "logs" / "host=h1" / "x.log").write_text(
        "2026-01-01T00:00:00.000Z INFO qso: contact logged call=K1A band=20m mode=CW\nother\n")
    for job, folder in (("ingest_csv", "csv"), ("ingest_logged_contacts", "logs")):
        main(["stream", job, *[str(tmp_path / p) for p in (folder, f"out_{job}", f"ckpt_{job}")], "--text"])
    csv = spark.read.parquet(str(tmp_path / "out_ingest_csv"))
    assert {(r["file_name"], r["status"]) for r in csv.collect()} == {("a.csv", "record"), ("a.csv", "reject")}
    events = spark.read.parquet(str(tmp_path / "out_ingest_logged_contacts")).collect()
    assert [(r["host"], r["callsign"]) for r in events] == [("h1", "K1A")]
