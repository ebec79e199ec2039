"""Run a job from the command line.

    python -m qsoline <area>.<job> <root> [--out FOLDER] [--show N]

``<area>`` is one of ``contacts``, ``logs``, ``records`` or ``tallies`` (the
modules of :mod:`qsoline.plans`) and ``<job>`` a function in it, for example
``contacts.contacts_by_country``.  ``<root>`` is the folder holding the input
tables as ``<name>.parquet``.  The result is written as Parquet to ``--out``
(which must not exist yet) or, without it, the first ``--show`` rows are
printed.  ``python -m qsoline list`` prints the available jobs.

Streaming jobs run over a landing folder of Parquet files:

    python -m qsoline stream <job> <landing> <out> <checkpoint> [--ranges FILE]
                             [--every INTERVAL] [--text]

``<job>`` is a function of :mod:`qsoline.streaming.jobs`; the schema is read
from the files already landed.  Without ``--every`` the job processes what
has landed and stops (run it again later to continue from the checkpoint);
with ``--every "1 minute"`` it keeps running.  With ``--text``, the landing folder
holds raw text files instead, for the jobs ``ingest_text``, ``ingest_csv`` and
``ingest_logged_contacts`` (station logs in folders named ``host=<host>``).  ``enrich_contact_stream``
needs ``--ranges``, the range-line table.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

AREAS = ("contacts", "logs", "records", "tallies")


def _jobs() -> dict[str, object]:
    found = {}
    for area in AREAS:
        module = importlib.import_module(f"qsoline.plans.{area}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params == ["spark", "root"]):
                found[f"{area}.{name}"] = fn
    return found


STREAM_JOBS = ("ingest_text", "ingest_csv", "running_mean_by_key", "running_triage_counts",
               "hourly_line_counts", "daily_contact_counts", "enrich_contact_stream",
               "ingest_logged_contacts")
# Jobs that read raw text files, with the columns they keep beside the line.
TEXT_JOBS = {"ingest_text": {"keep": ["file_name"]}, "ingest_csv": {"keep": ["file_name"]},
             "ingest_logged_contacts": {}}


def run_stream(argv: list[str]) -> int:
    """Start one streaming job and wait until it stops."""
    parser = argparse.ArgumentParser(prog="python -m qsoline stream")
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument("landing", help="folder (or glob) where Parquet files land")
    parser.add_argument("out", help="output folder")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("--ranges", help="range-line Parquet table, for enrich_contact_stream")
    parser.add_argument("--every", help="trigger interval; without it, process what has landed")
    parser.add_argument("--text", action="store_true", help="the landing folder holds raw text files")
    args = parser.parse_args(argv)
    if args.text and args.job not in TEXT_JOBS:
        parser.error(f"--text works with {', '.join(TEXT_JOBS)}")
    from qsoline.session import build_session
    from qsoline.sources.streams import parquet_stream, text_stream
    from qsoline.streaming import jobs

    spark = build_session()
    if args.text:
        stream = text_stream(spark, args.landing, folders=("host",) if args.job == "ingest_logged_contacts" else ())
    else:
        stream = parquet_stream(spark, args.landing, spark.read.parquet(args.landing).schema)
    trigger = {"processingTime": args.every} if args.every else None
    if args.job == "enrich_contact_stream":
        if not args.ranges:
            parser.error("enrich_contact_stream needs --ranges")
        from qsoline.operators.ranges import prefix_country_map
        from qsoline.plans.contacts import load_range_table
        # Joined to every micro-batch: keep the bounded map (46,656 rows) cached.
        prefix_map = prefix_country_map(load_range_table(spark.read.parquet(args.ranges))).cache()
        started = jobs.enrich_contact_stream(stream, prefix_map, args.out, args.checkpoint, trigger)
    else:
        kept = TEXT_JOBS[args.job] if args.text else {}
        started = getattr(jobs, args.job)(stream, args.out, args.checkpoint, trigger=trigger, **kept)
    for query in (started if isinstance(started, tuple) else (started,)):
        query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return run_stream(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m qsoline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<area>.<job>, or 'list'")
    parser.add_argument("root", nargs="?", help="folder with the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")
    from qsoline.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
