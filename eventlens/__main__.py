"""Command line: run one analysis over a folder of Parquet tables.

    python -m eventlens list
    python -m eventlens run <analysis> <tables_dir> [--out PATH] [--show N]
    python -m eventlens stream <job> <source> <output> <checkpoint> [--once]

With ``--out`` the result is written as Parquet (an existing table there is
replaced only with ``--replace``); otherwise the first ``--show`` rows are
printed. ``stream`` starts one of the streaming jobs (``tag-counts``,
``bad-lines``, ``running-tag-counts``, ``tag-minute-counts``,
``event-type-counts``, ``silent-tags``) on a folder that receives files, every 5 seconds, or
once over what is waiting with ``--once``. Under ``spark-submit`` the
cluster's session settings apply; run locally, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eventlens.jobs import activity, catalog, ingest, logs, streams
from eventlens.plans import activity as activity_plans
from eventlens.plans import catalog as catalog_plans
from eventlens.plans import logs as log_plans
from eventlens.streaming import events as event_streams
from eventlens.streaming import logs as log_streams
from eventlens.streaming import silence

JOB_MODULES = (activity, catalog, logs, ingest, streams)
PLAN_MODULES = (activity_plans, catalog_plans, log_plans)
STREAMS = {
    "tag-counts": log_streams.start_tag_count_stream,
    "bad-lines": log_streams.start_bad_line_stream,
    "running-tag-counts": log_streams.start_running_tag_counts,
    "tag-minute-counts": log_streams.start_tag_minute_counts,
    "event-type-counts": event_streams.start_event_type_counts,
    "silent-tags": silence.start_silence_alarms,
}


def available() -> dict:
    """Every ``(spark, tables_dir)`` analysis by name."""
    found = {}
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def summary(name: str, job) -> str:
    """First line of the analysis's description (the job's, else the plan's)."""
    doc = inspect.getdoc(job)
    for mod in PLAN_MODULES:
        if not doc and hasattr(mod, name):
            doc = inspect.getdoc(getattr(mod, name))
    return (doc or "").split("\n")[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("analysis")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--replace", action="store_true", help="replace an existing --out table")
    stream = sub.add_parser("stream", help="start a streaming job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("source")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    stream.add_argument("--once", action="store_true", help="process what is waiting, then stop")
    args = parser.parse_args(argv)

    if args.command == "stream":
        spark = SparkSession.builder.appName(f"eventlens {args.job}").getOrCreate()
        trigger = {"availableNow": True} if args.once else None
        STREAMS[args.job](spark, args.source, args.output, args.checkpoint, trigger).awaitTermination()
        return 0

    jobs = available()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:40s} {summary(name, jobs[name])}".rstrip())
        return 0
    if args.analysis not in jobs:
        parser.error(f"unknown analysis {args.analysis!r}; see 'list'")
    spark = SparkSession.builder.appName(f"eventlens {args.analysis}").getOrCreate()
    result = jobs[args.analysis](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
