"""Run one job over a table folder: `python -m studyhub JOB --tables DIR [--out DIR] [--show N]`.

`python -m studyhub ingest --tables DIR --store PATH` ingests the folder's
pending runs into the raw store at PATH (created when absent), prints the
per-run report and exits with status 1 when a run stopped at an unreadable
page (after the good pages were appended). `dedup_append`,
`scheduled_refresh` and `daily_ingest` add to that store too when `--store` is
given.

Submitted with spark-submit on a cluster, the session comes from the
submission; `spark.checkpoint.dir` must name shared storage for jobs that
write. With `--out`, the result is written as Parquet; otherwise the first
rows are shown.
"""

import argparse
import sys

from studyhub.plans import gold, ingest, insight, quality, refresh, staging, store, timeline
from studyhub.session import build_session, fresh_dir
from studyhub.sources.raw_store import open_store
from studyhub.sources.tables import read_table
from studyhub.streaming import jobs as streams

STORE_JOBS = ("dedup_append", "scheduled_refresh", "daily_ingest")
MODULES = (gold, ingest, quality, refresh, staging, store, timeline, insight, streams)


def find_job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None):
    parser = argparse.ArgumentParser(prog="studyhub", description=__doc__)
    parser.add_argument("job", help="job name, for example trials_by_phase or ingest_report")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--store", help="raw store folder to append to")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "ingest":
        if not args.store:
            raise SystemExit("ingest needs --store")
        result = ingest.ingest_pages(
            spark,
            read_table(spark, args.tables, "ingest_runs"),
            read_table(spark, args.tables, "landed_pages"),
            open_store(spark, args.store),
            fresh_dir(spark, "ingest"),
        )
        result.report.show(args.show, truncate=False)
        return 1 if result.failed else 0
    options = {"store": open_store(spark, args.store)} if args.store and args.job in STORE_JOBS else {}
    result = find_job(args.job)(spark, args.tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
