"""Run one job from the command line.

    python -m sentinela <job> <tables_dir> [--out FOLDER] [--show N]
        [--as-of YYYY-MM-DD] [--now YYYY-MM-DDTHH:MM:SS] [--master local[8]]

The job's result is written as Parquet to ``--out`` when given, else its
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from sentinela.plans import audits, collection, ingestion, pipelines, streams

MODULES = (collection, ingestion, pipelines, streams, audits)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sentinela", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--as-of")
    parser.add_argument("--now")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from sentinela.session import build_session

    job = find_job(args.job)
    spark = build_session(master=args.master, app=f"sentinela-{args.job}")
    if args.as_of:
        spark.conf.set("sentinela.as_of", args.as_of)
    if args.now:
        spark.conf.set("sentinela.now", args.now)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
