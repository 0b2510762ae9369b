"""Run one job from the command line.

    spark-submit --py-files transfergraph.zip -m transfergraph run_all /data/feeds
    python -m transfergraph connected_components /data/feeds --output /data/out/cc

The job's result is written as parquet to ``--output`` (replacing it), or its
first rows are shown.  Session settings (checkpoint folder, warehouse, lookup
store) come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from transfergraph import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="transfergraph", description="Run a transfer-graph job over a feed folder.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("feeds", help="folder holding <table>.parquet for each channel feed")
    parser.add_argument("--output", help="write the result here as parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"transfergraph-{args.job}").getOrCreate()
    result = known[args.job](spark, args.feeds)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: wrote {spark.read.parquet(args.output).count()} rows to {args.output}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
