"""Command line: list the jobs, run one, or work on a warehouse of your own.

    python -m aerostar list
    python -m aerostar run build_warehouse /data/sources --show 20
    python -m aerostar run fact_crashes /data/sources --output s3a://bucket/exports/fact
    python -m aerostar build s3a://bucket/raw-csv s3a://bucket/warehouse crash_dwh
    python -m aerostar add-partitions crash_dwh.airplane_crashes_parquet s3a://bucket/lake
    python -m aerostar drop-partitions crash_dwh.airplane_crashes_parquet
    python -m aerostar relayout s3a://bucket/old-layout s3a://bucket/lake
    python -m aerostar stream s3a://bucket/landing s3a://bucket/lake s3a://bucket/checkpoints/lake

Jobs are the public ``(spark, source_dir)`` functions of the ``aerostar.plans``
modules.  The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``, memory) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from aerostar.plans import landing, lake, legacy, models, quality, reports, storage, values
from aerostar.sources.lake import read_lake
from aerostar.sources.legacy import relayout_by_year
from aerostar.streaming.landing import landed_stream, stream_to_lake

JOB_MODULES = (models, reports, values, quality, lake, storage, landing, legacy)


def jobs() -> dict[str, Callable]:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def _add_partitions(spark, table: str, lake_dir: str):
    changes = lake.register_partitions(spark, table, lake_dir)
    rows = [(c.value, c.location, c.ok, c.error) for c in changes]
    return spark.createDataFrame(rows, "year string, location string, registered boolean, error string")


def _stream(spark, landing_dir: str, lake_dir: str, checkpoint: str):
    stream_to_lake(landed_stream(spark, landing_dir), lake_dir, checkpoint).awaitTermination()
    return read_lake(spark, lake_dir).groupBy("year").count()


#: Commands on the user's own paths and tables: what they do, their arguments, and the function.
COMMANDS = {
    "build": ("build the warehouse from landed CSV", ("raw_csv", "root", "database"), lake.build_warehouse_at),
    "add-partitions": ("register a lake's years", ("table", "lake"), _add_partitions),
    "drop-partitions": ("unregister a table's years; files stay", ("table",), lake.drop_year_partitions),
    "relayout": ("write an old nested layout as one folder per year; shows the files skipped", ("source", "target"), relayout_by_year),
    "stream": ("add newly landed CSV to a lake", ("landing", "lake", "checkpoint"), _stream),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerostar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder holding the source tables as <name>.parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    for name, (purpose, arguments, _) in COMMANDS.items():
        command = sub.add_parser(name, help=purpose)
        for argument in arguments:
            command.add_argument(argument)
    args = parser.parse_args(argv)

    if args.command in COMMANDS:
        from pyspark.sql import SparkSession

        _, arguments, work = COMMANDS[args.command]
        spark = SparkSession.builder.appName(f"aerostar {args.command}").getOrCreate()
        work(spark, *(getattr(args, a) for a in arguments)).show(1000, truncate=False)
        return 0

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"aerostar {args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
