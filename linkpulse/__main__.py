"""Run one job from the command line and write its result.

    python -m linkpulse JOB TABLE_FOLDER OUTPUT [--format parquet|json|csv] [--show N]

TABLE_FOLDER holds the service's tables as ``{name}.parquet``. Jobs that keep
stores put them under ``spark.checkpoint.dir`` (pass it with ``--conf`` to
spark-submit, or let a local session use a temporary folder).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from linkpulse import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m linkpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"linkpulse-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
