"""Run one job over a folder of tables from the command line or spark-submit.

    python -m pagetally language_totals /data/tables --days 2024-01-08,2024-01-09
    spark-submit --py-files pagetally.zip -m pagetally top_pages /data/tables --k 20 --out /out/top

Parameters are given as ``--name value``; lists are comma-separated and
``true``/``false`` are booleans. Without ``--out`` the first rows are shown;
with it the result is written there as Parquet (the path must not exist yet).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from pagetally import jobs
from pagetally.session import builder


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
        and name not in {"daily_views", "hourly_lines", "daily_lines", "dump_files", "index_pages"}
    )


def _value(text: str, parameter: inspect.Parameter):
    default = parameter.default
    if isinstance(default, dt.datetime) or "datetime" in str(parameter.annotation):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (list, tuple)):
        return [part for part in text.split(",") if part]
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagetally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args, rest = parser.parse_known_args(argv)

    fn = getattr(jobs, args.job)
    params = dict(inspect.signature(fn).parameters)
    kwargs = {}
    it = iter(rest)
    for flag in it:
        name = flag.removeprefix("--").replace("-", "_")
        if name not in params or name in ("spark", "root"):
            parser.error(f"{args.job} takes no parameter {flag}")
        kwargs[name] = _value(next(it), params[name])
    missing = [
        name for name, p in params.items() if p.default is p.empty and name not in kwargs and name not in ("spark", "root")
    ]
    if missing:
        parser.error(f"{args.job} needs --{', --'.join(missing)}")

    started_here = SparkSession.getActiveSession() is None
    spark = builder(args.master, app_name=f"pagetally-{args.job}").getOrCreate()
    try:
        result = fn(spark, args.root, **kwargs)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
    finally:
        if started_here:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
