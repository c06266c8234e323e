"""Run one job and write its result as Parquet.

    python -m signinwin JOB DATA_DIR OUTPUT_DIR [--set NAME=VALUE ...]
    python -m signinwin --list

The Spark session comes from the environment (``spark-submit`` settings,
``PYSPARK_SUBMIT_ARGS`` or a default local session).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import audits, frames, lines, logins, store
from .streaming import jobs as streams


def job_table() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan and stream modules: ``(spark, data_dir) -> DataFrame``."""
    out = {}
    for mod in (audits, frames, lines, logins, store, streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and optional \
                    and sig.return_annotation in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def job_options(job: Callable, settings: list[str]) -> dict[str, str | int]:
    """``NAME=VALUE`` settings as arguments of ``job``; whole numbers where it takes them."""
    params = inspect.signature(job).parameters
    options = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if not given or name not in list(params)[2:]:
            raise ValueError(f"{setting!r} sets no parameter of the job")
        options[name] = int(value) if str(params[name].annotation).startswith("int") else value
    return options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m signinwin", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as username=root")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = job_table()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in table or not args.data_dir or not args.output_dir:
        parser.error("give a job from --list, a data folder and an output folder")
    try:
        options = job_options(table[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"signinwin-{args.job}").getOrCreate()
    table[args.job](spark, args.data_dir, **options).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
