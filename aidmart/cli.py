"""Command-line runner: ``python -m aidmart <job> <tables_dir> [--set NAME=VALUE] [--out PATH] [--show N]``.

Runs one job from :mod:`aidmart.jobs` over a folder of Parquet tables and either
writes the result as Parquet (``--out``) or prints its first rows. ``--set`` gives the
job's own parameters, such as ``year``, ``principal``, ``max_date`` or ``out_dir``. Under
``spark-submit`` the session comes from the submit settings; run directly, a local
session is started.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from aidmart import jobs
from aidmart.session import RECOMMENDED_CONF, build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def job_parameters(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as arguments of ``job``, in the types that it declares."""
    declared = list(inspect.signature(job).parameters.values())[2:]
    kinds = {p.name: {"int": int, "float": float, "dt.date": dt.date.fromisoformat}.get(p.annotation, str) for p in declared}
    given = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := sorted(set(given) - set(kinds)):
        raise ValueError(f"unknown parameter {', '.join(unknown)}; the job takes {', '.join(kinds) or 'none'}")
    return {name: kinds[name](value) for name, value in given.items()}


def main(argv: list[str] | None = None) -> int:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="aidmart", description="Run one aidmart job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(catalogue), help="job to run")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every table the job reads")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    args = parser.parse_args(argv)
    try:
        parameters = job_parameters(catalogue[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    active = SparkSession.getActiveSession()
    spark = active or build_session()
    if active is not None:
        for key, value in RECOMMENDED_CONF.items():
            if key.startswith("spark.sql."):
                spark.conf.set(key, value)
    result = catalogue[args.job](spark, args.tables_dir, **parameters)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
