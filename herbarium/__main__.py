"""Run one job from the command line.

    python -m herbarium JOB DATA_FOLDER [--out PATH] [--master URL]

Without --out the first rows are shown; with it the full result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from herbarium.jobs import catalog_writes, checks, curation, loads, profiles, reports, staging, streams
from herbarium.session import build_session

_MODULES = (staging, loads, checks, reports, catalog_writes, streams, profiles, curation)
# Helpers with the same signature that are building blocks, not jobs.
_HELPERS = {"staging"}


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and name not in _HELPERS
                and params[:2] == ["spark", "data_dir"]
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m herbarium", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
