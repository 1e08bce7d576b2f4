"""Run one job from the command line: ``python -m barlake JOB ROOT [options]``.

``ROOT`` is the folder holding the landing tables.  The job's result is
printed (its first ``N`` rows) or, with ``--result``, written as Parquet.  Jobs
that write take the warehouse folder with ``--out`` and stamp what they write
with the current time unless ``--at`` says otherwise.  Works the same under
``spark-submit``, which supplies the session settings.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from barlake import jobs

#: Options handed to the job, for jobs that have a parameter of that name.
CHOICES = {
    "out": {"help": "warehouse folder to write into; run again, the job replaces or carries on with it"},
    "at": {"help": "time to stamp rows with (default: now)"},
    "year": {"type": int, "help": "year of the yearly reports"},
    "as_of": {"help": "day the reports look back from (default: latest bar)"},
    "tickers": {"type": lambda text: [t for t in text.split(",") if t], "help": "symbols, separated by commas (default: all)"},
    "start": {"help": "first day to report on"},
    "end": {"help": "last day to report on"},
    "warehouse": {"help": "folder of stored layers to report on, as daily_refresh writes them with --out (default: build from ROOT)"},
    "run": {"type": int, "help": "fetch run to land or report on (default: the latest)"},
    "watchlist": {"type": int, "help": "watch-list to report on (default: the first)"},
    "runs": {"type": lambda text: [int(run) for run in text.split(",")], "help": "fetch runs to take back, separated by commas"},
    "database": {"help": "database that names the versioned tables"},
    "split": {"help": "first day to forecast; only earlier ones are learned from"},
}


def options_of(job) -> list[str]:
    """Names of a job's parameters besides ``(spark, root)``, those of a selection included."""
    names = list(inspect.signature(job).parameters)[2:]
    return [*names[:-1], *jobs.Choice.__annotations__] if names[-1:] == ["choice"] else names


def available_jobs() -> dict:
    """Every public function of :mod:`barlake.jobs` taking ``(spark, root)`` and options at most."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and set(options_of(fn)) <= set(CHOICES):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="barlake", description=__doc__)
    parser.add_argument(
        "job", choices=sorted(known), metavar="JOB", help="one of: " + ", ".join(sorted(known))
    )
    parser.add_argument("root", help="folder holding vendor_bars, fetch_runs and watch_symbols")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--result", help="write the result as Parquet to this path instead")
    for name, option in CHOICES.items():
        parser.add_argument(f"--{name.replace('_', '-')}", **option)
    args = parser.parse_args(argv)
    chosen = {name: getattr(args, name) for name in CHOICES if getattr(args, name) is not None}
    accepted = options_of(known[args.job])
    if unknown := sorted(set(chosen) - set(accepted)):
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    if "at" in accepted:
        chosen.setdefault("at", datetime.now(timezone.utc))
    spark = SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    result = known[args.job](spark, args.root, **chosen)
    if args.result:
        result.write.mode("errorifexists").parquet(args.result)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
