"""Run one job from the command line.

    python -m listingkit <job> <folder> [--set NAME=VALUE ...] [--out PATH] [--show N]

``folder`` holds the input tables (``<folder>/<table>.parquet``). ``--set`` gives a
parameter of the job's function: text, a number, a time in ISO format, or several values
with commas between them. The result is written as Parquet to ``--out`` or its first
rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from listingkit.plans import cleaning_jobs, collection_jobs, document_jobs, listing_jobs, lookup_jobs, search_jobs, version_jobs
from listingkit.streaming import changes, listings, searches

MODULES = (listing_jobs, lookup_jobs, document_jobs, collection_jobs, search_jobs, version_jobs, cleaning_jobs, listings, changes, searches)


def jobs() -> dict:
    """Public functions whose first parameters are (spark, folder)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def _like(text: str, default):
    """``text`` as a value of the same kind as the parameter's default."""
    if isinstance(default, tuple):
        return tuple(_like(part, default[0] if default else "") for part in text.split(",") if part)
    if isinstance(default, dt.datetime):
        when = dt.datetime.fromisoformat(text)
        return when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)
    return type(default)(text) if isinstance(default, (int, float)) else text


def parameters(job, settings: list[str]) -> dict:
    """Arguments of ``job`` from NAME=VALUE texts; an error for unknown or missing ones."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    given = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{setting!r} is not NAME=VALUE with one of these names: {', '.join(known) or 'none'}")
        given[name] = _like(value, known[name].default)
    if missing := [n for n, p in known.items() if p.default is inspect.Parameter.empty and n not in given]:
        raise ValueError(f"needs --set for {', '.join(missing)}")
    return given


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m listingkit", description="Run one listingkit job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = available[args.job]
    try:
        given = parameters(job, args.set)
    except ValueError as e:
        parser.error(f"{args.job}: {e}")
    spark = SparkSession.builder.appName(f"listingkit-{args.job}").getOrCreate()
    result = job(spark, args.folder, **given)
    if not hasattr(result, "write"):
        print(result)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
