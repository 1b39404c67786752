"""Command line: run one job over a raw folder and store or show its result.

    python -m ordermart monthly_revenue s3://bucket/drops/2024-06-30 --out s3://bucket/out/monthly
    python -m ordermart --list

The result is written as Parquet to ``--out``, which must not exist yet, or, without
``--out``, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ordermart.plans import jobs
from ordermart.session import build_session
from ordermart.streaming import handover
from ordermart.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every job of the form ``<name>_job(spark, raw_dir)``, by name."""
    found = {}
    for module in (jobs, stream_jobs, handover):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return
    spark = build_session()
    result = registry[args.job](spark, args.raw_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
