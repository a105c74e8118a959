"""Run one job from the command line.

    python -m lexitag JOB TABLES_DIR [--output PATH] [--master URL]
    spark-submit --py-files lexitag.zip lexitag/__main__.py JOB TABLES_DIR --output PATH

JOB is the name of a function in one of the ``lexitag.plans`` modules (for example
``refresh_topic_tags`` or ``rule_search``). With ``--output`` the result is written there as Parquet;
otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ("ingestion", "search", "tagging", "enrichment", "updates", "training", "streams", "history", "monthly")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"lexitag.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexitag", description="Run one lexitag job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL when not launched by spark-submit")
    args = parser.parse_args(argv)
    from lexitag.session import get_session
    job = find_job(args.job)
    spark = get_session(f"lexitag-{args.job}", master=args.master)
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
