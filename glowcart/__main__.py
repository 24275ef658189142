"""Command line: run one job over a folder of shop tables and write its result as Parquet.

    python -m glowcart list
    python -m glowcart run seller_dashboard /data/shop /data/out/seller_dashboard

Jobs are the functions of ``glowcart.plans`` and ``glowcart.streaming.jobs`` that
take (spark, tables_folder).  The session comes from ``SparkSession.builder`` (so
``spark-submit`` settings apply); settings the jobs are designed for are filled in
where unset.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from glowcart.plans import (audit, bookkeeping, catalog, classification, dashboards, forecasting, ingest,
                            recommendations, reporting, rfm)
from glowcart.session import apply_scale_defaults
from glowcart.streaming import jobs as streams

JOB_MODULES = (reporting, audit, catalog, dashboards, rfm, recommendations, bookkeeping, forecasting, classification,
               ingest, streams)


def available_jobs() -> dict:
    """Public functions whose first two parameters are (spark, root) and which need nothing else."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="glowcart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding one Parquet dataset per shop table")
    run.add_argument("output", help="folder to write the result to (overwritten)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"glowcart-{args.job}").getOrCreate()
    apply_scale_defaults(spark)
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
