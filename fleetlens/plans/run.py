"""Run one batch job over a tables folder and write its result as Parquet.

    python -m fleetlens.plans.run JOB TABLES_DIR OUTPUT_DIR [--box MIN_LAT MAX_LAT MIN_LON MAX_LON]

``JOB`` is any public function of :mod:`fleetlens.plans.jobs` (``--list`` shows them).
Area jobs take ``--box``; without it they use watch area 101 of the tables folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens.plans import jobs


def available_jobs() -> dict[str, object]:
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names[name] = fn
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens.plans.run")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--box", nargs=4, type=float, metavar=("MIN_LAT", "MAX_LAT", "MIN_LON", "MAX_LON"))
    parser.add_argument("--mode", default="errorifexists", help="Parquet save mode (overwrite, append, ...)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    ns = parser.parse_args(argv)
    found = available_jobs()
    if ns.list:
        print("\n".join(sorted(found)))
        return 0
    if not (ns.job and ns.tables_dir and ns.output_dir):
        parser.error("give JOB TABLES_DIR OUTPUT_DIR (or --list)")
    if ns.job not in found:
        parser.error(f"unknown job {ns.job!r}; --list shows the jobs")
    from pyspark.sql import SparkSession

    from fleetlens.functions.geo import Box

    fn = found[ns.job]
    kwargs = {}
    if ns.box:
        if "box" not in inspect.signature(fn).parameters:
            parser.error(f"{ns.job} takes no box")
        kwargs["box"] = Box(*ns.box)
    spark = SparkSession.builder.appName(f"fleetlens-{ns.job}").getOrCreate()
    fn(spark, ns.tables_dir, **kwargs).write.mode(ns.mode).parquet(ns.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
