"""Run one job over a folder of tables and write its result.

    python -m tessera.run --tables /data/tables --job extra_id_counts --out /data/out/counts

``--job`` is the name of a job function in one of the ``tessera.plans``
modules; ``--list`` prints them.  The result is written as Parquet
(``--format`` chooses another writer format).  Reports that a job makes on its
way, such as class counts or a model's figures, are shown on standard error.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil

import tessera.plans


def available_jobs() -> dict:
    """Public ``(spark, folder)`` job functions of the plans modules, by name."""
    jobs = {}
    for mod in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                jobs.setdefault(name, fn)
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--job", help="job name")
    parser.add_argument("--out", help="output path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tessera").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
