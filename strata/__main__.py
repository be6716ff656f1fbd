"""Run one job from the command line.

    python -m strata people.people_age_report --tables /data/tables
    python -m strata numbers.numbers_layer_refresh --tables /data/tables --out /data/out/silver
    python -m strata deployment.run_deployment --tables /data/tables --target prod

The job is ``<module>.<function>`` under ``strata.jobs``.  Its result is
shown (``--show`` rows) or, with ``--out``, written as Parquet.  Loads are stamped
with the time the run starts unless ``--at`` gives another.  Layers of a target are
stored under ``--storage``, which stays the same from run to run, so a refresh
replaces the tables of the one before.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from strata.jobs.stamps import load_instant
from strata.session import build_session, shared_root
from strata.sinks import parquet_overwrite


JOB_MODULES = ("people", "people_text", "numbers", "feed_history", "served_layers", "activity", "deployment", "tables")


def list_jobs() -> list[str]:
    """``<module>.<function>`` for every job: (spark, tables_dir, ...) -> DataFrame."""
    found = []
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"strata.jobs.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            takes_tables = list(sig.parameters)[:2] == ["spark", "tables_dir"]
            gives_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and gives_frame:
                found.append(f"{module_name}.{name}")
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="<module>.<function> under strata.jobs, e.g. people.people_age_report")
    parser.add_argument("--tables", help="folder holding one <name>.parquet per input table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--cluster", action="store_true", help="add the large-cluster session settings")
    parser.add_argument("--at", type=datetime.fromisoformat, help="load stamp, ISO 8601; default: now")
    parser.add_argument("--target", help="deployment target; default: the one marked as default")
    parser.add_argument("--storage", help="where targets' storage roots lie; default: under spark.checkpoint.dir")
    parser.add_argument("--format", dest="fmt", help="table format, where the job has a choice")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(list_jobs()))
        return
    if not args.job or not args.tables:
        parser.error("name a job and --tables")

    logging.basicConfig()
    logging.getLogger("strata").setLevel(logging.INFO)
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as <module>.<function>")
    job = getattr(importlib.import_module(f"strata.jobs.{module_name}"), function_name)
    spark = build_session(f"strata {args.job}", args.master, cluster=args.cluster)
    takes = inspect.signature(job).parameters
    given = {"at": args.at, "target": args.target, "storage_base": args.storage, "fmt": args.fmt}
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := options.keys() - takes.keys():
        parser.error(f"{args.job} has no option for {', '.join(sorted(unknown))}")
    if "at" in takes:
        # One instant for the whole run, whatever the number of layers and actions.
        options["at"] = load_instant(args.at).astimezone(timezone.utc)
    if "storage_base" in takes:
        options.setdefault("storage_base", f"{shared_root(spark).rsplit('/', 1)[0]}/strata-storage")
    result = job(spark, args.tables, **options)
    if args.out:
        parquet_overwrite(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
