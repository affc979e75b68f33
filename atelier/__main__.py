"""Run one job from the command line.

    python -m atelier <job> <tables_folder> [--show N] [--master local[8]] [--load-time "2027-01-10 03:00:00"]
    python -m atelier daily_load <tables_folder> --store <warehouse_folder>

Prints the number of result rows (and the first N rows with ``--show``).
Published tables go below ``spark.checkpoint.dir``. ``daily_load`` continues
from the warehouse in ``--store``; an empty store starts from the warehouse
tables of the tables folder. Loads are stamped with the current time (UTC) unless
``--load-time`` names another.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from atelier import jobs, standing
from atelier.functions.measures import current_time
from atelier.plans.consolidation import consolidate_sources
from atelier.session import build_session
from atelier.sources.store import TableStore
from atelier.sources.tables import read_sources, read_warehouse

DAILY_LOAD = "daily_load"

_HELPERS = {"new_store", "warehouse_from_store", "write_resolved_orders", "write_warehouse_load"}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def daily_load(spark, tables: str, folder: str, load_ts: datetime):
    """Load the folder's sources into the standing warehouse and refresh its reports."""
    store = TableStore(spark, folder)
    if not store.has("f_order"):
        standing.adopt_warehouse(store, read_warehouse(spark, tables))
    return standing.daily_load(store, consolidate_sources(read_sources(spark, tables)), load_ts)


def run(spark, job: str, tables: str, store: str | None, load_ts: datetime):
    """The result of one job; jobs that stamp rows get the load time."""
    if job == DAILY_LOAD:
        return daily_load(spark, tables, store, load_ts)
    function = getattr(jobs, job)
    stamped = "load_ts" in inspect.signature(function).parameters
    return function(spark, tables, load_ts=load_ts) if stamped else function(spark, tables)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m atelier", description="Run one batch job.")
    parser.add_argument("job", choices=[DAILY_LOAD, *job_names()])
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--store", default=None, help="folder of the standing warehouse, for daily_load")
    parser.add_argument("--load-time", type=datetime.fromisoformat, default=None, help="default: now")
    args = parser.parse_args()
    if args.job == DAILY_LOAD and not args.store:
        parser.error("daily_load needs --store")
    spark = build_session(f"atelier-{args.job}", master=args.master)
    result = run(spark, args.job, args.tables, args.store, args.load_time or current_time())
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
