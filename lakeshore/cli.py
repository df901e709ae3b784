"""Run a lakeshore job from the command line or ``spark-submit``.

    spark-submit --py-files lakeshore.zip lakeshore/cli.py applications_summary --tables s3a://lake/raw
    python -m lakeshore installs_per_os --tables /data/raw --output /data/reports/installs_per_os

    python -m lakeshore debit_card_mart_from_files --set orders_path=/drops/orders/{date}.csv \\
        --set statuses_path=/drops/statuses/{date}.csv --set transactions_path=/drops/transactions/{date}.csv \\
        --set root=/lake/cards --set execution_date=2026-02-14
    python -m lakeshore full_refresh_from_database --set url=jdbc:postgresql://db/shop --set user=etl \\
        --set password=env:DB_PASSWORD --set table=regions --set lake_path=/lake/regions

``--list`` names the jobs with what they need: a folder of input tables, or
values given with ``--set``. A value ``env:NAME`` is read from the environment,
so that no password stands on the command line. A job's rows are written as
Parquet to ``--output`` when given; otherwise their number is printed.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import os
import sys
import typing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshore.plans import (
    active_users,
    activities,
    aftershocks,
    applications,
    bank_lending,
    card_files,
    cards,
    change_topics,
    credit_leads,
    customs,
    database_jobs,
    earthquakes,
    installs,
    monitoring,
    orders,
)

MODULES = (
    active_users, activities, aftershocks, applications, bank_lending, card_files, cards, change_topics, credit_leads, customs, earthquakes,
    installs, monitoring, orders,
)


# Jobs that work on given files, topics or databases.
CONNECTED_JOBS = (
    cards.debit_card_mart_from_files,
    database_jobs.full_refresh_from_database,
    database_jobs.incremental_installs_from_database,
    database_jobs.enriched_earthquakes_to_warehouse,
    database_jobs.bronze_snapshot_from_database,
    orders.stream_order_versions,
    orders.follow_order_versions,
    credit_leads.stream_lead_versions,
)


def jobs() -> dict:
    """Jobs that run over a table folder, by name (the function's own name)."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "FOLDER_JOBS", ()):
            found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def connected_jobs() -> dict:
    """Jobs that take their inputs with ``--set``, by name."""
    return {job.__name__: job for job in CONNECTED_JOBS}


def _value(text: str, hint):
    """A ``--set`` value as the type its parameter declares."""
    if text.startswith("env:"):
        text = os.environ[text[4:]]
    kinds = typing.get_args(hint) if type(None) in typing.get_args(hint) else (hint,)
    kind = kinds[0]
    if kind in (_dt.date, _dt.datetime):
        return kind.fromisoformat(text)
    if kind is bool:
        return text.lower() == "true"
    return kind(text) if kind in (int, float, str) else text.split(",")


def job_arguments(job, settings: list[str]) -> dict:
    """Named arguments of ``job`` from ``name=value`` texts; raises ValueError on unknown or missing names."""
    hints = typing.get_type_hints(job)
    parameters = dict(list(inspect.signature(job).parameters.items())[1:])
    given = dict(s.split("=", 1) for s in settings)
    missing = [n for n, p in parameters.items() if p.default is p.empty and n not in given]
    unknown = [n for n in given if n not in parameters]
    if missing or unknown:
        raise ValueError(f"missing: {missing}, unknown: {unknown}")
    return {name: _value(text, hints[name]) for name, text in given.items()}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshore", description="Run a lakeshore job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a value for a job that lists its own")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    over_tables, connected = jobs(), connected_jobs()
    if args.list or not args.job:
        print("\n".join(f"{name} --tables" for name in over_tables))
        print("\n".join(f"{name} {' '.join(list(inspect.signature(job).parameters)[1:])}" for name, job in connected.items()))
        return 0
    try:
        if args.job in connected:
            job, arguments = connected[args.job], job_arguments(connected[args.job], args.set)
        elif args.job in over_tables and args.tables:
            job, arguments = over_tables[args.job], {"tables": args.tables}
        else:
            raise ValueError("unknown job or missing --tables")
    except ValueError as exc:
        parser.error(f"{args.job}: {exc}")
    result = job(SparkSession.builder.appName(f"lakeshore-{args.job}").getOrCreate(), **arguments)
    if isinstance(result, DataFrame):
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            print(result.count())
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
