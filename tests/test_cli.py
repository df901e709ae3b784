import datetime as dt
import os

import pytest

from lakeshore import cli
from lakeshore.plans import cards
from lakeshore.sinks.files import csv_write


def test_every_listed_job_exists_and_takes_a_folder():
    jobs = cli.jobs()
    assert len(jobs) >= 40
    for name, fn in jobs.items():
        assert fn.__name__ == name
        params = list(fn.__code__.co_varnames[: fn.__code__.co_argcount])
        assert params[:2] == ["spark", "tables"], name


def test_cli_runs_a_job(spark, tables, scratch, capsys):
    assert cli.main(["installs_per_os", "--tables", tables, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    assert cli.main(["--list"]) == 0
    assert "applications_summary" in capsys.readouterr().out


def test_card_mart_opens_only_the_files_of_its_date(spark, tables, scratch, capsys):
    names = ("card_orders", "card_statuses", "card_transactions")
    mart = cards.card_mart(*[spark.read.parquet(f"{tables}/{n}.parquet") for n in names])
    day, expected = mart.groupBy("load_date").count().orderBy("load_date").first()
    other = dt.date.fromisoformat(day) + dt.timedelta(days=1)
    paths = {}
    for name in names:
        rows = spark.read.parquet(f"{tables}/{name}.parquet").where(f"load_date = '{day}'")
        csv_write(rows, f"{scratch}/{name}/{day}.csv", sep=";")
        os.makedirs(f"{scratch}/{name}/{other}.csv")
        with open(f"{scratch}/{name}/{other}.csv/part.csv.gz", "w") as broken:  # fails when opened
            broken.write("not compressed")
        paths[name] = f"{scratch}/{name}/{{date}}.csv"
    settings = [f"orders_path={paths['card_orders']}", f"statuses_path={paths['card_statuses']}",
                f"transactions_path={paths['card_transactions']}", f"root={scratch}/out", f"execution_date={day}"]
    assert cli.main(["debit_card_mart_from_files", *[x for s in settings for x in ("--set", s)]]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) == expected > 0


def test_settings_take_declared_types(monkeypatch):
    monkeypatch.setenv("MADE_UP_PASSWORD", "made up")
    job = cli.connected_jobs()["bronze_snapshot_from_database"]
    given = ["url=jdbc:x:y=z", "user=u", "password=env:MADE_UP_PASSWORD", "table=t", "bronze_path=/b", "run_day=2026-01-02", "json_columns=a,b"]
    values = cli.job_arguments(job, given)
    assert (values["url"], values["password"], values["run_day"], values["json_columns"]) == ("jdbc:x:y=z", "made up", dt.date(2026, 1, 2), ["a", "b"])
    with pytest.raises(ValueError):
        cli.job_arguments(job, given[1:])
    with pytest.raises(ValueError):
        cli.job_arguments(job, [*given, "colour=red"])
