"""Lake tables in day partitions, each of which can be replaced in one step.

A load appends files to plain ``column=day`` folders. Corrections, merged files and
erased rows can't be added that way: they replace whole partitions. The new
files go to folders of their own first, and then one append to the table's log
makes them current for all of these days together. Readers follow the log, so they
see either the old files of a day or the new ones, and a failure before that append
changes nothing.

The log names the folders of every day that was ever changed this way; any other day
is its plain folder. Folders that are no longer current stay until the storage's
retention rule removes them, so running readers can finish. One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sinks.files import parquet_append_partitions
from lakeshore.sources.files import parquet_if_exists

LOG_SCHEMA = "version bigint, day date, folders array<string>, published_at timestamp"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder name of rows without a day

Day = _dt.date | None


class DayTable:
    """A table of ``schema`` columns plus ``column``, the day of its partition."""

    def __init__(self, spark: SparkSession, root: str, column: str, schema: str):
        self.spark, self.root, self.column, self.schema = spark, root.rstrip("/"), column, schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _logged(self) -> tuple[int, dict[Day, list[str]]]:
        """Newest version, and the current folders of every day in the log."""
        log = parquet_if_exists(self.spark, self.log_path, LOG_SCHEMA)
        if log is None:
            return 0, {}
        newest = log.groupBy("day").agg(F.max("version").alias("version"), F.max_by("folders", "version").alias("folders")).collect()
        return max((r["version"] for r in newest), default=0), {r["day"]: list(r["folders"]) for r in newest}

    def _days_of_files(self, files: Iterable[str]) -> Counter[Day]:
        names = (re.search(f"/{self.column}=([^/]+)/", file) for file in files)
        return Counter(None if name[1] == NO_DAY else _dt.date.fromisoformat(name[1]) for name in names if name)

    def _folder(self, under: str, day: Day) -> str:
        return f"{under}/{self.column}={NO_DAY if day is None else day.isoformat()}"

    def _current(self) -> dict[Day, list[str]]:
        plain = parquet_if_exists(self.spark, self.root, self.schema)
        folders = {day: [self._folder(self.root, day)] for day in self._days_of_files(plain.inputFiles() if plain is not None else [])}
        return {day: found for day, found in (folders | self._logged()[1]).items() if found}

    def days(self) -> set[Day]:
        """Days that hold files, from folder names and the log; no data is read."""
        return set(self._current())

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Current rows, or only those of the given days."""
        wanted = None if days is None else set(days)
        folders = [f for day, found in self._current().items() if wanted is None or day in wanted for f in found]
        if not folders:
            return self.spark.createDataFrame([], f"{self.schema}, {self.column} date")
        name = F.regexp_extract("_metadata.file_path", f"/{self.column}=([^/]+)/", 1)
        return self.spark.read.schema(self.schema).parquet(*folders).withColumn(self.column, F.try_to_date(name))

    def file_counts(self) -> dict[Day, int]:
        """Data files of every day."""
        return dict(self._days_of_files(self.read().inputFiles()))

    def append(self, rows: DataFrame) -> None:
        """Add rows to their days. Days that were replaced before go on through the log."""
        if not self._logged()[0]:
            parquet_append_partitions(rows, self.root, [self.column])
        else:
            self._publish(rows.hint("rebalance", self.column), None)

    def replace(self, rows: DataFrame, days: Iterable[Day], clustered: bool = False) -> None:
        """Make ``rows`` the only rows of the given days, all at once; days without rows vanish.

        Rows of other days are refused. With ``clustered``, rows are written as they are
        partitioned already, otherwise they are gathered by day. ``rows`` may
        come from this table: its old files stay as they are.
        """
        self._publish(rows if clustered else rows.hint("rebalance", self.column), set(days))

    def _publish(self, rows: DataFrame, replaced: set[Day] | None) -> None:
        version, logged = self._logged()
        target = f"{self.root}/_parts/{version + 1:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(self.column).parquet(target)
        written = set(self._days_of_files(self.spark.read.schema(self.schema).parquet(target).inputFiles()))
        if replaced is None:
            current = self._current()
            entries = {day: [*current.get(day, []), self._folder(target, day)] for day in written}
        elif written <= replaced:
            entries = {day: [self._folder(target, day)] if day in written else [] for day in replaced}
        else:
            raise ValueError(f"rows of days that aren't replaced: {sorted(map(str, written - replaced))}")
        if entries:
            now = _dt.datetime.now(_dt.timezone.utc)
            log = self.spark.createDataFrame([(version + 1, day, folders, now) for day, folders in entries.items()], LOG_SCHEMA)
            log.coalesce(1).write.mode("append").parquet(self.log_path)
