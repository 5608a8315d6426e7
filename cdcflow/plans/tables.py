"""A folder of logs opened as raw records, change frames and current tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.envelope import decode, decode_list
from cdcflow.operators.changelog import current_table
from cdcflow.sources.logs import log_path, read_log


class LogFolder:
    """Logs by name. ``paths`` overrides the location of individual logs.

    ``as_of`` (a timestamp string or datetime) keeps only records appended at or
    before that broker time; the filter reaches the Parquet scan. ``topics``
    restricts every log to the given topic names.
    """

    def __init__(
        self,
        spark: SparkSession,
        logs_dir: str | None = None,
        paths: Mapping[str, str] | None = None,
        as_of=None,
    ):
        self.spark = spark
        self.logs_dir = logs_dir
        self.paths = dict(paths or {})
        self.as_of = as_of

    def path(self, table: str) -> str:
        if table in self.paths:
            return self.paths[table]
        if self.logs_dir is None:
            raise KeyError(f"no location for log {table!r}")
        return log_path(self.logs_dir, table)

    def raw(self, table: str) -> DataFrame:
        df = read_log(self.spark, self.path(table), table)
        if self.as_of is not None:
            df = df.where(F.col("timestamp") <= F.lit(self.as_of).cast("timestamp"))
        return df

    def changes(self, table: str) -> DataFrame:
        return decode(self.raw(table))

    def lists(self, table: str) -> DataFrame:
        return decode_list(self.raw(table))

    def current(self, table: str, commits: str = "hide", deletes: str = "remove", prepare=None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Current table of one log. ``prepare`` maps the change frame before the
        latest-per-key shuffle, e.g. to keep only the members a job needs;
        ``partition_by`` names what makes a key unique, by default ``key`` alone."""
        changes = self.changes(table)
        if prepare is not None:
            changes = prepare(changes)
        return current_table(changes, commits=commits, deletes=deletes, partition_by=partition_by)
