"""Masked copies of logs and tables, for tests and sharing without personal data.

Masking is a single projection per log (no shuffle) built from the declared
member types; the first primary-key column and any ``keep`` columns pass
unchanged, so record keys and joins survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import decode, encode_value
from cdcflow.functions.masking import MEMBER_TYPES, mask_row
from cdcflow.plans.denormalize import ADDRESSES, LINKS, PERSONS, denormalize
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir
from cdcflow.sources.logs import distinct_records, union_all
from cdcflow.sources.sinks import write_log_copy

DEFAULT_NOW = "2025-07-01T00:00:00Z"
DEFAULT_SALT = "cdcflow"


def _keep_array(first_key, keep: Sequence[str]):
    extra = [F.lit(k) for k in keep]
    return F.filter(F.array(first_key, *extra), lambda x: x.isNotNull()) if extra else \
        F.filter(F.array(first_key), lambda x: x.isNotNull())


def anonymize_table(table: DataFrame, log: str, primary_key: str, now: str = DEFAULT_NOW,
                    salt: str = DEFAULT_SALT, keep: Sequence[str] = ()) -> DataFrame:
    """Mask a current table's rows, keeping ``primary_key`` and ``keep`` columns."""
    keep_c = _keep_array(F.lit(primary_key), keep)
    return table.withColumn("cols", mask_row(F.col("cols"), F.col("key"), MEMBER_TYPES.get(log, {}), keep_c, now, salt))


def anonymize_changes(changes: DataFrame, log: str, now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Mask decoded change messages; the first PrimaryKeys column of each message is kept.

    Operations, tombstones and record positions are unchanged.
    """
    keep_c = _keep_array(F.element_at(F.col("primary_keys"), 1), keep)
    return changes.withColumn(
        "cols", mask_row(F.col("cols"), F.col("key"), MEMBER_TYPES.get(log, {}), keep_c, now, salt)
    )


def anonymize(spark: SparkSession, logs_dir: str, now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT,
              keep: Sequence[str] = ()) -> DataFrame:
    """Masked current person rows."""
    t = anonymize_table(LogFolder(spark, logs_dir).current(PERSONS), PERSONS, "personid", now, salt, keep)
    return t.select("key", R.row_json("cols").alias("row"))


def masked_log(logs: LogFolder, log: str, now: str, salt: str, keep: Sequence[str]) -> DataFrame:
    """Distinct records with non-NULL keys of one log, masked; corrupt records excluded."""
    changes = distinct_records(decode(logs.raw(log))).where(F.col("key").isNotNull() & ~F.col("corrupt"))
    return anonymize_changes(changes, log, now, salt, keep)


def write_masked_logs(spark: SparkSession, logs: LogFolder, target: str, keeps: dict[str, Sequence[str]],
                      now: str, salt: str) -> dict[str, str]:
    """Write a masked copy of each log in broker layout under the source's record keys.

    Corrupt records of each log go to ``<target>/quarantine/<log>``.
    Returns the location of every masked log.
    """
    paths = {}
    for log, keep in keeps.items():
        m = masked_log(logs, log, now, salt, keep)
        out = m.select("key", encode_value(m).alias("value"), "topic", "partition", "offset", "timestamp")
        paths[log] = f"{target}/{log}.parquet"
        write_log_copy(out, paths[log])
        bad = distinct_records(decode(logs.raw(log)).where(F.col("corrupt")))
        bad.select("table", "topic", "partition", "offset", "key", "value").write.mode("overwrite").parquet(
            f"{target}/quarantine/{log}"
        )
    return paths


def anonymize_logs(spark: SparkSession, logs_dir: str, now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT,
                   keep: Sequence[str] = (), target: str | None = None) -> DataFrame:
    """Masked copies of the person and address logs, written and read back."""
    target = target or run_dir(spark, "masked")
    paths = write_masked_logs(spark, LogFolder(spark, logs_dir), target,
                              {PERSONS: keep, ADDRESSES: keep}, now, salt)
    back = LogFolder(spark, paths=paths)
    frames = [decode(back.raw(t)) for t in paths]
    return union_all(frames).select(
        "table", "topic", "partition", "offset", "key", "operation", R.row_json("cols").alias("columns")
    )


def anonymized_denormalize(spark: SparkSession, logs_dir: str, now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT,
                           target: str | None = None) -> DataFrame:
    """Person documents built from masked copies of the three logs.

    Links keep their ``personid`` so they still join.
    """
    base = target or run_dir(spark, "masked-persondocument")
    paths = write_masked_logs(spark, LogFolder(spark, logs_dir), f"{base}/logs",
                              {PERSONS: (), ADDRESSES: (), LINKS: ("personid",)}, now, salt)
    docs = denormalize(LogFolder(spark, paths=paths))
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    return spark.read.parquet(f"{base}/documents")
