"""Publishing intermediate and final tables as keyed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import UPDATE, decode, envelope_struct
from cdcflow.plans.denormalize import ADDRESSES, LINKS, PERSONS, address_lists
from cdcflow.plans.documents import publish_lists, read_lists
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir
from cdcflow.sources.sinks import publish_log, read_published

ADDRESS_KEY = "addressid"


def materialize(spark: SparkSession, logs_dir: str, prefix: str = "addr-person",
                target: str | None = None, publication: int = 1) -> DataFrame:
    """Publish the address lists per person as list log ``prefix`` and continue from the copy.

    Later stages read the written log back, decode it and take the latest list
    per person instead of recomputing the join.
    """
    target = target or run_dir(spark, prefix)
    logs = LogFolder(spark, logs_dir)
    publish_lists(address_lists(logs.current(LINKS), logs.current(ADDRESSES)), target, prefix, ADDRESS_KEY, publication)
    back = read_lists(spark, target, prefix)
    keys = F.transform("elements", lambda e: F.coalesce(e["key"], R.member(e["cols"], ADDRESS_KEY)))
    return back.select(F.col("key").alias("personid"), keys.alias("address_keys"),
                       F.size("elements").cast("int").alias("address_count"))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose row differs between two current tables.

    Output: key, removed, cols (the new row, NULL when removed).
    """
    o = old.select("key", R.row_json("cols").alias("_old"))
    n = new.select("key", "cols", R.row_json("cols").alias("_new"))
    j = o.join(n, "key", "full_outer")
    changed = j.where(~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select("key", F.col("_new").isNull().alias("removed"), F.when(F.col("_new").isNotNull(), F.col("cols")).alias("cols"))


def write_log(spark: SparkSession, logs_dir: str, cut: str = "2025-01-01T00:00:00Z",
              table: str = PERSONS, target: str | None = None, topic: str = "person",
              publication: int = 1, pk: str = "personid") -> DataFrame:
    """Publish the person table's changes since the snapshot at ``cut``.

    New or changed keys go out as UPDATE messages, removed keys as tombstones.
    Rerunning a publication overwrites its own partition, so nothing is written twice.
    """
    old = LogFolder(spark, logs_dir, as_of=cut).current(table)
    new = LogFolder(spark, logs_dir).current(table)
    changes = table_changes(old, new)
    env = envelope_struct(F.col("cols"), F.unix_millis(F.current_timestamp()), F.lit(UPDATE), F.array(F.lit(pk)))
    value = F.when(~F.col("removed"), F.to_json(env))
    target = target or run_dir(spark, "published")
    publish_log(changes.select("key", value.alias("value")), target, topic, publication=publication)
    back = read_published(spark, target, topic)
    return decode(back).select("key", F.col("tombstone").alias("removed"), R.row_json("cols").alias("value"))
