"""Who lived where, and when: the periods of joined rows over the whole of both logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import COMMIT, DELETE
from cdcflow.plans.denormalize import ADDRESSES, LINKS, PERSON_ID
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir

#: Versions of a key are compared within such stretches of time first, so that a key that is sent over and over
#: doesn't meet in one task with all its copies.
STRETCH = "week"


def row_mark(cols: Column) -> Column:
    """A text that is equal for rows with equal members, in any order; null members count as absent."""
    names = F.array_sort(F.map_keys(F.map_filter(cols, lambda k, v: ~F.is_variant_null(v))))
    return F.array_join(F.transform(names, lambda k: F.to_json(F.struct(k.alias("k"), cols[k].alias("v")))), ",")


def row_versions(logs: LogFolder, table: str) -> DataFrame:
    """``key``, ``at`` and ``row`` (NULL when not live) for each moment at which a key's current row changes.

    A record counts from its timestamp on, unless a later record of the key, by offset, was there by then.
    """
    d = logs.changes(table).where(F.col("key").isNotNull())
    live = ~F.col("tombstone") & F.coalesce(~F.col("operation").isin(DELETE, COMMIT), F.lit(True))
    path = run_dir(logs.spark, "versions")
    stretch = F.date_trunc(STRETCH, "timestamp").alias("stretch")
    d.select("key", F.col("timestamp").alias("at"), stretch, "offset", "corrupt", F.when(live, R.row_json("cols")).alias("row"),
             F.when(live, row_mark(F.col("cols"))).alias("mark")).write.parquet(path)
    placed = logs.spark.read.parquet(path).where(~F.col("corrupt"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("key", "stretch").agg(F.max("offset").alias("top")).select("key", "stretch", F.max("top").over(earlier).alias("before"))
    order = Window.partitionBy("key", "stretch").orderBy("at", F.desc("offset"))
    top = F.greatest("before", F.max("offset").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    counting = placed.join(before, ["key", "stretch"]).withColumn("top", top).where(F.col("top").isNull() | (F.col("offset") > F.col("top")))
    changed = counting.withColumn("first", F.row_number().over(order) == 1).withColumn("last_mark", F.lag("mark").over(order))
    return changed.where(F.col("first") | ~F.col("mark").eqNullSafe(F.col("last_mark"))).select("key", "at", "row")


def joined_periods(left: DataFrame, right: DataFrame, owner: str) -> DataFrame:
    """Longest unbroken periods in which both tables have a row for a key, the left names an owner, and nothing changes.

    Takes the versions of both tables. Output: key, owner, valid_from, valid_to (NULL while it holds), cols (both rows
    merged, the right winning).
    """
    none = F.lit("")  # no row, as opposed to no news
    events = left.select("key", "at", F.coalesce("row", none).alias("l"), F.lit(None).cast("string").alias("r")).unionByName(
        right.select("key", "at", F.lit(None).cast("string").alias("l"), F.coalesce("row", none).alias("r")))
    by_time = Window.partitionBy("key").orderBy("at")
    # Both sides' news of one moment count together.
    now = [F.last(c, ignorenulls=True).over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in ("l", "r")]
    states = events.select("key", "at", *now)
    both = (F.col("l") != none) & (F.col("r") != none)
    merged = R.merge(R.parsed_row("l"), R.parsed_row("r"))
    states = states.withColumn("owner", F.when(both, R.member(R.parsed_row("l"), owner)))
    states = states.withColumn("cols", F.when(F.col("owner").isNotNull(), merged))
    states = states.withColumn("mark", F.when(F.col("owner").isNotNull(), F.concat("owner", F.lit("\n"), row_mark(F.col("cols")))))
    changes = states.withColumn("last_mark", F.lag("mark").over(by_time)).where(~F.col("mark").eqNullSafe(F.col("last_mark")))
    periods = changes.withColumn("valid_to", F.lead("at").over(by_time))
    return periods.where(F.col("owner").isNotNull()).select("key", "owner", F.col("at").alias("valid_from"), "valid_to", "cols")


def person_address_history(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Which address belonged to which person in which period, with the address as it then was."""
    logs = LogFolder(spark, logs_dir)
    periods = joined_periods(row_versions(logs, LINKS), row_versions(logs, ADDRESSES), PERSON_ID)
    return periods.select("key", F.col("owner").alias("personid"), "valid_from", "valid_to", R.row_json("cols").alias("row"))
