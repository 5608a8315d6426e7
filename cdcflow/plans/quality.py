"""Health of change logs: what a consumer of each topic actually receives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.envelope import COMMIT, DELETE, decode
from cdcflow.operators.changelog import current_table
from cdcflow.plans.tables import LogFolder
from cdcflow.sources.logs import ENTITY_LOGS, distinct_records, union_all


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def log_quality(spark: SparkSession, logs_dir: str, tables=ENTITY_LOGS) -> DataFrame:
    """Per log and topic: records as stored, distinct records, and what they hold.

    Columns: table, topic, records (rows in the files), distinct_records, copies
    (rows repeating a record), null_keys, tombstones, corrupt, commits, deletes
    (distinct records of each kind), keys (distinct non-NULL keys) and live_keys
    (keys with a live row in the current table). Every figure is a partial
    aggregation, so a key that holds a large share of a log does not skew it.
    """
    logs = LogFolder(spark, logs_dir)
    out = []
    for t in tables:
        raw = logs.raw(t)
        stored = raw.groupBy("table", "topic").agg(F.count(F.lit(1)).alias("records"))
        d = distinct_records(decode(raw))
        kinds = d.groupBy("table", "topic").agg(
            F.count(F.lit(1)).alias("distinct_records"),
            _count_if(F.col("key").isNull()).alias("null_keys"),
            _count_if(F.col("tombstone")).alias("tombstones"),
            _count_if(F.col("corrupt")).alias("corrupt"),
            _count_if(F.col("operation").eqNullSafe(COMMIT)).alias("commits"),
            _count_if(F.col("operation").eqNullSafe(DELETE)).alias("deletes"),
        )
        keys = (raw.where(F.col("key").isNotNull()).select("table", "topic", "key").distinct()
                .groupBy("table", "topic").agg(F.count(F.lit(1)).alias("keys")))
        live = current_table(decode(raw)).groupBy("table", "topic").agg(F.count(F.lit(1)).alias("live_keys"))
        joined = (stored.join(kinds, ["table", "topic"], "left").join(keys, ["table", "topic"], "left")
                  .join(live, ["table", "topic"], "left"))
        out.append(joined)
    counts = ["records", "distinct_records", "null_keys", "tombstones", "corrupt", "commits", "deletes", "keys", "live_keys"]
    res = union_all(out).select("table", "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return res.withColumn("copies", F.col("records") - F.col("distinct_records")).select(
        "table", "topic", "records", "distinct_records", "copies", *counts[2:]
    )
