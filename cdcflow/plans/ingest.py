"""Loading raw logs into change tables and keeping current tables by merge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import COMMIT, DELETE, decode
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir
from cdcflow.sources.logs import ENTITY_LOGS, RECORD_ID, log_path, stream_log, union_all

CHANGE_COLUMNS = ["table", "topic", "partition", "offset", "key", "operation", "source_ms", "tombstone", "row"]
QUARANTINE_COLUMNS = ["table", "topic", "partition", "offset", "key", "value"]
# Declared for reading back, as a load without such rows leaves no file to infer them from.
CHANGE_SCHEMA = ("table string, topic string, partition int, offset long, key string, operation string, "
                 "source_ms long, tombstone boolean, row string")
QUARANTINE_SCHEMA = "table string, topic string, partition int, offset long, key string, value binary"


def change_rows(decoded: DataFrame) -> DataFrame:
    """Change-table columns of decoded records (row as JSON text)."""
    return decoded.select(*CHANGE_COLUMNS[:-1], R.row_json("cols").alias("row"))


def ingest_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one batch of decoded records: good ones to the change tables, corrupt ones to the quarantine.

    Both outputs are partitioned by log and by load, and each load overwrites
    only its own partition, so a replayed load writes nothing twice.
    """
    load = F.lit(batch_id).cast("bigint").alias("load")
    opts = {"partitionOverwriteMode": "dynamic"}
    batch = batch.persist()
    try:
        (change_rows(batch.where(~F.col("corrupt"))).select("*", load)
         .write.mode("overwrite").options(**opts).partitionBy("table", "load").parquet(f"{target}/changes"))
        (batch.where(F.col("corrupt")).select(*QUARANTINE_COLUMNS, load)
         .write.mode("overwrite").options(**opts).partitionBy("table", "load").parquet(f"{target}/quarantine"))
    finally:
        batch.unpersist()


def ingest_stream(spark: SparkSession, sources: Mapping[str, str], target: str, checkpoint: str,
                  query_name: str = "ingest", available_now: bool = True, max_files_per_trigger: int | None = None):
    """Incremental ingest of log folders as a Structured Streaming query.

    The file source remembers which files were loaded, so later runs load only
    new files; repeated records are dropped by (topic, partition, offset) with
    state kept in the checkpoint, so a record seen in two loads is written once.
    Returns the started query.
    """
    frames = [stream_log(spark, path, table, max_files_per_trigger) for table, path in sources.items()]
    records = union_all(frames).dropDuplicates(["table", *RECORD_ID])
    decoded = decode(records)
    writer = (
        decoded.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: ingest_batch(df, target, bid))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_change_tables(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{target}/changes").select(*CHANGE_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/quarantine").select(*QUARANTINE_COLUMNS)


def ingest_change_logs(spark: SparkSession, logs_dir: str, target: str | None = None,
                       tables=ENTITY_LOGS) -> DataFrame:
    """Load the logs into change tables (one per log) and a quarantine; return the change rows."""
    base = target or run_dir(spark, "ingest")
    q = ingest_stream(spark, {t: log_path(logs_dir, t) for t in tables}, base, f"{base}/_checkpoint")
    q.awaitTermination()
    return read_change_tables(spark, base)


# ----------------------------------------------------------- merged current tables

STATE_COLUMNS = ["table", "key", "offset", "live", "row"]
STATE_SCHEMA = "key string, offset long, live boolean, row string, table string"


def latest_changes(decoded: DataFrame) -> DataFrame:
    """Newest valid record per (table, key) of a batch, as state rows."""
    valid = decoded.where(F.col("key").isNotNull() & ~F.col("corrupt"))
    w = Window.partitionBy("table", "key").orderBy(F.col("offset").desc())
    latest = valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    dead = F.col("tombstone") | F.col("operation").eqNullSafe(COMMIT) | F.col("operation").eqNullSafe(DELETE)
    return latest.select("table", "key", "offset", (~dead).alias("live"),
                         F.when(~dead, R.row_json("cols")).alias("row"))


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of state rows: per key the highest offset ever seen wins.

    Removed keys stay in the state with their offset, so an older record that
    arrives late can neither revive nor overwrite them. Applying the same batch
    twice gives the same state.
    """
    w = Window.partitionBy("table", "key").orderBy(F.col("offset").desc())
    both = state.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS))
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_current_tables(spark: SparkSession, logs_dir: str, cut: str = "2025-01-01T00:00:00Z",
                          batches: int = 3, target: str | None = None, tables=ENTITY_LOGS) -> DataFrame:
    """Current tables built before ``cut``, then kept by merging later records in batches.

    Every version of the state is written to its own folder; the last one is
    returned (live keys only).
    """
    base = target or run_dir(spark, "current-tables")
    logs = LogFolder(spark, logs_dir)
    raw = union_all([logs.raw(t) for t in tables])
    cut_c = F.lit(cut).cast("timestamp")
    before = decode(raw.where(F.col("timestamp") < cut_c))
    after = decode(raw.where(F.col("timestamp") >= cut_c))
    state_path = f"{base}/v0"
    latest_changes(before).write.mode("overwrite").partitionBy("table").parquet(state_path)
    for i in range(batches):
        part = after.where(F.pmod(F.xxhash64(*RECORD_ID), F.lit(batches)) == i)
        state = spark.read.schema(STATE_SCHEMA).parquet(state_path)
        merged = merge_state(state, latest_changes(part))
        state_path = f"{base}/v{i + 1}"
        merged.write.mode("overwrite").partitionBy("table").parquet(state_path)
    final = spark.read.schema(STATE_SCHEMA).parquet(state_path)
    return final.where(F.col("live")).select("table", "key", "offset", "row")
