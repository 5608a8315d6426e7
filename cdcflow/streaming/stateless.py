"""Streams that need no keyed state beyond exactly-once de-duplication.

Copies of a record share (topic, partition, offset); ``dropDuplicates`` on
those columns keeps the seen ids in the state store, so a record that appears
twice, in one file or in two, is emitted once, also across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import decode
from cdcflow.operators.changelog import change_stream
from cdcflow.plans.anonymize import DEFAULT_NOW, DEFAULT_SALT, anonymize_changes
from cdcflow.sources.logs import ENTITY_LOGS, RECORD_ID, log_path, stream_log, union_all
from cdcflow.streaming.runtime import locations, prepare, run_to_completion

RECORD_COLUMNS = ["table", "topic", "partition", "offset", "key"]


def distinct_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    frames = [stream_log(spark, p, t, max_files_per_trigger) for t, p in sources.items()]
    return union_all(frames).dropDuplicates(["table", *RECORD_ID])


def stream_change_stream(spark: SparkSession, logs_dir: str, target: str | None = None,
                         checkpoint: str | None = None, query_name: str = "change_stream",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Filter the entity logs continuously into a change stream; returns everything written."""
    prepare(spark)
    target, checkpoint = locations(spark, query_name, target, checkpoint)
    d = decode(distinct_stream(spark, {t: log_path(logs_dir, t) for t in ENTITY_LOGS}, max_files_per_trigger))
    out = change_stream(d).select(*RECORD_COLUMNS, "operation", R.row_json("cols").alias("row"))
    run_to_completion(out, target, checkpoint, query_name)
    return spark.read.parquet(target).select(*RECORD_COLUMNS, "operation", "row")


def stream_ingest_change_logs(spark: SparkSession, logs_dir: str, target: str | None = None,
                              checkpoint: str | None = None, query_name: str = "ingest",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingest into change tables and a quarantine; returns the change tables."""
    from cdcflow.plans.ingest import CHANGE_COLUMNS, ingest_stream, read_change_tables

    prepare(spark)
    target, checkpoint = locations(spark, query_name, target, checkpoint)
    q = ingest_stream(spark, {t: log_path(logs_dir, t) for t in ENTITY_LOGS}, target, checkpoint,
                      query_name, True, max_files_per_trigger)
    q.awaitTermination()
    return read_change_tables(spark, target).select(*CHANGE_COLUMNS)


def _masked_batch(batch: DataFrame, target: str, batch_id: int, now: str, salt: str, keep: Sequence[str]) -> None:
    opts = {"partitionOverwriteMode": "dynamic"}
    load = F.lit(batch_id).cast("bigint").alias("load")
    batch = batch.persist()
    try:
        good = batch.where(F.col("key").isNotNull() & ~F.col("corrupt"))
        masked = union_all([anonymize_changes(good.where(F.col("table") == t), t, now, salt, keep)
                            for t in ("person_log", "address_log")])
        (masked.select(*RECORD_COLUMNS, "operation", R.row_json("cols").alias("columns"), load)
         .write.mode("overwrite").options(**opts).partitionBy("table", "load").parquet(f"{target}/masked"))
        (batch.where(F.col("corrupt")).select(*RECORD_COLUMNS, "value", load)
         .write.mode("overwrite").options(**opts).partitionBy("table", "load").parquet(f"{target}/quarantine"))
    finally:
        batch.unpersist()


def stream_anonymize_logs(spark: SparkSession, logs_dir: str, now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT,
                          keep: Sequence[str] = (), target: str | None = None, checkpoint: str | None = None,
                          query_name: str = "masking", max_files_per_trigger: int | None = None) -> DataFrame:
    """Mask the person and address logs continuously, each log to its own target folder.

    Each micro-batch overwrites only its own load partition, so a replayed
    batch after a restart writes nothing twice.
    """
    prepare(spark)
    target, checkpoint = locations(spark, query_name, target, checkpoint)
    sources = {t: log_path(logs_dir, t) for t in ("person_log", "address_log")}
    d = decode(distinct_stream(spark, sources, max_files_per_trigger))
    q = (d.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: _masked_batch(df, target, bid, now, salt, keep))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{target}/masked").select(*RECORD_COLUMNS, "operation", "columns")


def stream_read_logs(spark: SparkSession, logs_dir: str, tables=None, target: str | None = None,
                     checkpoint: str | None = None, query_name: str = "read_logs",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Every log read as a stream from its earliest file, each record written once.

    Returns the records written so far, in the layout of the batch reader.
    """
    from cdcflow.sources.logs import ALL_LOGS, LOG_SCHEMA

    prepare(spark)
    target, checkpoint = locations(spark, query_name, target, checkpoint)
    sources = {t: log_path(logs_dir, t) for t in (tables or ALL_LOGS)}
    records = distinct_stream(spark, sources, max_files_per_trigger)
    run_to_completion(records.select("table", *LOG_SCHEMA.fieldNames()), target, checkpoint, query_name)
    return spark.read.parquet(target).select("table", *LOG_SCHEMA.fieldNames())
