"""Jobs over whole logs: reading, decoding, quarantine and current tables.

Each job takes a folder of logs (``<dir>/<log>.parquet``) and returns a
DataFrame; multi-log jobs build one plan per log and union them, so every
per-log window stays partitioned by that log's key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import COMMIT, DELETE, decode, decode_list, encode_value
from cdcflow.operators import changelog as C
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir
from cdcflow.sources.logs import ALL_LOGS, ENTITY_LOGS, LIST_LOGS, LOG_SCHEMA, distinct_records, union_all
from cdcflow.sources.sinks import write_log_copy

DEFAULT_AS_OF = "2025-01-01T00:00:00Z"
#: Offsets that one stretch of a key's history spans.
HISTORY_STRETCH = 1 << 16
RECORD_COLUMNS = ["table", "topic", "partition", "offset", "key"]


def _distinct_changes(logs: LogFolder, table: str) -> DataFrame:
    """Decoded records, each once. Decoding comes first so that filters on the
    decoded fields stay above the de-duplication and never re-parse values."""
    return distinct_records(decode(logs.raw(table)))


def read_all_logs(spark: SparkSession, logs_dir: str, tables=ALL_LOGS) -> DataFrame:
    """Every distinct record of each log, as stored, with the log name."""
    logs = LogFolder(spark, logs_dir)
    return union_all([distinct_records(logs.raw(t)) for t in tables]).select("table", *LOG_SCHEMA.fieldNames())


def decoded_messages(spark: SparkSession, logs_dir: str, tables=ENTITY_LOGS) -> DataFrame:
    """Distinct decodable records and tombstones as typed change messages."""
    logs = LogFolder(spark, logs_dir)
    frames = [_distinct_changes(logs, t).where(~F.col("corrupt")) for t in tables]
    return union_all(frames)


def decode_messages(spark: SparkSession, logs_dir: str) -> DataFrame:
    d = decoded_messages(spark, logs_dir)
    return d.select(*RECORD_COLUMNS, "tombstone", "operation", "source_ms", "primary_keys",
                    R.row_json("cols").alias("row"))


def quarantine(spark: SparkSession, logs_dir: str, entity_logs=ENTITY_LOGS, list_logs=LIST_LOGS) -> DataFrame:
    """Distinct records whose value is present but cannot be decoded."""
    logs = LogFolder(spark, logs_dir)
    frames = [distinct_records(decode(logs.raw(t))) for t in entity_logs]
    frames += [distinct_records(decode_list(logs.raw(t))) for t in list_logs]
    cols = [*RECORD_COLUMNS, "value"]
    return union_all([f.where(F.col("corrupt")).select(*cols) for f in frames])


def _message_flags(spark: SparkSession, logs_dir: str, op) -> DataFrame:
    d = op(decoded_messages(spark, logs_dir))
    return d.select(*RECORD_COLUMNS, "operation", "tombstone")


def drop_commits(spark: SparkSession, logs_dir: str) -> DataFrame:
    return _message_flags(spark, logs_dir, C.drop_commits)


def drop_null_records(spark: SparkSession, logs_dir: str) -> DataFrame:
    return _message_flags(spark, logs_dir, C.drop_null_records)


def deletes_to_tombstones(spark: SparkSession, logs_dir: str) -> DataFrame:
    return _message_flags(spark, logs_dir, C.deletes_to_tombstones)


def change_stream(spark: SparkSession, logs_dir: str, tables=ENTITY_LOGS) -> DataFrame:
    """All changes as separate facts, each distinct record once."""
    logs = LogFolder(spark, logs_dir)
    frames = [C.change_stream(_distinct_changes(logs, t)) for t in tables]
    return union_all(frames).select(*RECORD_COLUMNS, "operation", R.row_json("cols").alias("row"))


def latest_by_key(spark: SparkSession, logs_dir: str, tables=ENTITY_LOGS) -> DataFrame:
    logs = LogFolder(spark, logs_dir)
    frames = [C.latest_by_key(logs.changes(t)) for t in tables]
    return union_all(frames).select("table", "key", "offset", "operation", R.row_json("cols").alias("row"))


def current_tables(logs: LogFolder, tables=ENTITY_LOGS, commits: str = "hide", deletes: str = "remove") -> DataFrame:
    frames = [logs.current(t, commits=commits, deletes=deletes) for t in tables]
    return union_all(frames)


def current_table(spark: SparkSession, logs_dir: str, commits: str = "hide", as_of=None) -> DataFrame:
    """Live row of every key in each entity log."""
    t = current_tables(LogFolder(spark, logs_dir, as_of=as_of), commits=commits)
    return t.select("table", "key", "offset", R.row_json("cols").alias("row"))


def current_table_skip_commits(spark: SparkSession, logs_dir: str) -> DataFrame:
    return current_table(spark, logs_dir, commits="skip")


def current_table_as_of(spark: SparkSession, logs_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    return current_table(spark, logs_dir, as_of=at)


def current_table_keep_deletes(spark: SparkSession, logs_dir: str) -> DataFrame:
    t = current_tables(LogFolder(spark, logs_dir), deletes="keep")
    return t.select("table", "key", "offset", "operation", R.row_json("cols").alias("row"))


def key_history(spark: SparkSession, logs_dir: str, tables=ENTITY_LOGS) -> DataFrame:
    """Every version of each key's row, numbered by offset, with the operation that produced it.

    One key may hold a large part of a log. So versions are numbered within stretches of
    offsets, and each stretch then adds the number of versions in the earlier ones.
    """
    d = decoded_messages(spark, logs_dir, tables).where(F.col("key").isNotNull())
    live = ~F.col("tombstone") & F.coalesce(~F.col("operation").isin(DELETE, COMMIT), F.lit(True))
    stretch = ["table", "key", "stretch"]
    placed = d.withColumn("stretch", F.floor(F.col("offset") / HISTORY_STRETCH)).select(
        *stretch, "offset", F.col("timestamp").alias("changed_at"), "operation", live.alias("live"),
        F.when(live, R.row_json("cols")).alias("row"),
        F.row_number().over(Window.partitionBy(*stretch).orderBy("offset", "topic", "partition")).alias("place"))
    path = run_dir(spark, "history")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    earlier = Window.partitionBy("table", "key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*stretch).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(*stretch, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(before, stretch).select(
        "table", "key", (F.col("before") + F.col("place")).alias("version"), "offset", "changed_at", "operation", "live", "row")


def compact_logs(spark: SparkSession, logs_dir: str, target: str | None = None, tables=ALL_LOGS) -> DataFrame:
    """Broker-style compaction of every log, written in the same layout.

    Writes ``<target>/<log>.parquet`` per log and returns the compacted records
    read back from there.
    """
    logs = LogFolder(spark, logs_dir)
    target = target or run_dir(spark, "compacted")
    for t in tables:
        write_log_copy(C.compact(logs.raw(t)), f"{target}/{t}.parquet")
    back = LogFolder(spark, target)
    return union_all([back.raw(t) for t in tables]).select("table", *LOG_SCHEMA.fieldNames())


def encode_messages(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Decoded messages encoded back into log values; tombstones stay NULL."""
    d = decoded_messages(spark, logs_dir)
    return d.select(*RECORD_COLUMNS, encode_value(d).alias("value"))


def filter_table(spark: SparkSession, logs_dir: str, column: str = "countryid", value: str = "NL",
                 table: str = "address_log") -> DataFrame:
    """Current rows whose member ``column`` is not null and equals ``value`` exactly."""
    current = LogFolder(spark, logs_dir).current(table)
    kept = C.filter_table(current, R.member("cols", column) == F.lit(value))
    return kept.select("key", "offset", R.row_json("cols").alias("row"))


def rows_to_changes(spark: SparkSession, logs_dir: str, pk: str = "personid", now_ms: int | None = None,
                    table: str = "person_log") -> DataFrame:
    """Current rows wrapped as UPDATE messages with one primary-key name and the run time."""
    current = LogFolder(spark, logs_dir).current(table)
    now = F.lit(now_ms).cast("bigint") if now_ms is not None else F.unix_millis(F.current_timestamp())
    return current.select(
        "key",
        F.lit("UPDATE").alias("operation"),
        now.alias("source_ms"),
        F.array(F.lit(pk)).alias("primary_keys"),
        R.row_json("cols").alias("row"),
    )

