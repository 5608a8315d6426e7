"""Streams that feed other consumers: masked logs that a second stream reads, and documents of each namespace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.envelope import encode_value
from cdcflow.plans.anonymize import DEFAULT_NOW, DEFAULT_SALT, anonymize_changes
from cdcflow.plans.denormalize import DOCUMENT_TOPIC
from cdcflow.sources.logs import LOG_SCHEMA, log_path
from cdcflow.streaming import views
from cdcflow.streaming.runtime import compacted, locations, prepare, run_to_completion

#: Members that stay as they are in the masked copy of each log, besides the primary key.
KEPT = {views.PERSONS: (), views.ADDRESSES: (), views.LINKS: ("personid",)}


def publish_masked_logs(spark: SparkSession, sources: Mapping[str, str], target: str, checkpoint: str,
                        now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT, max_files_per_trigger: int | None = None) -> None:
    """Publish a masked copy of each log as ``<target>/<log>.parquet``, in broker layout and under the source's keys.

    Records keep their topic, partition and offset, tombstones included, so a reader finds the same order and may start
    over at any time. Copies of a record stay copies; corrupt records and those without a key are left out.
    """
    for log, path in sources.items():
        d = views.keyed_changes(spark, path, log, max_files_per_trigger).where(~F.col("corrupt"))
        masked = anonymize_changes(d, log, now, salt, KEPT[log])
        out = masked.select("key", encode_value(masked).alias("value"), "topic", "partition", "offset", "timestamp")
        run_to_completion(out.select(*LOG_SCHEMA.fieldNames()), log_path(target, log), f"{checkpoint}/{log}", f"masked_{log}")


def stream_anonymized_denormalize(spark: SparkSession, logs_dir: str, now: str = DEFAULT_NOW, salt: str = DEFAULT_SALT,
                                  target: str | None = None, checkpoint: str | None = None,
                                  query_name: str = "masked_persondocument", max_files_per_trigger: int | None = None) -> DataFrame:
    """Two chained jobs: masked logs below ``<target>/logs``, and person documents built from those alone.

    Each job has its own checkpoint and can be run again without the other: ``publish_masked_logs`` and
    ``views.stream_denormalize_persons``.
    """
    target, checkpoint = locations(spark, query_name, target, checkpoint)
    sources = {log: log_path(logs_dir, log) for log in KEPT}
    publish_masked_logs(spark, sources, f"{target}/logs", f"{checkpoint}/logs", now, salt, max_files_per_trigger)
    return views.stream_denormalize_persons(spark, f"{target}/logs", f"{target}/documents", f"{checkpoint}/documents",
                                            query_name, max_files_per_trigger)


#: The logs of clubs that each number their rows on their own.
CLUB_LOGS = {views.PERSONS: "club_person_log", views.ADDRESSES: "club_address_log", views.LINKS: "club_person_address_log"}


def stream_namespaced_denormalize(spark: SparkSession, logs_dir: str, tables: Mapping[str, str] = CLUB_LOGS,
                                  target: str | None = None, checkpoint: str | None = None,
                                  query_name: str = "namespaced_persondocument", max_files_per_trigger: int | None = None) -> DataFrame:
    """Person documents of every tenant and deployment, kept up to date by one stream.

    The namespace is part of every key, so a new one needs no restart. Each has its own target below
    ``target``, named ``topic=<tenant>-<deployment>-persondocument``.
    """
    prepare(spark)
    target, checkpoint = locations(spark, query_name, target, checkpoint)
    sources = {log: log_path(logs_dir, table) for log, table in tables.items()}
    v = views.person_documents(spark, sources, max_files_per_trigger, spaces=True)
    parts = F.split("key", "/", 2)
    space = F.split(parts[0], "-")
    topic = F.concat(parts[0], F.lit(f"-{DOCUMENT_TOPIC}"))
    out = v.select(space[0].alias("tenant"), space[1].alias("deployment"), parts[1].alias("key"), F.col("doc").alias("document"),
                   F.col("n").alias("address_count"), "version", topic.alias("topic"))
    run_to_completion(out, target, checkpoint, query_name, ["topic"])
    return compacted(spark, target, ["tenant", "deployment", "key"]).drop("topic")
