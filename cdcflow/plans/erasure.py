"""Erase the personal data of removed persons from retained logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import decode
from cdcflow.operators.changelog import removed_keys
from cdcflow.plans.denormalize import ADDRESSES, LINKS, PERSON_ID, PERSONS
from cdcflow.plans.enrich import ATTRIBUTES, DOCUMENTS, GEOCODES
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir
from cdcflow.sources.logs import LOG_SCHEMA, distinct_records, union_all


def _id(member: str) -> Column:
    """The record key, or what the record names as its primary key."""
    return F.coalesce("key", R.member("cols", member))


def last_owners(links: DataFrame) -> DataFrame:
    """``key`` and ``owner`` of each address: the last person that a link record named, whatever its operation."""
    named = links.where(F.col("key").isNotNull()).select("key", "offset", R.member("cols", PERSON_ID).alias("owner")).where(F.col("owner").isNotNull())
    return named.groupBy("key").agg(F.max_by("owner", "offset").alias("owner"))


def erase_removed_persons(spark: SparkSession, logs_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the six logs with NULL for every value that belongs to a removed person.

    Such are the person's own records, its links, attributes and documents, and the addresses and geocodes that
    were its own last. Tables built from the logs stay as they were. Writes ``<target>/<log>.parquet`` in broker layout, erased
    records below ``erased=true``; corrupt records are left out. Returns all records with ``erased``, true where a value went.
    """
    logs, target = LogFolder(spark, logs_dir), target or run_dir(spark, "erased-logs")
    base = run_dir(spark, "removed")
    removed_keys(logs.changes(PERSONS)).select(F.col("key").alias("subject")).write.parquet(f"{base}/persons")
    persons = spark.read.parquet(f"{base}/persons")
    last_owners(logs.changes(LINKS)).join(persons, F.col("owner") == F.col("subject"), "left_semi").select(
        F.col("key").alias("subject")).write.parquet(f"{base}/addresses")
    addresses = spark.read.parquet(f"{base}/addresses")
    subjects = {
        PERSONS: (_id(PERSON_ID), persons), LINKS: (R.member("cols", PERSON_ID), persons), ATTRIBUTES: (R.member("cols", PERSON_ID), persons),
        DOCUMENTS: (R.member("cols", "objectid"), persons), ADDRESSES: (_id("addressid"), addresses), GEOCODES: (_id("geoid"), addresses),
    }
    for table, (subject, removed) in subjects.items():
        records = distinct_records(decode(logs.raw(table).withColumn("stored", F.col("value")))).where(~F.col("corrupt"))
        found = records.withColumn("subject", R.spread(subject, "offset"))
        found = found.join(removed.withColumn("gone", F.lit(True)), "subject", "left")
        erased = F.col("gone").isNotNull() & F.col("stored").isNotNull()
        found.select("key", F.when(~erased, F.col("stored")).alias("value"), "topic", "partition", "offset", "timestamp", erased.alias("erased")).write.mode(
            "overwrite").partitionBy("erased").parquet(f"{target}/{table}.parquet")
    schema = StructType([*LOG_SCHEMA.fields, StructField("erased", BooleanType())])
    return union_all([spark.read.schema(schema).parquet(f"{target}/{t}.parquet").select(
        F.lit(t).alias("table"), "topic", "partition", "offset", "key", F.col("value").cast("string").alias("value"), "erased") for t in subjects])
