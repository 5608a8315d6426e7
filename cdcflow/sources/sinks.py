"""Publishing results: snapshots and keyed logs.

A *published log* has the broker layout of the inputs (key, value, partition,
offset, timestamp) and is stored partitioned by ``topic`` and ``publication``.
Each publication overwrites only its own partition, so rerunning a publication
replaces what it wrote before instead of writing it twice, and consumers read
the folder like any other log: ``latest_by_key`` over it gives the newest
record per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.session import run_dir
from cdcflow.sources.logs import LOG_SCHEMA

PUBLISHED_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("publication", T.LongType(), True)])

# Offsets of one publication start at publication * OFFSET_STRIDE, so a key's
# records of later publications always carry higher offsets. Within a
# publication, each broker partition is numbered in SPREAD_LIMIT hash buckets of
# up to 2**32 records each, so numbering runs in many tasks at once.
OFFSET_STRIDE = 2**40
BUCKET_STRIDE = 2**32
SPREAD_LIMIT = OFFSET_STRIDE // BUCKET_STRIDE


def write_snapshot(df: DataFrame, target: str) -> None:
    """Write a table, replacing the previous snapshot at ``target``."""
    df.write.mode("overwrite").parquet(target)


def publish_log(
    df: DataFrame,
    target: str,
    topic: Column | str,
    publication: int = 1,
    partitions: int = 6,
    spread: int = 64,
) -> None:
    """Publish ``key``/``value`` rows as a keyed log under ``topic``.

    Records are spread over ``partitions`` broker partitions by key hash. Each
    partition is numbered in ``spread`` hash buckets in parallel, offsets
    following key order within a bucket, so a rerun produces identical offsets
    and offsets stay unique within (topic, partition).
    """
    if not 0 < spread <= SPREAD_LIMIT:
        raise ValueError(f"spread must be between 1 and {SPREAD_LIMIT}")
    if not 0 < publication < 2**63 // OFFSET_STRIDE:
        raise ValueError("publication out of range")
    topic_c = F.lit(topic) if isinstance(topic, str) else topic
    staged = df.select(
        "key",
        F.col("value").cast("binary").alias("value"),
        topic_c.alias("topic"),
        F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int").alias("partition"),
        F.pmod(F.xxhash64(F.col("key")), F.lit(spread)).alias("_bucket"),
    )
    w = Window.partitionBy("topic", "partition", "_bucket").orderBy(F.col("key").asc_nulls_first())
    offset = F.lit(publication * OFFSET_STRIDE) + F.col("_bucket") * F.lit(BUCKET_STRIDE) + F.row_number().over(w)
    out = staged.select(
        "key",
        "value",
        "partition",
        offset.cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "topic",
        F.lit(publication).cast("bigint").alias("publication"),
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "publication")
        .parquet(target)
    )


def read_published(spark: SparkSession, target: str, topic: str | None = None) -> DataFrame:
    """Read a published log back in broker layout (publication column dropped)."""
    df = spark.read.schema(PUBLISHED_SCHEMA).parquet(target)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df.select(*LOG_SCHEMA.fieldNames())


def removed_keys(spark: SparkSession, target: str, topics: Column, publication: int) -> DataFrame | None:
    """``topic`` and ``key`` of records a publication must replace or remove: keys that were live
    before it, and all keys of its own earlier run. None if nothing was published at ``target``.

    The keys are written apart, because the publication may overwrite what they are read from.
    """
    try:
        found = spark.read.schema(PUBLISHED_SCHEMA).parquet(target)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    before = F.when(F.col("publication") < publication, F.col("publication"))
    keys = found.where(topics & (F.col("publication") <= publication)).groupBy("topic", "key").agg(
        F.max_by(F.col("value").isNotNull(), before).alias("live"), F.max(F.col("publication") == publication).alias("again"))
    path = run_dir(spark, "published-keys")
    keys.where(F.col("live") | F.col("again")).select("topic", "key").write.parquet(path)
    return spark.read.schema("topic string, key string").parquet(path)


def write_log_copy(df: DataFrame, target: str) -> None:
    """Write records in broker layout, keeping their own topic, partition and offset."""
    df.select(*LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(target)
