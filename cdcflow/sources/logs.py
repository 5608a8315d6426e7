"""Reading keyed change logs with a declared schema.

A log is a folder (or file) of Parquet with the broker's columns: ``key``,
``value`` (the encoded change), ``topic``, ``partition``, ``offset`` and
``timestamp``. All records of a key share a partition, so ``offset`` orders
a key's changes. Copies of one record share topic, partition and offset.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]

# The six entity logs of the member registry and the one list log.
ENTITY_LOGS = [
    "person_log",
    "address_log",
    "person_address_log",
    "attribute_log",
    "document_log",
    "geo_log",
]
LIST_LOGS = ["roster_log"]
ALL_LOGS = ENTITY_LOGS + LIST_LOGS


def log_path(logs_dir: str, table: str) -> str:
    """Location of one log inside a folder of logs: ``<dir>/<table>.parquet``."""
    return f"{logs_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a log from its earliest record with the declared broker schema.

    Nothing is dropped: NULL keys, tombstones and undecodable values all stay.
    When ``table`` is given it is added as the first column.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    if table is not None:
        df = df.select(F.lit(table).alias("table"), *LOG_SCHEMA.fieldNames())
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: copies share (topic, partition, offset)."""
    return df.dropDuplicates(RECORD_ID)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Topic naming of the registry: replicated logs carry a REPLICATION prefix,
# derived (internal) logs only the tenant and deployment.
REPLICATION_PREFIX = "REPLICATION"


def replication_topic(tenant: str, deployment: str, name: str) -> str:
    return f"{REPLICATION_PREFIX}-{tenant}-{deployment}-{name}"


def internal_topic(tenant: str, deployment: str, name: str) -> str:
    return f"{tenant}-{deployment}-{name}"


def topic_name(tenant: str, deployment: str, name: str, kind: str = "replication") -> str:
    if kind == "replication":
        return replication_topic(tenant, deployment, name)
    if kind == "internal":
        return internal_topic(tenant, deployment, name)
    raise ValueError(f"unknown topic kind {kind!r}; expected 'replication' or 'internal'")


def topic_namespace(topic: Column) -> tuple[Column, Column, Column]:
    """(tenant, deployment, entity) of a replicated or internal topic name."""
    pattern = r"^(?:REPLICATION-)?([^-]+)-([^-]+)-(.+)$"
    return (
        F.regexp_extract(topic, pattern, 1),
        F.regexp_extract(topic, pattern, 2),
        F.regexp_extract(topic, pattern, 3),
    )


def _kafka_columns() -> list[Column]:
    return [
        F.col("key").cast("string").alias("key"),
        F.col("value"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
    ]


def kafka_log(spark: SparkSession, bootstrap_servers: str, topics: str, streaming: bool = True,
              **options: str) -> DataFrame:
    """Read keyed logs from Kafka topics (comma-separated) in the same layout as Parquet logs.

    Reads from the earliest offset; extra ``options`` pass through to the
    connector. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*_kafka_columns())


def kafka_sink_columns(df: DataFrame) -> DataFrame:
    """``key``, ``value`` (NULL for tombstones) and ``topic`` as the Kafka sink expects them."""
    return df.select(F.col("key").cast("string"), F.col("value").cast("binary"), F.col("topic"))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_log(spark: SparkSession, path: str, table: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log as a stream from its earliest file, with the declared broker schema.

    A folder is watched for new files. A log stored as one file is read from
    its parent folder with a file-name filter, since the file source watches
    folders.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        df = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        df = reader.parquet(path)
    if table is not None:
        df = df.select(F.lit(table).alias("table"), *LOG_SCHEMA.fieldNames())
    return df
