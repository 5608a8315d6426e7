"""Keep stored person documents up to date by rewriting only what later records changed.

The store holds one row per person that ever had a document, in folders by hash of the person's key. A refresh
follows new records to the persons they may touch: a person's own record, or any person that a link ever gave the
address to. Only those persons' documents are built again, and only folders with a difference are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.plans.denormalize import ADDRESS_MEMBER, ADDRESSES, LINKS, PERSON_ID, PERSONS, _quarantine_of, denormalize, person_documents
from cdcflow.plans.history import row_mark
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir

BUCKETS = 64
STORE_SCHEMA = "key string, document string, address_count int, bucket int"


def store_documents(docs: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Write documents into the folders of their buckets, replacing those folders and no others."""
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket")
    rows = docs.select("key", "document", "address_count", bucket).repartition("bucket")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target)


def stored_documents(spark: SparkSession, target: str) -> DataFrame:
    """The stored documents of live persons: key, document, address_count."""
    return spark.read.schema(STORE_SCHEMA).parquet(target).where(F.col("document").isNotNull()).drop("bucket")


def document_mark(document: Column) -> Column:
    """A text that is equal for equal documents; null members count as absent, in addresses too."""
    row = R.parsed_row(document)
    addresses = F.try_variant_get(row[ADDRESS_MEMBER], "$", f"array<{R.ROW_TYPE}>")
    own = F.map_filter(row, lambda k, v: k != ADDRESS_MEMBER)
    return F.to_json(F.struct(row_mark(own).alias("own"), F.transform(addresses, lambda a: row_mark(a)).alias("addresses")))


def touched_persons(logs: LogFolder, since) -> DataFrame:
    """``key`` of every person whose document may differ because of records after ``since``."""
    new = lambda table: logs.changes(table).where((F.col("timestamp") > F.lit(since).cast("timestamp")) & F.col("key").isNotNull()).select("key")
    places = new(LINKS).unionByName(new(ADDRESSES)).distinct()
    owners = logs.changes(LINKS).join(places, "key", "left_semi").select(R.member("cols", PERSON_ID).alias("key"))
    return new(PERSONS).unionByName(owners.where(F.col("key").isNotNull())).distinct()


def documents_of(logs: LogFolder, persons: DataFrame) -> DataFrame:
    """Current documents of these persons alone, from their own records, links and addresses."""
    of = lambda keys: lambda d: d.join(keys, "key", "left_semi")
    named = logs.changes(LINKS).select("key", R.member("cols", PERSON_ID).alias("owner"))
    places = named.join(persons.select(F.col("key").alias("owner")), "owner", "left_semi").select("key").distinct()
    return person_documents(*(logs.current(t, prepare=of(keys)) for t, keys in ((PERSONS, persons), (LINKS, places), (ADDRESSES, places))))


def refresh(spark: SparkSession, logs_dir: str, target: str, since, until=None, buckets: int = BUCKETS) -> DataFrame:
    """Apply the records after ``since``, up to ``until``, to the documents stored at ``target`` in so many buckets.

    Returns the differences: key, change (added, removed or changed), document and address_count. A second run finds none.
    """
    logs, base = LogFolder(spark, logs_dir, as_of=until), run_dir(spark, "refresh")
    touched_persons(logs, since).write.parquet(f"{base}/persons")
    persons = spark.read.schema("key string").parquet(f"{base}/persons")
    old = stored_documents(spark, target).join(persons, "key", "left_semi").select("key", F.col("document").alias("old"))
    both = old.join(documents_of(logs, persons), "key", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("document").isNull(), "removed").when(document_mark(F.col("old")) != document_mark(F.col("document")), "changed")
    both.select("key", change.alias("change"), "document", "address_count").where(F.col("change").isNotNull()).write.parquet(f"{base}/changes")
    changes = spark.read.schema("key string, change string, document string, address_count int").parquet(f"{base}/changes")
    if not changes.isEmpty():
        stored = spark.read.schema(STORE_SCHEMA).parquet(target)
        bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
        rest = stored.join(F.broadcast(changes.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi").join(changes, "key", "left_anti")
        store_documents(rest.select("key", "document", "address_count").unionByName(changes.drop("change")), target, buckets)
    return changes


def refresh_person_documents(spark: SparkSession, logs_dir: str, cut: str = "2025-06-01T00:00:00Z", target: str | None = None) -> DataFrame:
    """Store the documents as they stood at ``cut``, bring them up to date, and return what changed."""
    target = target or run_dir(spark, "stored-persondocument")
    _quarantine_of(spark, LogFolder(spark, logs_dir), [PERSONS, LINKS, ADDRESSES], f"{run_dir(spark, 'refresh')}/quarantine")
    store_documents(denormalize(LogFolder(spark, logs_dir, as_of=cut)), target)
    return refresh(spark, logs_dir, target, cut)
