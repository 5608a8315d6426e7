"""Full person profiles: addresses with geocodes, pivoted attributes and photo ids.

Every enrichment is a join on a key the inputs are already partitioned by
(address key, person key), and each per-person list is built with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.operators import joins as J
from cdcflow.operators.lists import documents_of_type, group_to_list, slim_documents
from cdcflow.plans.denormalize import ADDRESS_MEMBER, ADDRESSES, LINKS, PERSON_ID, PERSONS
from cdcflow.plans.enrich import GEOCODES, person_attributes
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir

DOCUMENTS = "document_log"
PHOTO = "photo"


def profiles(logs: LogFolder) -> DataFrame:
    """One row per live person: key, document (JSON), address_count."""
    links = logs.current(LINKS)
    addresses = logs.current(ADDRESSES)
    geo = logs.current(GEOCODES).select("key", F.col("cols").alias("_geo"))
    joined = J.join_tables(links, addresses).join(geo, "key", "left")
    with_geo = F.when(F.col("_geo").isNull(), F.col("cols")).otherwise(
        R.with_member("cols", "geo", F.to_variant_object(F.col("_geo")))
    )
    rekeyed = joined.select(
        R.member("left_cols", PERSON_ID).alias("parent"), F.col("key").alias("child_key"), with_geo.alias("cols")
    ).where(F.col("parent").isNotNull())
    lists = group_to_list(rekeyed).select(F.col("parent").alias("key"), F.col("rows").alias("_rows"), F.col("n").alias("_n"))
    attrs = person_attributes(logs).select(F.col("parent").alias("key"), "attrs")
    photos = documents_of_type(logs.current(DOCUMENTS, prepare=slim_documents), PHOTO).select(
        F.col("parent").alias("key"), F.col("child_keys").alias("_photos")
    )
    p = logs.current(PERSONS).select("key", F.col("cols").alias("_p"))
    j = p.join(lists, "key", "left").join(attrs, "key", "left").join(photos, "key", "left")
    base = F.when(F.col("attrs").isNull(), F.col("_p")).otherwise(R.merge("_p", "attrs"))
    rows = F.coalesce(F.col("_rows"), R.empty_rows())
    doc = R.with_member(R.with_member(base, ADDRESS_MEMBER, R.rows_variant(rows)), "photos",
                        F.to_variant_object(F.coalesce(F.col("_photos"), F.array().cast("array<string>"))))
    return j.select("key", R.row_json(doc).alias("document"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("address_count"))


def person_profiles(spark: SparkSession, logs_dir: str, target: str | None = None) -> DataFrame:
    """Profiles of all live persons, written keyed by person id; corrupt input quarantined."""
    from cdcflow.plans.denormalize import _quarantine_of

    logs = LogFolder(spark, logs_dir)
    base = target or run_dir(spark, "personprofile")
    _quarantine_of(spark, logs, [PERSONS, LINKS, ADDRESSES, GEOCODES, DOCUMENTS, "attribute_log"], f"{base}/quarantine")
    profiles(logs).write.mode("overwrite").parquet(f"{base}/profiles")
    return spark.read.parquet(f"{base}/profiles")
