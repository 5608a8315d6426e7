"""Person documents: each live person with its current addresses nested.

Plan: three current tables (person, address, person-address link), each the
latest record per key; links joined to addresses on the shared record key
(co-partitioned, no extra shuffle); merged rows grouped by the link's person id
with map-side partial aggregation; the lists left-joined to the persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.operators.joins import join_tables, nest_list
from cdcflow.operators.lists import group_to_list
from cdcflow.plans.tables import LogFolder

PERSONS = "person_log"
ADDRESSES = "address_log"
LINKS = "person_address_log"
ADDRESS_MEMBER = "addresses"
DOCUMENT_TOPIC = "persondocument"
PERSON_ID = "personid"


def address_lists(links: DataFrame, addresses: DataFrame, person_id: str = PERSON_ID) -> DataFrame:
    """Merged link and address rows listed per person id, sorted by address key.

    Output: parent, child_keys, rows, n.
    """
    joined = join_tables(links, addresses).select(
        "key", R.member("left_cols", person_id).alias("_pid"), "cols"
    )
    rekeyed = joined.where(F.col("_pid").isNotNull()).select(
        F.col("_pid").alias("parent"), F.col("key").alias("child_key"), "cols"
    )
    return group_to_list(rekeyed)


def person_documents(persons: DataFrame, links: DataFrame, addresses: DataFrame,
                     member: str = ADDRESS_MEMBER) -> DataFrame:
    """One row per live person: key, document (JSON), address_count."""
    lists = address_lists(links, addresses)
    nested = nest_list(persons, lists, member)
    return nested.select(
        "key", R.row_json("cols").alias("document"), F.col("n").cast("int").alias("address_count")
    )


def denormalize(logs: LogFolder, link_deletes: str = "remove") -> DataFrame:
    """Person documents from a folder of logs.

    ``link_deletes="keep"`` treats a DELETE message on the link and address logs
    as a live row (the legacy publication, which only honours person deletes); persons always honour
    DELETE.
    """
    persons = logs.current(PERSONS)
    links = logs.current(LINKS, deletes=link_deletes)
    addresses = logs.current(ADDRESSES, deletes=link_deletes)
    return person_documents(persons, links, addresses)


# ------------------------------------------------------------------ jobs

def _publish_documents(spark, docs: DataFrame, target: str | None, run_name: str) -> DataFrame:
    from cdcflow.session import run_dir
    from cdcflow.sources.sinks import write_snapshot

    target = target or run_dir(spark, run_name)
    write_snapshot(docs, target)
    return spark.read.parquet(target)


def _quarantine_of(spark, logs: LogFolder, tables, target: str) -> None:
    from cdcflow.functions.envelope import decode
    from cdcflow.sources.logs import distinct_records, union_all
    from cdcflow.sources.sinks import write_snapshot

    frames = [distinct_records(decode(logs.raw(t)).where(F.col("corrupt")))
              .select("table", "topic", "partition", "offset", "key", "value") for t in tables]
    write_snapshot(union_all(frames), target)


def denormalize_job(spark, logs: LogFolder, target: str | None = None, quarantine: str | None = None,
                    run_name: str = "persondocument", link_deletes: str = "remove") -> DataFrame:
    """Build person documents, quarantine the corrupt input records and publish.

    The documents replace the previous snapshot at ``target``; corrupt records of
    the three logs go to ``quarantine``. Returns the documents as written.
    """
    from cdcflow.session import run_dir

    base = run_dir(spark, run_name)
    _quarantine_of(spark, logs, [PERSONS, LINKS, ADDRESSES], quarantine or f"{base}/quarantine")
    docs = denormalize(logs, link_deletes=link_deletes)
    return _publish_documents(spark, docs, target or f"{base}/documents", run_name)


def denormalize_persons(spark, logs_dir: str, target: str | None = None, run_name: str = "persondocument") -> DataFrame:
    """Flagship: one JSON document per live person with current addresses nested."""
    return denormalize_job(spark, LogFolder(spark, logs_dir), target=target, run_name=run_name)


def denormalize_persons_keep_deletes(spark, logs_dir: str, target: str | None = None) -> DataFrame:
    """The legacy documents: link and address DELETEs stay live, only person deletes remove."""
    return denormalize_job(spark, LogFolder(spark, logs_dir), target=target,
                           run_name="persondocument-keepdeletes", link_deletes="keep")


def denormalize_persons_as_of(spark, logs_dir: str, at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The documents as they stood at broker time ``at``."""
    return denormalize(LogFolder(spark, logs_dir, as_of=at))


def namespaced_documents(logs: LogFolder) -> DataFrame:
    """Documents per (tenant, deployment) in one plan.

    The namespace is part of every key, so equal ids of two namespaces are two rows, and it is part of every join key, so a link or address of another
    namespace never joins; no per-namespace loop is needed.
    Output: tenant, deployment, key, document, address_count.
    """
    from cdcflow.sources.logs import topic_namespace

    def with_ns(df):
        tenant, deployment, _ = topic_namespace(F.col("topic"))
        return df.withColumn("tenant", tenant).withColumn("deployment", deployment)

    ns = ["tenant", "deployment"]
    current = lambda log: logs.current(log, prepare=with_ns, partition_by=[*ns, "key"])
    persons = current(PERSONS)
    links = current(LINKS).select(*ns, "key", F.col("cols").alias("left_cols"))
    addresses = current(ADDRESSES).select(*ns, "key", F.col("cols").alias("right_cols"))
    merged = links.join(addresses, [*ns, "key"]).select(
        *ns, "key", R.member("left_cols", PERSON_ID).alias("parent"), R.merge("left_cols", "right_cols").alias("cols")
    ).where(F.col("parent").isNotNull())
    lists = merged.groupBy(*ns, "parent").agg(
        R.sorted_by_key(F.collect_list(F.struct(F.col("key").alias("k"), F.col("cols").alias("v")))).alias("_items")
    )
    j = persons.select(*ns, "key", F.col("cols").alias("_p")).join(
        lists.withColumnRenamed("parent", "key"), [*ns, "key"], "left"
    )
    rows = F.coalesce(F.transform("_items", lambda x: x["v"]), R.empty_rows())
    doc = R.row_json(R.with_member("_p", ADDRESS_MEMBER, R.rows_variant(rows)))
    return j.select(*ns, "key", doc.alias("document"),
                    F.coalesce(F.size("_items"), F.lit(0)).cast("int").alias("address_count"))


def namespaced_denormalize(spark, logs_dir: str, target: str | None = None) -> DataFrame:
    """Documents per namespace, each written to its own ``<tenant>-<deployment>-persondocument`` folder.

    Returns the documents read back from the written folders.
    """
    from cdcflow.session import run_dir

    target = target or run_dir(spark, "namespaced-persondocument")
    docs = namespaced_documents(LogFolder(spark, logs_dir))
    topic = F.concat_ws("-", F.col("tenant"), F.col("deployment"), F.lit(DOCUMENT_TOPIC))
    docs.withColumn("topic", topic).write.mode("overwrite").partitionBy("topic").parquet(target)
    return spark.read.schema(docs.schema).parquet(target).select(*docs.columns)
