"""Per-object document lists: current documents of a type grouped by owner id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import decode_list, encode_list, rows_to_elements
from cdcflow.operators.lists import documents_of_type, slim_documents
from cdcflow.plans.tables import LogFolder
from cdcflow.session import run_dir
from cdcflow.sources.sinks import publish_log, read_published, removed_keys

DOCUMENTS = "document_log"
OWNER = "objectid"
TYPE = "objecttype"
DATA = "data"
DOCUMENT_KEY = "documentid"

LIST_TOPIC_PREFIX = "_document_"
LIST_TOPIC_MIDDLE = "_merge_"


def list_topic(type_):
    """Topic of a type's document lists: ``_document_<type>_merge_<type>``.

    Accepts a string or a string Column.
    """
    if isinstance(type_, str):
        return f"{LIST_TOPIC_PREFIX}{type_}{LIST_TOPIC_MIDDLE}{type_}"
    return F.concat(F.lit(LIST_TOPIC_PREFIX), type_, F.lit(LIST_TOPIC_MIDDLE), type_)


def type_of_list_topic(topic: str):
    """Inverse of ``list_topic`` for a topic column name: the type is the first of two equal halves."""
    fixed = len(LIST_TOPIC_PREFIX) + len(LIST_TOPIC_MIDDLE)
    return F.expr(
        f"substring(`{topic}`, {len(LIST_TOPIC_PREFIX) + 1}, cast((length(`{topic}`) - {fixed}) div 2 as int))"
    )


def documents_per_owner(logs: LogFolder, type_: str) -> DataFrame:
    return documents_of_type(logs.current(DOCUMENTS), type_, TYPE, OWNER, DATA)


def document_ids_per_owner(logs: LogFolder, type_: str) -> DataFrame:
    """Like ``documents_per_owner`` but without the document rows, so payloads never shuffle."""
    current = logs.current(DOCUMENTS, prepare=lambda d: slim_documents(d, TYPE, OWNER, DATA))
    return documents_of_type(current, type_, TYPE, OWNER, DATA)


def documents_of_one_type(spark: SparkSession, logs_dir: str, type_: str = "photo") -> DataFrame:
    """Current documents of one type (exact match) with data, listed per owner id."""
    g = document_ids_per_owner(LogFolder(spark, logs_dir), type_)
    return g.select(F.col("parent").alias("objectid"), F.col("child_keys").alias("document_ids"),
                    F.col("n").cast("int").alias("document_count"))


def document_lists_by_type(current: DataFrame) -> DataFrame:
    """Lists for every document type at once, grouped by (type, owner).

    Output: objecttype, parent, child_keys, rows, n.
    """
    if "has_data" in current.columns:
        data = F.col("has_data")
    else:
        v = F.col("cols").getItem(DATA)
        data = v.isNotNull() & ~F.is_variant_null(v)
    kept = current.where(data).select(
        R.member("cols", TYPE).alias("objecttype"), R.member("cols", OWNER).alias("parent"),
        F.col("key").alias("child_key"), "cols",
    ).where(F.col("objecttype").isNotNull() & F.col("parent").isNotNull())
    g = kept.groupBy("objecttype", "parent").agg(
        R.sorted_by_key(F.collect_list(F.struct(F.col("child_key").alias("k"), F.col("cols").alias("v")))).alias("_items")
    )
    return g.select(
        "objecttype", "parent",
        F.transform("_items", lambda x: x["k"]).alias("child_keys"),
        F.transform("_items", lambda x: x["v"]).alias("rows"),
        F.size("_items").alias("n"),
    )


def publish_lists(lists: DataFrame, target: str, topic, primary_key: str,
                  publication: int = 1, now_ms: int = 0) -> None:
    """Publish ``parent``/``rows``/``child_keys`` lists as a list log keyed by parent id.

    A parent of an earlier publication that has no list any more gets a tombstone. With a
    column as ``topic``, this holds for all document-list topics at ``target``.
    """
    value = encode_list(rows_to_elements(F.col("rows"), primary_key, now_ms, F.col("child_keys")))
    topic_c = F.lit(topic) if isinstance(topic, str) else topic
    out = lists.select(F.col("parent").alias("key"), value.alias("value"), topic_c.alias("_topic"))
    topics = F.col("topic") == topic if isinstance(topic, str) else F.col("topic").startswith(LIST_TOPIC_PREFIX)
    earlier = removed_keys(lists.sparkSession, target, topics, publication)
    if earlier is not None:
        out = out.join(earlier.withColumnRenamed("topic", "_topic"), ["_topic", "key"], "full_outer")
    publish_log(out, target, F.col("_topic"), publication=publication)


def latest_lists(lists: DataFrame, by: tuple[str, ...] = ("topic", "key")) -> DataFrame:
    """Latest decoded list per ``by`` (default topic and key) of a list log.

    Corrupt records never count; they are ranked last rather than filtered
    first, so the JSON is parsed once.
    """
    w = Window.partitionBy(*by).orderBy(F.when(~F.col("corrupt"), F.col("offset")).desc_nulls_last())
    return (
        lists.where(F.col("key").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & ~F.col("corrupt"))
        .select("topic", "key", "offset", "elements")
    )


def read_lists(spark: SparkSession, target: str, topic: str | None = None) -> DataFrame:
    """The latest published list of each key; keys whose list was removed have no row."""
    return latest_lists(decode_list(read_published(spark, target, topic))).where(F.size("elements") > 0)


def publish_document_lists(spark: SparkSession, logs_dir: str, type_: str = "photo",
                           target: str | None = None, publication: int = 1) -> DataFrame:
    """Publish one type's lists under its topic, then read them back from the published copy."""
    target = target or run_dir(spark, "document-lists")
    topic = list_topic(type_)
    publish_lists(documents_per_owner(LogFolder(spark, logs_dir), type_), target, topic, DOCUMENT_KEY, publication)
    back = read_lists(spark, target, topic)
    return back.select(
        F.col("key").alias("objectid"), "topic",
        F.transform("elements", lambda e: e["key"]).alias("document_ids"),
        F.to_json(F.transform("elements", lambda e: e["cols"])).alias("documents"),
    )


def document_lists_all_types(spark: SparkSession, logs_dir: str, target: str | None = None,
                             publication: int = 1) -> DataFrame:
    """Lists of every document type present, each published under its own topic."""
    target = target or run_dir(spark, "document-lists")
    lists = document_lists_by_type(LogFolder(spark, logs_dir).current(DOCUMENTS))
    publish_lists(lists, target, list_topic(F.col("objecttype")), DOCUMENT_KEY, publication)
    back = read_lists(spark, target)
    return back.select(
        type_of_list_topic("topic").alias("objecttype"),
        F.col("key").alias("objectid"),
        F.transform("elements", lambda e: e["key"]).alias("document_ids"),
        F.size("elements").cast("int").alias("document_count"),
    )
