"""Enrichment jobs over the registry's current tables: joins, lists and nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.operators import joins as J
from cdcflow.operators import lists as L
from cdcflow.plans.denormalize import ADDRESSES, LINKS, PERSON_ID, PERSONS, address_lists
from cdcflow.plans.tables import LogFolder

ATTRIBUTES = "attribute_log"
GEOCODES = "geo_log"
DOCUMENTS = "document_log"


def join_links_addresses(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Live links joined to live addresses on the record key, the address winning."""
    logs = LogFolder(spark, logs_dir)
    j = J.join_tables(logs.current(LINKS), logs.current(ADDRESSES))
    return j.select("key", R.member("left_cols", PERSON_ID).alias("personid"), R.row_json("cols").alias("row"))


def merge_address_geo(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Every live address with its live geocode's members merged in, geocode winning."""
    logs = LogFolder(spark, logs_dir)
    m = J.merge_rows(logs.current(ADDRESSES), logs.current(GEOCODES))
    return m.select("key", F.col("matched").alias("has_geo"), R.row_json("cols").alias("row"))


def rekey_links(spark: SparkSession, logs_dir: str) -> DataFrame:
    r = L.rekey(LogFolder(spark, logs_dir).current(LINKS), PERSON_ID)
    return r.select("parent", "child_key", R.row_json("cols").alias("row"))


def _rows_json(rows):
    return F.to_json(rows)


def links_per_person(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Live links grouped by person id, sorted by link key."""
    g = L.group_to_list(L.rekey(LogFolder(spark, logs_dir).current(LINKS), PERSON_ID))
    return g.select(
        F.col("parent").alias("personid"), "child_keys", F.col("n").cast("int").alias("child_count"),
        _rows_json("rows").alias("rows"),
    )


def addresses_per_person(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Merged link and address rows grouped by person id, sorted by address key."""
    logs = LogFolder(spark, logs_dir)
    g = address_lists(logs.current(LINKS), logs.current(ADDRESSES))
    return g.select(
        F.col("parent").alias("personid"), F.col("child_keys").alias("address_keys"),
        F.col("n").cast("int").alias("address_count"), _rows_json("rows").alias("rows"),
    )


def nest_links(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Every live person with its live link rows nested under ``addresses``."""
    logs = LogFolder(spark, logs_dir)
    lists = L.group_to_list(L.rekey(logs.current(LINKS), PERSON_ID))
    n = J.nest_list(logs.current(PERSONS), lists, "addresses")
    return n.select("key", F.col("n").cast("int").alias("child_count"), R.row_json("cols").alias("row"))


def _geo_guards():
    return (lambda p: J.present(p, "latitude")), (lambda c: J.present(c, "addressid"))


def nest_geo(logs: LogFolder) -> DataFrame:
    """Addresses with their geocode nested under ``geo``, with the swapped-input guards:
    a parent carrying a latitude is dropped, a child carrying an addressid replaces it."""
    reject, replaces = _geo_guards()
    return J.nest_one(logs.current(ADDRESSES), logs.current(GEOCODES), "geo",
                      reject_parent=reject, child_replaces=replaces)


def nest_geocodes(spark: SparkSession, logs_dir: str) -> DataFrame:
    n = nest_geo(LogFolder(spark, logs_dir))
    return n.select("key", "replaced", R.row_json("cols").alias("row"))


def flat_json(spark: SparkSession, logs_dir: str, pretty: bool = True) -> DataFrame:
    """Nested address rows rendered as JSON documents without the change envelope."""
    n = nest_geo(LogFolder(spark, logs_dir))
    options = {"pretty": "true"} if pretty else {}
    return n.select("key", F.to_json("cols", options).alias("json"))


def attach_attribute(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each live person with its newest attribute added as a member, name case kept."""
    logs = LogFolder(spark, logs_dir)
    a = J.attach_field(logs.current(PERSONS), logs.current(ATTRIBUTES), PERSON_ID, "name", "value")
    return a.select("key", F.col("related_key").alias("attribute_key"), R.row_json("cols").alias("row"))


def person_attributes(logs: LogFolder) -> DataFrame:
    return J.pivot_attributes(logs.current(ATTRIBUTES), PERSON_ID, "name", "value", "position")


def attach_attributes(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each live person with its attributes pivoted into lower-cased members."""
    logs = LogFolder(spark, logs_dir)
    a = J.attach_fields(logs.current(PERSONS), person_attributes(logs))
    return a.select("key", F.col("attrs_json").alias("attributes"), R.row_json("cols").alias("row"))


def dangling_links(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Live links whose person id is null or not live, or whose address is not live."""
    logs = LogFolder(spark, logs_dir)
    links = logs.current(LINKS).select("key", R.member("cols", PERSON_ID).alias("personid"))
    persons = logs.current(PERSONS).select(F.col("key").alias("_pk"), F.lit(True).alias("_p"))
    addresses = logs.current(ADDRESSES).select(F.col("key").alias("_ak"), F.lit(True).alias("_a"))
    j = links.join(persons, R.spread("personid", "key") == F.col("_pk"), "left").join(
        addresses, F.col("key") == F.col("_ak"), "left"
    )
    out = j.select(
        "key", "personid",
        F.col("_p").isNull().alias("missing_person"),
        F.col("_a").isNull().alias("missing_address"),
    )
    return out.where(F.col("missing_person") | F.col("missing_address"))


def project_columns(spark: SparkSession, logs_dir: str, table: str = PERSONS) -> DataFrame:
    """One row per live key and present member: name, JSON type and value as text."""
    from cdcflow.functions.envelope import decode, with_member_text
    from cdcflow.operators.changelog import current_table

    logs = LogFolder(spark, logs_dir)
    current = current_table(decode(with_member_text(logs.raw(table))))
    e = current.select("key", "cols_text", F.explode("cols").alias("name", "v"))
    text = F.col("cols_text")[F.col("name")]
    return e.select("key", "name", R.json_type(F.col("v"), text).alias("type"),
                    R.value_text(F.col("v"), text).alias("value"))


def infer_column_types(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per log, member name and JSON type: the number of messages carrying that pair."""
    from cdcflow.functions.envelope import decode, with_member_text
    from cdcflow.sources.logs import ENTITY_LOGS, distinct_records, union_all

    logs = LogFolder(spark, logs_dir)
    frames = [distinct_records(decode(with_member_text(logs.raw(t)))) for t in ENTITY_LOGS]
    d = union_all(frames).where(~F.col("tombstone") & ~F.col("corrupt"))
    e = d.select("table", "cols_text", F.explode("cols").alias("name", "v"))
    text = F.col("cols_text")[F.col("name")]
    return e.groupBy("table", "name", R.json_type(F.col("v"), text).alias("type")).agg(
        F.count(F.lit(1)).alias("messages")
    )
