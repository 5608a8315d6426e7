"""Team rosters from a list topic: each record replaces a team's whole member list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import decode_list, encode_list
from cdcflow.operators import lists as L
from cdcflow.plans.denormalize import PERSON_ID, PERSONS
from cdcflow.plans.documents import latest_lists
from cdcflow.plans.tables import LogFolder
from cdcflow.sources.logs import distinct_records

ROSTERS = "roster_log"


def _member_keys(elements):
    return F.transform(elements, lambda e: R.member(e["cols"], PERSON_ID))


def _members_json(elements):
    return F.to_json(F.transform(elements, lambda e: e["cols"]))


def decoded_lists(logs: LogFolder, table: str = ROSTERS) -> DataFrame:
    """Distinct, decodable records of a list log; a NULL value is an empty list."""
    return distinct_records(decode_list(logs.raw(table))).where(~F.col("corrupt"))


def decode_message_lists(spark: SparkSession, logs_dir: str) -> DataFrame:
    d = decoded_lists(LogFolder(spark, logs_dir))
    return d.select(
        "topic", "partition", "offset", "key",
        F.size("elements").cast("int").alias("member_count"),
        _member_keys(F.col("elements")).alias("member_keys"),
        _members_json(F.col("elements")).alias("members"),
    )


def encode_message_lists(spark: SparkSession, logs_dir: str, pretty: bool = True) -> DataFrame:
    """Decoded lists encoded back as JSON arrays of envelopes, in order."""
    d = decoded_lists(LogFolder(spark, logs_dir))
    return d.select("topic", "partition", "offset", "key", encode_list(F.col("elements"), pretty).alias("value"))


def current_lists(logs: LogFolder, table: str = ROSTERS) -> DataFrame:
    """Latest list per team key (corrupt records and NULL keys ignored)."""
    return latest_lists(logs.lists(table), by=("key",))


def current_rosters(spark: SparkSession, logs_dir: str) -> DataFrame:
    c = current_lists(LogFolder(spark, logs_dir))
    return c.select(
        "key",
        _member_keys(F.col("elements")).alias("member_keys"),
        F.size("elements").cast("int").alias("member_count"),
        _members_json(F.col("elements")).alias("members"),
    )


def _stored_and_batch(logs: LogFolder) -> DataFrame:
    lists = decoded_lists(logs).where(F.col("key").isNotNull())
    return L.latest_two(lists)


def roster_list_add(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Latest list followed by the previous list of each team."""
    s = _stored_and_batch(LogFolder(spark, logs_dir))
    out = L.list_add(F.col("stored"), F.col("batch"))
    return s.select("key", _member_keys(out).alias("member_keys"), F.size(out).cast("int").alias("member_count"))


def roster_list_remove(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Latest list without every member that was in the previous list."""
    s = _stored_and_batch(LogFolder(spark, logs_dir))
    out = L.list_remove(F.col("stored"), F.col("batch"), lambda e: R.member(e["cols"], PERSON_ID))
    return s.select("key", _member_keys(out).alias("member_keys"), F.size(out).cast("int").alias("member_count"))


def _roster_members(logs: LogFolder, keep_empty: bool = False) -> DataFrame:
    """One row per roster element: team key, position, element row, person id.

    With ``keep_empty`` a team with an empty roster keeps one row with NULL
    position, so later stages need no second pass over the rosters.
    """
    c = current_lists(logs)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return c.select("key", explode("elements").alias("pos", "e")).select(
        F.col("key").alias("team"), "pos", F.col("e")["cols"].alias("cols"),
        R.member(F.col("e")["cols"], PERSON_ID).alias("pid"),
    )


def team_roster_documents(spark: SparkSession, logs_dir: str) -> DataFrame:
    """One document per team: its roster with each member's live person row nested.

    One pass over the rosters: elements are exploded (empty rosters kept), joined
    to the live persons and regrouped by team in roster order.
    """
    logs = LogFolder(spark, logs_dir)
    persons = logs.current(PERSONS).select(F.col("key").alias("pid"), F.col("cols").alias("_person"))
    members = _roster_members(logs, keep_empty=True).withColumn("pid", R.spread("pid", "team", "pos")).join(persons, "pid", "left")
    person_v = F.coalesce(F.to_variant_object(F.col("_person")), F.parse_json(F.lit("null")))
    element = F.when(F.col("pos").isNotNull(), F.struct("pos", R.with_member("cols", "person", person_v).alias("m")))
    grouped = members.groupBy(F.col("team").alias("key")).agg(
        R.sorted_by_key(F.collect_list(element), "pos").alias("_items")
    )
    members_arr = F.transform("_items", lambda x: x["m"])
    doc = F.to_json(F.struct(F.col("key").alias("teamid"), members_arr.alias("members")))
    return grouped.select("key", F.size("_items").cast("int").alias("member_count"), doc.alias("document"))


def person_team_memberships(spark: SparkSession, logs_dir: str) -> DataFrame:
    """For each person id on a current roster: its teams, membership count and liveness."""
    logs = LogFolder(spark, logs_dir)
    m = _roster_members(logs).where(F.col("pid").isNotNull())
    g = m.groupBy("pid").agg(
        F.array_sort(F.collect_set("team")).alias("team_keys"),
        F.count(F.lit(1)).cast("int").alias("memberships"),
    )
    persons = logs.current(PERSONS).select(F.col("key").alias("pid"), F.lit(True).alias("_live"))
    j = g.join(persons, "pid", "left")
    return j.select(F.col("pid").alias("personid"), "team_keys", "memberships",
                    F.coalesce(F.col("_live"), F.lit(False)).alias("person_live"))
