"""Periods, erasure and refreshed documents against the plain-Python model, and the rules they promise."""

import json
import os

from pyspark.sql import functions as F


from cdcflow.plans.denormalize import denormalize
from cdcflow.plans.erasure import erase_removed_persons
from cdcflow.plans.history import person_address_history
from cdcflow.plans.profiles import profiles
from cdcflow.plans.refresh import BUCKETS, refresh, refresh_person_documents, store_documents, stored_documents
from cdcflow.plans.tables import LogFolder
from tests import model
from tests.conftest import data_root, parsed


def without_nulls(x):
    return {k: without_nulls(v) for k, v in x.items() if v is not None} if isinstance(x, dict) else x


def timelines(folder, table):
    """key -> [(timestamp, offset, columns or None)] of valid records."""
    out = {}
    for r in model.records(folder, table):
        status, env = model.decode(r["value"])
        if r["key"] is not None and status != "bad":
            live = status == "ok" and model.op_of(env) not in ("COMMIT", "DELETE")
            out.setdefault(r["key"], []).append((r["timestamp"], r["offset"], env["Columns"] if live else None))
    return out


def at_moment(records, moment):
    past = [r for r in records if r[0] <= moment]
    return max(past, key=lambda r: r[1])[2] if past else None


def test_address_history_equals_the_join_of_every_moment(spark):
    folder = os.path.join(data_root(), "odd")
    links, addresses = timelines(folder, "person_address_log"), timelines(folder, "address_log")
    want = set()
    for key in links.keys() & addresses.keys():
        moments = sorted({r[0] for r in links[key] + addresses[key]})
        before = None
        for moment in moments:
            link, address = at_moment(links[key], moment), at_moment(addresses[key], moment)
            now = None
            if link is not None and address is not None and link.get("personid") is not None:
                now = (link["personid"], json.dumps(without_nulls({**link, **address}), sort_keys=True))
            if now != before:
                if before is not None:
                    want.add((key, *before, since, moment))
                before, since = now, moment
        if before is not None:
            want.add((key, *before, since, None))
    rows = person_address_history(spark, folder).collect()
    naive = lambda t: None if t is None else t.timestamp()
    got = {(r["key"], r["personid"], json.dumps(without_nulls(parsed(r["row"])), sort_keys=True), naive(r["valid_from"]), naive(r["valid_to"])) for r in rows}
    assert len(rows) == len(got) > 50
    assert got == {(k, p, row, naive(a), naive(b)) for k, p, row, a, b in want}


def erased_by_rule(folder):
    """(table, topic, partition, offset) -> whether its value has to go."""
    removed = {k for k, (_, status, env) in model.latest(folder, "person_log", skip_commits=True).items() if status == "tomb" or model.op_of(env) == "DELETE"}
    owners = {}
    for r in model.records(folder, "person_address_log"):
        status, env = model.decode(r["value"])
        if r["key"] is not None and status == "ok" and env["Columns"].get("personid") is not None:
            owners[r["key"]] = max(owners.get(r["key"], (-1, "")), (r["offset"], env["Columns"]["personid"]))
    homes = {k for k, (_, person) in owners.items() if person in removed}
    rules = {"person_log": ("personid", True, removed), "address_log": ("addressid", True, homes), "geo_log": ("geoid", True, homes),
             "person_address_log": ("personid", False, removed), "attribute_log": ("personid", False, removed), "document_log": ("objectid", False, removed)}
    out = {}
    for table, (member, keyed, gone) in rules.items():
        for r in model.records(folder, table):
            status, env = model.decode(r["value"])
            if status != "bad":
                subject = (r["key"] if keyed else None) or (env["Columns"].get(member) if env else None)
                out[table, r["topic"], r["partition"], r["offset"]] = r["value"] is not None and subject in gone
    return out


def test_erased_persons_leave_the_logs_and_nothing_else_changes(spark, tmp_path):
    folder, once = os.path.join(data_root(), "odd"), str(tmp_path / "once")
    want = erased_by_rule(folder)
    rows = erase_removed_persons(spark, folder, once).collect()
    assert {(r["table"], r["topic"], r["partition"], r["offset"]): r["erased"] for r in rows} == want
    assert len(rows) == len(want) and 0 < sum(want.values()) < len(want)
    stored = {(t, r["topic"], r["partition"], r["offset"]): r for t in model.ENTITY_LOGS for r in model.records(folder, t)}
    for r in rows:
        old = stored[r["table"], r["topic"], r["partition"], r["offset"]]
        assert r["key"] == old["key"]
        assert r["value"] == (None if r["erased"] or old["value"] is None else old["value"].decode())
    assert not any(r["erased"] for r in erase_removed_persons(spark, once, str(tmp_path / "twice")).collect())
    documents = lambda logs: {r["key"]: (parsed(r["document"]), r["address_count"]) for r in profiles(LogFolder(spark, logs)).collect()}
    assert documents(once) == documents(folder)


def plain_documents(rows):
    return {r["key"]: (json.dumps([without_nulls(a) for a in parsed(r["document"]).pop("addresses")], sort_keys=True),
                       json.dumps({k: v for k, v in without_nulls(parsed(r["document"])).items() if k != "addresses"}, sort_keys=True), r["address_count"]) for r in rows}


def test_refreshed_documents_equal_a_full_rebuild(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    new = plain_documents(denormalize(LogFolder(spark, folder)).collect())
    cuts = ["2024-07-01T00:00:00Z", "2025-06-10T00:00:00Z", None]
    old = plain_documents(denormalize(LogFolder(spark, folder, as_of=cuts[0])).collect())

    once = str(tmp_path / "once")
    changes = {r["key"]: r["change"] for r in refresh_person_documents(spark, folder, cuts[0], once).collect()}
    kind = lambda k: "added" if k not in old else "removed" if k not in new else "changed"
    assert changes == {k: kind(k) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert set(changes.values()) == {"added", "removed", "changed"}
    assert plain_documents(stored_documents(spark, once).collect()) == new

    files = lambda store: {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}
    before = files(once)
    assert refresh(spark, folder, once, cuts[0]).count() == 0 and files(once) == before

    steps = str(tmp_path / "steps")
    store_documents(denormalize(LogFolder(spark, folder, as_of=cuts[0])), steps)
    refresh(spark, folder, steps, cuts[0], cuts[1])
    before = files(steps)
    late = refresh(spark, folder, steps, cuts[1]).select(F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).alias("bucket"))
    written = {f.split("bucket=")[1].split("/")[0] for f in files(steps) - before}
    assert written == {str(r["bucket"]) for r in late.collect()} and 0 < len(written) < BUCKETS
    assert plain_documents(stored_documents(spark, steps).collect()) == new
