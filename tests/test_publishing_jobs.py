"""Masking, ingest, merged current tables, change publication and profiles."""

import datetime as dt
import json

from cdcflow.plans import anonymize as A
from cdcflow.plans import ingest, namespaces, profiles, publish
from cdcflow.plans import denormalize as D
from tests import model as M
from tests.conftest import parsed

NOW = "2025-07-01T00:00:00Z"


def _check_masked(orig: dict, masked: dict, keep: set, log: str):
    from cdcflow.functions.masking import MEMBER_TYPES

    types = MEMBER_TYPES[log]
    assert masked.keys() == orig.keys()
    for n, v in orig.items():
        m = masked[n]
        t = types.get(n)
        if n in keep or v is None:
            assert m == v, n
        elif t == "date":
            assert m == "2025-07-01"
        elif t == "timestamp":
            assert m == "2025-07-01 00:00:00.000000"
        elif t == "int":
            assert isinstance(m, int) and -(2**31) <= m < 2**31
        elif t == "bigint":
            assert isinstance(m, int) and -(2**63) <= m < 2**63
        elif t == "string" or (t is None and isinstance(v, str)):
            assert m == "x" * M.utf16_len(v) if isinstance(v, str) else m is not None
        else:
            assert m is None, n


def test_anonymize_current_persons(spark, folder):
    got = {r["key"]: parsed(r["row"]) for r in A.anonymize(spark, folder, now=NOW).collect()}
    again = {r["key"]: parsed(r["row"]) for r in A.anonymize(spark, folder, now=NOW).collect()}
    want = M.current(folder, "person_log")
    assert got.keys() == want.keys() and got == again
    for k, (_, _, cols) in want.items():
        _check_masked(cols, got[k], {"personid"}, "person_log")


def test_anonymize_logs_keeps_records_and_operations(spark, folder):
    got = {(r["table"], r["topic"], r["partition"], r["offset"]): r for r in A.anonymize_logs(spark, folder, now=NOW).collect()}
    want = {}
    for t in ("person_log", "address_log"):
        for r in M.records(folder, t):
            status, env = M.decode(r["value"])
            if r["key"] is not None and status != "bad":
                want[(t, r["topic"], r["partition"], r["offset"])] = (r, status, env)
    assert got.keys() == want.keys()
    for k, (r, status, env) in want.items():
        g = got[k]
        assert g["key"] == r["key"]
        if status == "tomb":
            assert g["operation"] is None and g["columns"] is None
        else:
            assert g["operation"] == M.op_of(env)
            pk = (env.get("PrimaryKeys") or [None])[0]
            _check_masked(env["Columns"], parsed(g["columns"]), {pk}, k[0])


def test_anonymized_denormalize_keeps_shape(spark, folder):
    got = {r["key"]: r for r in A.anonymized_denormalize(spark, folder, now=NOW).collect()}
    want = M.person_documents(folder)
    assert got.keys() == want.keys()
    for k, (doc, n) in want.items():
        assert got[k]["address_count"] == n
        g = parsed(got[k]["document"])
        assert [a.get("addressid") for a in g["addresses"]] == [a.get("addressid") for a in doc["addresses"]]


def test_ingest_change_logs(spark, folder, tmp_path):
    target = str(tmp_path / "ingest")
    got = ingest.ingest_change_logs(spark, folder, target=target).collect()
    recs = {(r["table"], r["topic"], r["partition"], r["offset"]): r for r in got}
    assert len(recs) == len(got)
    want = {}
    for t in M.ENTITY_LOGS:
        for r in M.records(folder, t):
            status, env = M.decode(r["value"])
            if status != "bad":
                want[(t, r["topic"], r["partition"], r["offset"])] = (status, env)
    assert recs.keys() == want.keys()
    for k, (status, env) in want.items():
        assert recs[k]["tombstone"] == (status == "tomb")
        if status == "ok":
            assert parsed(recs[k]["row"]) == env["Columns"] and recs[k]["source_ms"] == env.get("Timestamp")
    # A second run finds no new files and adds nothing.
    again = ingest.ingest_change_logs(spark, folder, target=target).collect()
    assert len(again) == len(got)
    bad = ingest.read_quarantine(spark, target).count()
    assert bad == sum(1 for t in M.ENTITY_LOGS for r in M.records(folder, t) if M.decode(r["value"])[0] == "bad")


def test_upsert_current_tables_equals_current_table(spark, folder):
    for cut, batches in (("2024-06-01T00:00:00Z", 3), ("2025-03-01T00:00:00Z", 1)):
        got = {(r["table"], r["key"]): r for r in ingest.upsert_current_tables(spark, folder, cut=cut, batches=batches).collect()}
        want = {(t, k): v for t in M.ENTITY_LOGS for k, v in M.current(folder, t).items()}
        assert got.keys() == want.keys()
        assert all(got[k]["offset"] == v[0] and parsed(got[k]["row"]) == v[2] for k, v in want.items())


def test_write_log_law(spark, folder):
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    old = {k: v[2] for k, v in M.current(folder, "person_log", as_of=cut).items()}
    new = {k: v[2] for k, v in M.current(folder, "person_log").items()}
    got = {r["key"]: r for r in publish.write_log(spark, folder).collect()}
    want = {k for k in old.keys() | new.keys() if old.get(k) != new.get(k) or (k in old) != (k in new)}
    assert got.keys() == want
    applied = dict(old)
    for k, r in got.items():
        if r["removed"]:
            assert r["value"] is None
            applied.pop(k)
        else:
            applied[k] = json.loads(r["value"])
    assert applied == new


def test_person_profiles(spark, folder):
    base = M.person_documents(folder)
    geo = M.current(folder, "geo_log")
    got = {r["key"]: r for r in profiles.person_profiles(spark, folder).collect()}
    assert got.keys() == base.keys()
    for k, (doc, n) in base.items():
        g = parsed(got[k]["document"])
        assert got[k]["address_count"] == n
        assert [a.get("addressid") for a in g["addresses"]] == [a.get("addressid") for a in doc["addresses"]]
        for a, b in zip(g["addresses"], doc["addresses"]):
            key_geo = geo.get(b["addressid"]) if b.get("addressid") is not None else None
            assert ("geo" in a) == (key_geo is not None) or b.get("addressid") is None
        assert isinstance(g["photos"], list)


def test_namespaced_source(spark, folder):
    got = {r["key"]: r for r in namespaces.namespaced_source(spark, folder).collect()}
    persons = M.latest(folder, "person_log")
    want = {k for k, v in M.current(folder, "person_log").items()
            if persons[k][0]["topic"] == "REPLICATION-KNV-production-PERSON"}
    assert got.keys() == want
    none = namespaces.namespaced_source(spark, folder, tenant="NOPE").collect()
    assert none == []
    rost = namespaces.namespaced_source(spark, folder, name="teamroster", kind="internal",
                                        table="roster_log", list_log=True).collect()
    assert all(r["topic"] == "KNV-production-teamroster" for r in rost)


def test_flagship_counts_match_person_rows(spark, folder):
    docs = D.denormalize_persons(spark, folder)
    assert docs.count() == len(M.current(folder, "person_log"))


def test_published_offsets(spark, tmp_path):
    from pyspark.sql import functions as F

    from cdcflow.sources.sinks import publish_log, read_published

    target = str(tmp_path / "log")
    df = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                  F.col("id").cast("string").alias("value"))
    publish_log(df, target, "t", publication=1)
    publish_log(df, target, "t", publication=1)
    publish_log(df.where("id < 10"), target, "t", publication=2)
    rows = read_published(spark, target, "t").collect()
    assert len(rows) == 5010
    ids = {(r["partition"], r["offset"]) for r in rows}
    assert len(ids) == len(rows)
    latest = {}
    for r in rows:
        latest.setdefault(r["key"], []).append(r["offset"])
    assert all(len(v) == 2 and max(v) >= 2**41 for k, v in latest.items() if int(k[1:]) < 10)
    again = str(tmp_path / "again")
    publish_log(df, again, "t", publication=1)
    assert {(r["key"], r["offset"]) for r in read_published(spark, again).collect()} == \
        {(r["key"], r["offset"]) for r in rows if r["offset"] < 2**41}


def test_log_quality(spark, folder):
    import pyarrow.parquet as pq

    from cdcflow.plans.quality import log_quality

    got = {(r["table"], r["topic"]): r for r in log_quality(spark, folder).collect()}
    want = {}
    for t in M.ENTITY_LOGS:
        rows = pq.read_table(f"{folder}/{t}.parquet").to_pylist()
        live = M.current(folder, t)
        latest = M.latest(folder, t)
        for topic in {r["topic"] for r in rows}:
            recs = [r for r in M.records(folder, t) if r["topic"] == topic]
            dec = [M.decode(r["value"]) for r in recs]
            want[(t, topic)] = dict(
                records=sum(1 for r in rows if r["topic"] == topic), distinct_records=len(recs),
                null_keys=sum(1 for r in recs if r["key"] is None),
                tombstones=sum(1 for s, _ in dec if s == "tomb"), corrupt=sum(1 for s, _ in dec if s == "bad"),
                commits=sum(1 for s, e in dec if s == "ok" and M.op_of(e) == "COMMIT"),
                deletes=sum(1 for s, e in dec if s == "ok" and M.op_of(e) == "DELETE"),
                keys=len({r["key"] for r in recs if r["key"] is not None}),
                live_keys=sum(1 for k in live if latest[k][0]["topic"] == topic),
            )
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert {c: got[k][c] for c in w} == w, k
        assert got[k]["copies"] == w["records"] - w["distinct_records"]


def test_applying_a_batch_twice_changes_nothing(spark, folder):
    from pyspark.sql import functions as F

    from cdcflow.functions.envelope import decode
    from cdcflow.plans.ingest import latest_changes, merge_state
    from cdcflow.plans.tables import LogFolder

    raw = LogFolder(spark, folder).raw("person_log")
    cut = F.lit("2024-09-01T00:00:00Z").cast("timestamp")
    state = latest_changes(decode(raw.where(F.col("timestamp") < cut)))
    batch = latest_changes(decode(raw.where(F.col("timestamp") >= cut)))
    once = merge_state(state, batch)
    twice = merge_state(once, batch)
    cols = ["table", "key", "offset", "live", "row"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
    # An older record arriving late never revives or overwrites a key.
    late = merge_state(once, latest_changes(decode(raw.where(F.col("timestamp") < cut))))
    assert sorted(map(tuple, late.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))


def test_write_log_rerun_writes_nothing_twice(spark, folder, tmp_path):
    from cdcflow.sources.sinks import read_published

    target = str(tmp_path / "published")
    first = publish.write_log(spark, folder, target=target, publication=3).count()
    publish.write_log(spark, folder, target=target, publication=3).count()
    assert read_published(spark, target).count() == first
