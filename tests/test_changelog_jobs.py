"""Change-log jobs over the test tables, against the plain-Python model."""

import datetime as dt

import pytest

from cdcflow.plans import changes
from tests import model as M
from tests.conftest import parsed


def by_record(rows):
    return {(r["table"], r["topic"], r["partition"], r["offset"]): r for r in rows}


def model_decoded(folder, tables=M.ENTITY_LOGS):
    out = {}
    for t in tables:
        for r in M.records(folder, t):
            status, env = M.decode(r["value"])
            if status != "bad":
                out[(t, r["topic"], r["partition"], r["offset"])] = (r, status, env)
    return out


def test_read_log_keeps_every_distinct_record(spark, folder):
    got = by_record(changes.read_all_logs(spark, folder).collect())
    want = {(t, r["topic"], r["partition"], r["offset"]): r for t in M.ALL_LOGS for r in M.records(folder, t)}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert got[k]["key"] == r["key"] and got[k]["value"] == r["value"]


def test_decode_messages(spark, folder):
    got = by_record(changes.decode_messages(spark, folder).collect())
    want = model_decoded(folder)
    assert got.keys() == want.keys()
    for k, (r, status, env) in want.items():
        g = got[k]
        assert g["key"] == r["key"]
        assert g["tombstone"] == (status == "tomb")
        if status == "tomb":
            assert g["operation"] is None and g["row"] is None and g["source_ms"] is None
        else:
            assert g["operation"] == M.op_of(env)
            assert g["source_ms"] == env.get("Timestamp")
            assert g["primary_keys"] == env.get("PrimaryKeys")
            assert parsed(g["row"]) == env["Columns"]


def test_quarantine_and_decoded_partition_all_records(spark, folder):
    bad = by_record(changes.quarantine(spark, folder).collect())
    want = {}
    for t in M.ALL_LOGS:
        dec = M.decode_list if t == "roster_log" else M.decode
        for r in M.records(folder, t):
            if dec(r["value"])[0] == "bad":
                want[(t, r["topic"], r["partition"], r["offset"])] = r
    assert bad.keys() == want.keys()
    assert all(bad[k]["value"] == r["value"] and bad[k]["value"] is not None for k, r in want.items())
    good = model_decoded(folder)
    entity_bad = {k for k in want if k[0] != "roster_log"}
    every = {(t, r["topic"], r["partition"], r["offset"]) for t in M.ENTITY_LOGS for r in M.records(folder, t)}
    assert entity_bad | good.keys() == every and not (entity_bad & good.keys())


def test_change_stream(spark, folder):
    got = by_record(changes.change_stream(spark, folder).collect())
    want = {k: v for k, v in model_decoded(folder).items()
            if v[1] == "ok" and v[0]["key"] is not None and M.op_of(v[2]) != "COMMIT"}
    assert got.keys() == want.keys()
    for k, (r, _, env) in want.items():
        assert got[k]["operation"] == M.op_of(env)
        assert parsed(got[k]["row"]) == env["Columns"]


def _by_key(rows):
    return {(r["table"], r["key"]): r for r in rows}


def test_latest_by_key(spark, folder):
    got = _by_key(changes.latest_by_key(spark, folder).collect())
    want = {}
    for t in M.ENTITY_LOGS:
        for k, (r, status, env) in M.latest(folder, t).items():
            if status != "tomb":
                want[(t, k)] = (r["offset"], M.op_of(env), env["Columns"])
    assert got.keys() == want.keys()
    for k, (off, op, cols) in want.items():
        assert (got[k]["offset"], got[k]["operation"], parsed(got[k]["row"])) == (off, op, cols)


@pytest.mark.parametrize("variant", ["default", "skip_commits", "keep_deletes", "as_of"])
def test_current_table_variants(spark, folder, variant):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    if variant == "default":
        df, kw = changes.current_table(spark, folder), {}
    elif variant == "skip_commits":
        df, kw = changes.current_table_skip_commits(spark, folder), {"commits": "skip"}
    elif variant == "keep_deletes":
        df, kw = changes.current_table_keep_deletes(spark, folder), {"deletes": "keep"}
    else:
        df, kw = changes.current_table_as_of(spark, folder, "2025-01-01T00:00:00Z"), {"as_of": at}
    got = _by_key(df.collect())
    want = {(t, k): v for t in M.ENTITY_LOGS for k, v in M.current(folder, t, **kw).items()}
    assert got.keys() == want.keys()
    for k, (off, op, cols) in want.items():
        assert got[k]["offset"] == off and parsed(got[k]["row"]) == cols
        if variant == "keep_deletes":
            assert got[k]["operation"] == op


def test_skip_commits_keeps_every_default_live_row(spark, folder):
    a = _by_key(changes.current_table(spark, folder).collect())
    b = _by_key(changes.current_table_skip_commits(spark, folder).collect())
    assert all(k in b and b[k]["row"] == a[k]["row"] for k in a)


def test_compact_log(spark, folder):
    got = _by_key(changes.compact_logs(spark, folder).collect())
    want = {}
    for t in M.ALL_LOGS:
        for r in M.records(folder, t):
            if r["key"] is not None and ((t, r["key"]) not in want or r["offset"] > want[(t, r["key"])]["offset"]):
                want[(t, r["key"])] = r
    assert got.keys() == want.keys()
    assert all(got[k]["offset"] == r["offset"] and got[k]["value"] == r["value"] for k, r in want.items())


def test_message_filters(spark, folder):
    dec = model_decoded(folder)
    dc = by_record(changes.drop_commits(spark, folder).collect())
    assert dc.keys() == {k for k, v in dec.items() if v[1] == "tomb" or M.op_of(v[2]) != "COMMIT"}
    dn = by_record(changes.drop_null_records(spark, folder).collect())
    assert dn.keys() == {k for k, v in dec.items() if v[0]["key"] is not None and v[1] != "tomb"}
    dt_ = by_record(changes.deletes_to_tombstones(spark, folder).collect())
    assert dt_.keys() == dec.keys()
    for k, (r, status, env) in dec.items():
        is_delete = status == "ok" and M.op_of(env) == "DELETE"
        assert dt_[k]["tombstone"] == (status == "tomb" or is_delete)
        assert dt_[k]["operation"] == (None if status == "tomb" or is_delete else M.op_of(env))


def test_encode_messages_round_trip(spark, folder):
    from cdcflow.functions.envelope import decode

    enc = changes.encode_messages(spark, folder)
    again = decode(enc).where("not corrupt").collect()
    dec = model_decoded(folder)
    assert len(again) == len(dec)
    for r in again:
        _, status, env = dec[(r["table"], r["topic"], r["partition"], r["offset"])]
        if status == "tomb":
            assert r["value"] is None
        else:
            assert r["operation"] == M.op_of(env) and r["source_ms"] == env.get("Timestamp")
            assert r["primary_keys"] == env.get("PrimaryKeys")


def test_filter_table(spark, folder):
    got = {r["key"]: r for r in changes.filter_table(spark, folder).collect()}
    want = {k: v for k, v in M.current(folder, "address_log").items() if v[2].get("countryid") == "NL"}
    assert got.keys() == want.keys()


def test_rows_to_changes_law(spark, folder):
    from pyspark.sql import functions as F

    from cdcflow.functions.envelope import decode
    from cdcflow.operators.changelog import current_table

    out = changes.rows_to_changes(spark, folder, now_ms=1700000000000)
    assert {r["operation"] for r in out.collect()} == {"UPDATE"}
    env = F.to_json(F.struct(F.parse_json("row").alias("Columns"), F.col("source_ms").alias("Timestamp"),
                             F.col("operation").alias("Operation"), F.col("primary_keys").alias("PrimaryKeys")))
    logged = out.select("key", env.cast("binary").alias("value"), F.lit(0).alias("offset"))
    back = {r["key"]: r["cols"] for r in current_table(decode(logged)).select("key", F.to_json("cols").alias("cols")).collect()}
    want = M.current(folder, "person_log")
    assert back.keys() == want.keys()
    assert all(parsed(back[k]) == v[2] for k, v in want.items())


@pytest.mark.parametrize("stretch", [changes.HISTORY_STRETCH, 50])
def test_key_history(spark, folder, monkeypatch, stretch):
    monkeypatch.setattr(changes, "HISTORY_STRETCH", stretch)
    rows = changes.key_history(spark, folder).collect()
    got = {(r["table"], r["key"], r["version"]): r for r in rows}
    by_key = {}
    for (t, topic, partition, offset), (r, status, env) in model_decoded(folder).items():
        if r["key"] is not None:
            by_key.setdefault((t, r["key"]), []).append((offset, topic, partition, r, status, env))
    want = {(*k, i): v for k, vs in by_key.items() for i, v in enumerate(sorted(vs, key=lambda v: v[:3]), 1)}
    assert len(rows) == len(want) and got.keys() == want.keys()
    for k, (offset, _, _, r, status, env) in want.items():
        operation = M.op_of(env) if status == "ok" else None
        live = status == "ok" and operation not in ("DELETE", "COMMIT")
        g = got[k]
        assert (g["offset"], g["operation"], g["live"]) == (offset, operation, live)
        assert g["changed_at"].replace(tzinfo=None) == r["timestamp"].replace(tzinfo=None)
        assert parsed(g["row"]) == (env["Columns"] if live else None)
