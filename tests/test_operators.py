"""Operator edge cases on small rows built here (all values are made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.functions.envelope import decode, decode_list, encode_list, encode_value
from cdcflow.functions.masking import mask_row
from cdcflow.operators import changelog as C
from cdcflow.operators import joins as J
from cdcflow.operators import lists as L


def env(cols, op="UPDATE", ts=1700000000000):
    body = {"Columns": cols, "Timestamp": ts, "PrimaryKeys": ["id"]}
    if op is not None:
        body["Operation"] = op
    return json.dumps(body).encode()


def log(spark, rows):
    """rows: (key, offset, value bytes or None)."""
    return spark.createDataFrame(
        [(k, v, "REPLICATION-T-d-X", 0, o) for k, o, v in rows],
        "key string, value binary, topic string, partition int, offset bigint",
    )


CASES = {
    # name: (changes in offset order, change_stream rows, current, skip commits, keep deletes)
    "two updates": ([("UPDATE", "a"), ("UPDATE", "b")], 2, "b", "b", "b"),
    "older timestamp": ([("UPDATE", "a"), ("UPDATE@old", "b")], 2, "b", "b", "b"),
    "delete": ([("UPDATE", "a"), ("DELETE", "a")], 2, None, None, "a"),
    "delete then update": ([("UPDATE", "a"), ("DELETE", "a"), ("UPDATE", "c")], 3, "c", "c", "c"),
    "tombstone": ([("UPDATE", "a"), ("TOMB", None)], 1, None, None, None),
    "commit": ([("UPDATE", "a"), ("COMMIT", "a")], 1, None, "a", None),
    "null operation": ([(None, "a")], 1, "a", "a", "a"),
    "corrupt last": ([("UPDATE", "a"), ("JUNK", None)], 1, "a", "a", "a"),
    "lower-case delete": ([("UPDATE", "a"), ("delete", "b")], 2, "b", "b", "b"),
}


def _build(spark, changes):
    rows = []
    for i, (op, v) in enumerate(changes):
        if op == "TOMB":
            value = None
        elif op == "JUNK":
            value = b"\xff\xfe{not json"  # deliberately corrupted bytes, made up for the test
        elif op == "UPDATE@old":
            value = env({"id": "k", "v": v}, "UPDATE", ts=1)
        else:
            value = env({"id": "k", "v": v}, op)
        rows.append(("k", 10 + i * 7, value))
    return decode(log(spark, rows))


@pytest.mark.parametrize("case", sorted(CASES))
def test_log_to_table(spark, case):
    changes, n_stream, current, skip, keep = CASES[case]
    d = _build(spark, changes)

    def v(df):
        got = [json.loads(r["j"])["v"] for r in df.select(F.to_json("cols").alias("j")).collect()]
        return got[0] if got else None

    assert C.change_stream(d).count() == n_stream
    assert v(C.current_table(d)) == current
    assert v(C.current_table(d, commits="skip")) == skip
    assert v(C.current_table(d, deletes="keep")) == keep


def test_null_key_is_never_a_row(spark):
    d = decode(log(spark, [(None, 1, env({"id": "k", "v": "a"}))]))
    assert C.change_stream(d).count() == 0 and C.current_table(d).count() == 0


def test_corrupt_values_are_not_tombstones(spark):
    d = decode(log(spark, [("k", 1, b""), ("k", 2, b'{"Columns": 5}'), ("k", 3, b'{"Columns": {"id": "k"'), ("k", 4, None)]))
    got = {r["offset"]: (r["tombstone"], r["corrupt"]) for r in d.collect()}
    assert got == {1: (False, True), 2: (False, True), 3: (False, True), 4: (True, False)}


def test_encode_keeps_tombstones_null(spark):
    d = decode(log(spark, [("k", 1, env({"id": "k", "n": None})), ("k", 2, None)]))
    out = {r["offset"]: r["v"] for r in d.select("offset", encode_value(d).alias("v")).collect()}
    assert out[2] is None
    assert json.loads(out[1])["Columns"] == {"id": "k", "n": None}


def _bag(spark, rows, schema="key string, j string"):
    df = spark.createDataFrame(rows, schema)
    return df.select("key", F.expr(f"try_variant_get(parse_json(j), '$', '{R.ROW_TYPE}')").alias("cols"))


def test_documents_of_type(spark):
    docs = _bag(spark, [
        ("d1", '{"objectid": "o1", "objecttype": "photo", "data": "p"}'),
        ("d2", '{"objectid": "o1", "objecttype": "photo", "data": "q"}'),
        ("d3", '{"objectid": "o1", "objecttype": "note", "data": "r"}'),
        ("d4", '{"objectid": "o2", "objecttype": "photo", "data": null}'),
        ("d5", '{"objectid": null, "objecttype": "photo", "data": "s"}'),
        ("d6", '{"objectid": "o3", "objecttype": "PHOTO", "data": "t"}'),
    ])
    got = {r["parent"]: r["child_keys"] for r in L.documents_of_type(docs, "photo").collect()}
    assert got == {"o1": ["d1", "d2"]}


def test_list_add_and_remove(spark):
    df = spark.createDataFrame([(["a", "b"], ["b"], ["a", "a", "b", "c", "c"], ["c"], ["a"], ["a"], None, ["a"])],
                               "s1 array<string>, b1 array<string>, s2 array<string>, b2 array<string>, "
                               "s3 array<string>, b3 array<string>, s4 array<string>, b4 array<string>")
    def ident(e):
        return e

    r = df.select(
        L.list_add(F.col("s1"), F.col("b1")).alias("add"),
        L.list_remove(F.col("s2"), F.col("b2"), ident).alias("r2"),
        L.list_remove(F.col("s3"), F.col("b3"), ident).alias("r3"),
        L.list_remove(F.col("s4"), F.col("b4"), ident).alias("r4"),
        L.list_remove(F.col("s1"), F.lit(None).cast("array<string>"), ident).alias("r5"),
    ).first()
    assert r["add"] == ["a", "b", "b"]
    assert r["r2"] == ["a", "a", "b"] and r["r3"] == [] and r["r4"] == [] and r["r5"] == ["a", "b"]


def test_attach_fields_and_field(spark):
    persons = _bag(spark, [("p1", '{"personid": "p1", "color": "green"}'), ("p2", '{"personid": "p2"}'),
                           ("p3", '{"personid": "p3"}'), ("p4", '{"personid": "p4"}')])
    attrs = _bag(spark, [
        ("t1", '{"personid": "p1", "name": "Color", "value": "red", "position": 1}'),
        ("t2", '{"personid": "p1", "name": "SIZE", "value": "L", "position": 2}'),
        ("t3", '{"personid": "p1", "name": "color", "value": "blue", "position": 3}'),
        ("t4", '{"personid": "p2", "name": "color", "value": "red", "position": 1}'),
        ("t5", '{"personid": "p2", "name": "color", "value": null, "position": 2}'),
        ("t6", '{"personid": "p3", "name": null, "value": "x", "position": 1}'),
    ]).withColumn("offset", F.expr("cast(substr(key, 2) as bigint)"))
    pivot = J.pivot_attributes(attrs, "personid", "name", "value", "position")
    got = {r["key"]: (r["attrs_json"], json.loads(r["j"])) for r in
           J.attach_fields(persons, pivot).select("key", "attrs_json", F.to_json("cols").alias("j")).collect()}
    assert got["p1"] == ({"color": '"blue"', "size": '"L"'}, {"personid": "p1", "color": "blue", "size": "L"})
    assert got["p2"] == ({"color": None}, {"personid": "p2", "color": None})
    assert got["p3"] == ({}, {"personid": "p3"}) and got["p4"] == ({}, {"personid": "p4"})
    one = {r["key"]: json.loads(r["j"]) for r in
           J.attach_field(persons, attrs, "personid", "name", "value").select("key", F.to_json("cols").alias("j")).collect()}
    assert one["p1"] == {"personid": "p1", "color": "blue"}
    assert one["p2"] == {"personid": "p2", "color": None}
    assert one["p3"] == {"personid": "p3"} and one["p4"] == {"personid": "p4"}


def test_nest_one_guards(spark):
    parents = _bag(spark, [("k1", '{"addressid": "A1", "zipcode": "1"}'), ("k2", '{"addressid": "A2", "latitude": 52.1}'),
                           ("k3", '{"addressid": "A3"}'), ("k4", '{"addressid": "A4"}')])
    children = _bag(spark, [("k1", '{"zipcode": "2", "latitude": 52.1}'), ("k2", '{"latitude": 1.0}'),
                            ("k4", '{"addressid": "A9", "zipcode": "3"}'), ("k5", '{"zipcode": "4"}')])
    out = J.nest_one(parents, children, "geo", reject_parent=lambda p: J.present(p, "latitude"),
                     child_replaces=lambda c: J.present(c, "addressid"))
    got = {r["key"]: (r["replaced"], json.loads(r["j"])) for r in out.select("key", "replaced", F.to_json("cols").alias("j")).collect()}
    assert got == {
        "k1": (False, {"addressid": "A1", "zipcode": "1", "geo": {"zipcode": "2", "latitude": 52.1}}),
        "k3": (False, {"addressid": "A3"}),
        "k4": (True, {"addressid": "A9", "zipcode": "3"}),
    }


def test_masking_rules(spark):
    # Made-up personal data for the test.
    df = _bag(spark, [("P1", '{"id": "P1", "id2": "K22", "name": "Ann Lee", "empty": "", "emoji": "a\\ud83d\\ude00",'
                             ' "n": 7, "big": 7, "born": "2000-01-01 10:00:00.000000", "score": 1.5, "ok": true, "gone": null}')])
    types = {"id": "string", "id2": "string", "name": "string", "empty": "string", "emoji": "string", "n": "int",
             "big": "bigint", "born": "timestamp", "score": "double", "ok": "boolean", "gone": "string"}
    masked = df.select(mask_row(F.col("cols"), F.col("key"), types, F.array(F.lit("id")), "2025-07-01T00:00:00Z", "s").alias("m"))
    m = json.loads(masked.select(F.to_json("m")).first()[0])
    assert m["id"] == "P1" and m["id2"] == "xxx" and m["name"] == "xxxxxxx" and m["empty"] == ""
    assert m["emoji"] == "xxx" and m["born"] == "2025-07-01 00:00:00.000000"
    assert isinstance(m["n"], int) and -(2**31) <= m["n"] < 2**31 and isinstance(m["big"], int)
    assert m["score"] is None and m["ok"] is None and m["gone"] is None
    again = json.loads(masked.select(F.to_json("m")).first()[0])
    assert again == m


def test_list_envelopes_round_trip(spark):
    value = json.dumps([{"Columns": {"personid": "p1", "n": 1}, "Timestamp": 5, "Operation": "UPDATE", "PrimaryKeys": ["personid"]},
                        {"Columns": {"personid": "p1", "n": 1}, "Timestamp": 5, "Operation": "UPDATE", "PrimaryKeys": ["personid"]}]).encode()
    d = decode_list(log(spark, [("t", 1, value), ("t", 2, None), ("t", 3, b"[1, 2]"), ("t", 4, b"[]")]))
    got = {r["offset"]: (r["corrupt"], r["n"]) for r in d.select("offset", "corrupt", F.size("elements").alias("n")).collect()}
    assert got == {1: (False, 2), 2: (False, 0), 3: (True, None), 4: (False, 0)}
    enc = d.where("offset = 1").select(encode_list(F.col("elements")).alias("v")).first()["v"]
    assert json.loads(enc) == json.loads(value)


def test_filter_changes_retracts_rows_that_stop_matching(spark):
    rows = [("k", 1, env({"id": "k", "country": "NL"})), ("k", 2, env({"id": "k", "country": "BE"})),
            ("j", 1, env({"id": "j", "country": "NL"}))]
    d = decode(log(spark, rows))
    f = C.filter_changes(d, R.member("cols", "country") == F.lit("NL"))
    assert {r["key"] for r in C.current_table(f).collect()} == {"j"}
    assert {(r["key"], r["offset"]): r["tombstone"] for r in f.collect()} == {("k", 1): False, ("k", 2): True, ("j", 1): False}


def test_kafka_sink_columns(spark):
    from cdcflow.sources.logs import kafka_sink_columns

    df = spark.createDataFrame([("k", None, "t")], "key string, value string, topic string")
    out = kafka_sink_columns(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "binary", "string"]
    assert out.first()["value"] is None
