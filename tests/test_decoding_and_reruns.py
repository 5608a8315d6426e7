"""Cases that once lost or aged rows. All records are made up for the tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from cdcflow.functions.envelope import decode, decode_list
from cdcflow.operators.changelog import current_table
from cdcflow.plans.denormalize import namespaced_documents
from cdcflow.plans.documents import document_lists_all_types, publish_document_lists
from cdcflow.plans.enrich import project_columns
from cdcflow.plans.ingest import upsert_current_tables
from cdcflow.plans.tables import LogFolder
from cdcflow.sources.logs import ENTITY_LOGS, LOG_SCHEMA
from cdcflow.streaming.stateless import stream_change_stream


def record(key, columns, offset, topic="REPLICATION-KNV-production-PERSON"):
    value = columns if isinstance(columns, str) else json.dumps({"Columns": columns, "Operation": "UPDATE"})
    return {"key": key, "value": bytearray(value.encode()), "topic": topic, "partition": 0, "offset": offset, "timestamp": None}


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in LOG_SCHEMA.fieldNames()) for r in rows], LOG_SCHEMA)


def test_long_text_is_a_valid_newest_row(spark):
    old = frame(spark, [record("D1", {"data": "old"}, 1)])
    new = frame(spark, [record("D1", "{}", 2)]).withColumn(
        "value", F.concat(F.lit('{"Columns":{"data":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"},"Operation":"UPDATE"}')).cast("binary"))
    row = current_table(decode(old.unionByName(new))).select(F.length(F.col("cols")["data"].cast("string")).alias("n")).collect()
    assert [r.n for r in row] == [21_000_000]


def test_repeated_member_names_and_broken_values(spark):
    values = ['{"Columns":{"a":1,"b":2,"a":3}}', '{"Columns":{"a":1', '{"Columns":{"a":1}} x', '{"Columns":{"a":1,"a":2}} {}', '{"Columns":{"a":1}},{"Columns":{}}', "[]",
              "{'Columns':{'a':1}}", '{"Columns":{"a":NaN}}', '{"Columns":{"a":1}}] junk', '{"Columns":{"a":1}}],"v":[{"Columns":{"b":2}}', '{"Columns":{"a":1}}}, {"v":{"Columns":{}}']
    found = decode(frame(spark, [record(str(i), v, i) for i, v in enumerate(values)]))
    rows = {r.key: (r.corrupt, r.cols) for r in found.select("key", "corrupt", F.to_json("cols").alias("cols")).collect()}
    assert json.loads(rows["0"][1]) == {"a": 3, "b": 2}
    assert not rows["0"][0]
    assert all(rows[str(i)][0] for i in range(1, len(values)))


def test_lists_with_long_texts_and_repeated_names(spark):
    one = '[{"Columns":{"a":1,"b":[[2]]}} ]'
    values = [one, '[{"Columns":{"a":1,"a":2},"Key":"K"}]', one + " x", one + "] x", '[{"Columns":{"a":1,"a":2}}]] x', "[{'Columns':{}}]", '[{"Columns":1}]', "{}"]
    long = frame(spark, [record("long", "{}", 9)]).withColumn(
        "value", F.concat(F.lit('[{"Columns":{"data":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}}]')).cast("binary"))
    found = decode_list(frame(spark, [record(str(i), v, i) for i, v in enumerate(values)]).unionByName(long))
    shown = found.select("key", "corrupt", F.to_json(F.col("elements")[0]["cols"]).alias("cols"), F.col("elements")[0]["key"].alias("element")).collect()
    rows = {r.key: r for r in shown}
    assert {k for k, r in rows.items() if not r.corrupt} == {"0", "1", "long"}
    assert (rows["1"].cols, rows["1"].element) == ('{"a":2}', "K")
    assert len(rows["long"].cols) == 21_000_000 + len('{"data":""}')


def folder(spark, path, **logs):
    for log in ENTITY_LOGS:
        frame(spark, logs.get(log, [])).write.mode("append").parquet(f"{path}/{log}.parquet")
    return str(path)


def test_one_key_in_two_namespaces(spark, tmp_path):
    persons = [record("P1", {"personid": "P1", "club": t}, i, f"REPLICATION-{t}-production-PERSON") for i, t in enumerate(["KNV", "HBF"])]
    found = namespaced_documents(LogFolder(spark, folder(spark, tmp_path, person_log=persons))).collect()
    assert {(r.tenant, json.loads(r.document)["club"]) for r in found} == {("KNV", "KNV"), ("HBF", "HBF")}


def test_tables_built_from_nothing_before_the_cut(spark, tmp_path):
    row = {**record("P1", {"personid": "P1"}, 1), "timestamp": datetime(2025, 3, 1)}
    found = upsert_current_tables(spark, folder(spark, tmp_path, person_log=[row]), cut="2024-01-01T00:00:00Z", batches=1, target=str(tmp_path / "out"))
    assert [r.key for r in found.collect()] == ["P1"]


def test_second_run_on_a_target_adds_new_records(spark, tmp_path):
    logs = folder(spark, tmp_path / "in", person_log=[record("P1", {"a": 1}, 1)])
    target = str(tmp_path / "out")
    assert {r.key for r in stream_change_stream(spark, logs, target).collect()} == {"P1"}
    folder(spark, tmp_path / "in", person_log=[record("P2", {"a": 1}, 2)])
    assert {r.key for r in stream_change_stream(spark, logs, target).collect()} == {"P1", "P2"}


def test_numbers_read_as_written(spark, tmp_path):
    value = r'{"Columns":{"a":3.10,"b":1e-05,"c":-7,"d":"x \" 1.50","e":0.12345678901234567891,"f":{"n":[1,2]},"g2":true,"h":null}}'
    found = project_columns(spark, folder(spark, tmp_path, person_log=[record("P1", value, 1)])).collect()
    assert {r.name: (r.type, r.value) for r in found} == {
        "a": ("decimal", "3.10"), "b": ("decimal", "1e-05"), "c": ("integer", "-7"), "d": ("string", 'x " 1.50'),
        "e": ("decimal", "0.12345678901234567891"), "f": ("object", '{"n":[1,2]}'), "g2": ("boolean", "true"), "h": ("null", None)}


def test_owner_without_documents_leaves_the_published_lists(spark, tmp_path):
    document = lambda key, owner, at, data="x": record(key, {"objectid": owner, "objecttype": "photo", "data": data}, at)
    first = folder(spark, tmp_path / "first", document_log=[document("D1", "O1", 1), document("D2", "O2", 2)])
    second = folder(spark, tmp_path / "second", document_log=[document("D1", "O1", 3, None), document("D2", "O2", 2)])
    none = folder(spark, tmp_path / "none")
    for publish in (publish_document_lists, document_lists_all_types):
        owners = lambda logs, n: {r.objectid for r in publish(spark, logs, target=str(tmp_path / publish.__name__), publication=n).collect()}
        assert owners(first, 1) == {"O1", "O2"}
        assert owners(second, 2) == {"O2"}
        assert owners(second, 2) == {"O2"}  # a rerun keeps the removal
        assert owners(none, 2) == set()  # and one without rows replaces all it wrote
        assert owners(first, 3) == {"O1", "O2"}
