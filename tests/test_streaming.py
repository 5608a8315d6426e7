"""Streaming views against their batch counterparts.

Each log is cut into several files in shuffled order, read one file per
micro-batch, and the query is stopped and restarted halfway; the compacted
output must equal the batch result over the whole input.
"""

import json
import os
import random

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest

from cdcflow.plans import anonymize as A
from cdcflow.plans import changes, documents
from cdcflow.plans import denormalize as D
from cdcflow.plans.tables import LogFolder
from cdcflow.streaming import published, stateless
from tests.conftest import data_root, parsed

LOGS = ["person_log", "address_log", "person_address_log", "attribute_log", "document_log", "geo_log", "roster_log"]


def split_logs(src: str, parts: int = 4, seed: int = 7, logs=LOGS) -> dict:
    """Cut each log into shuffled parts: table -> list of Arrow tables."""
    rng = random.Random(seed)
    out = {}
    for t in logs:
        table = pq.read_table(f"{src}/{t}.parquet")
        idx = list(range(table.num_rows))
        rng.shuffle(idx)
        out[t] = [table.take(pa.array(idx[i::parts], type=pa.int64())) for i in range(parts)]
    return out


def write_parts(parts: dict, folder: str, which) -> None:
    for t, chunks in parts.items():
        os.makedirs(f"{folder}/{t}.parquet", exist_ok=True)
        for i, chunk in enumerate(chunks):
            if i in which:
                pq.write_table(chunk, f"{folder}/{t}.parquet/part-{i}.parquet")


@pytest.fixture(scope="module")
def split(tmp_path_factory):
    """The odd tables cut into parts, and a folder holding all of them for the batch side."""
    parts = split_logs(os.path.join(data_root(), "odd"))
    every = str(tmp_path_factory.mktemp("split") / "all")
    write_parts(parts, every, range(4))
    return parts, every


def run_twice(fn, split, tmp_path, **kw):
    """Run a streaming job on half of the files, add the rest to the same folder and run again."""
    parts, _ = split
    logs = str(tmp_path / "logs")
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_parts(parts, logs, {0, 1})
    fn(**kw, logs_dir=logs, target=target, checkpoint=ckpt, max_files_per_trigger=1)
    write_parts(parts, logs, {2, 3})
    return fn(**kw, logs_dir=logs, target=target, checkpoint=ckpt, max_files_per_trigger=1)


def _live(rows, key, value):
    return {tuple(r[k] for k in key): r for r in rows if r[value] is not None}


def _docs_equal(a, b, member="addresses"):
    a, b = parsed(a), parsed(b)
    a[member] = a.get(member) or []
    b[member] = b.get(member) or []
    return a == b


def test_documents_from_published_masked_logs(spark, split, tmp_path):
    run = lambda **kw: published.stream_anonymized_denormalize(spark, salt="pepper", **kw)
    out = run_twice(run, split, tmp_path).collect()
    want = {r["key"]: r for r in A.anonymized_denormalize(spark, split[1], salt="pepper").collect()}
    got = {k[0]: v for k, v in _live(out, ["key"], "document").items()}
    assert got.keys() == want.keys()
    assert all(got[k]["address_count"] == w["address_count"] and _docs_equal(got[k]["document"], w["document"]) for k, w in want.items())
    plain = {r["key"]: r["address_count"] for r in D.denormalize(LogFolder(spark, split[1])).collect()}
    assert {k: r["address_count"] for k, r in got.items()} == plain


def test_documents_of_each_namespace(spark, tmp_path):
    parts = split_logs(os.path.join(data_root(), "odd"), logs=published.CLUB_LOGS.values())
    late = pa.compute.match_substring(parts["club_person_log"][0]["topic"], "OLB")
    assert pa.compute.sum(late).as_py() > 0
    for chunks in parts.values():  # one namespace first appears in the second run
        for i in (0, 1):
            is_late = pa.compute.match_substring(chunks[i]["topic"], "OLB")
            chunks[i + 2] = pa.concat_tables([chunks[i + 2], chunks[i].filter(is_late)])
            chunks[i] = chunks[i].filter(pa.compute.invert(is_late))
    every = str(tmp_path / "all")
    write_parts(parts, every, range(4))
    out = run_twice(lambda **kw: published.stream_namespaced_denormalize(spark, **kw), (parts, every), tmp_path).collect()
    batch = D.namespaced_documents(LogFolder(spark, paths={log: f"{every}/{t}.parquet" for log, t in published.CLUB_LOGS.items()}))
    want = {(r["tenant"], r["deployment"], r["key"]): r for r in batch.collect()}
    got = _live(out, ["tenant", "deployment", "key"], "document")
    assert got.keys() == want.keys() and len({k[:2] for k in want}) > 3
    assert all(got[k]["address_count"] == w["address_count"] and _docs_equal(got[k]["document"], w["document"]) for k, w in want.items())
    assert {f"topic={t}-{d}-persondocument" for t, d, _ in want} <= set(os.listdir(tmp_path / "out"))


def test_stateless_streams(spark, split, tmp_path):
    every = split[1]
    key = ("table", "topic", "partition", "offset")
    out = run_twice(lambda **kw: stateless.stream_change_stream(spark, **kw), split, tmp_path / "c").collect()
    want = changes.change_stream(spark, every).collect()
    assert len(out) == len({tuple(r[k] for k in key) for r in out})
    assert {tuple(r[k] for k in key): parsed(r["row"]) for r in out} == {tuple(r[k] for k in key): parsed(r["row"]) for r in want}

    out = run_twice(lambda **kw: stateless.stream_ingest_change_logs(spark, **kw), split, tmp_path / "i").collect()
    want = changes.decode_messages(spark, every).collect()
    assert len(out) == len(want)
    assert {tuple(r[k] for k in key) for r in out} == {tuple(r[k] for k in key) for r in want}

    out = run_twice(lambda **kw: stateless.stream_anonymize_logs(spark, **kw), split, tmp_path / "a").collect()
    want = A.anonymize_logs(spark, every).collect()
    assert len(out) == len(want)
    assert {tuple(r[k] for k in key): (r["operation"], parsed(r["columns"])) for r in out} == \
        {tuple(r[k] for k in key): (r["operation"], parsed(r["columns"])) for r in want}


# Made-up registry changes for the move-between-parents scenario; one change per file.
STEPS = [
    ("person_log", "P1", {"personid": "P1", "name": "Ann"}),
    ("address_log", "A1", {"addressid": "A1", "street": "Oak"}),
    ("person_address_log", "A1", {"addressid": "A1", "personid": "P1"}),
    ("person_address_log", "A2", {"addressid": "A2", "personid": "P1"}),
    ("address_log", "A2", {"addressid": "A2", "street": "Elm"}),
    ("address_log", "A1", {"addressid": "A1", "street": "Ash"}),
    ("person_address_log", "A1", {"addressid": "A1", "personid": "P2"}),
    ("person_log", "P2", {"personid": "P2", "name": "Bob"}),
    ("address_log", "A2", None),
    ("person_log", "P2", None),
    ("person_log", "P2", {"personid": "P2", "name": "Bob"}),
]


def _write_step(folder, i, table, key, cols, written_as=None):
    value = None
    if cols is not None:
        value = json.dumps({"Columns": cols, "Timestamp": 1700000000000 + i, "Operation": "UPDATE", "PrimaryKeys": [list(cols)[0]]})
        for number, text in (written_as or {}).items():
            value = value.replace(number, text)
        value = value.encode()
    schema = pa.schema([("key", pa.string()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    t = pa.table({"key": [key], "value": [value], "topic": [f"REPLICATION-T-test-{table}"], "partition": [0],
                  "offset": [i], "timestamp": [1700000000000000 + i]}, schema=schema)
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    pq.write_table(t, f"{folder}/{table}.parquet/step-{i:02d}.parquet")


def _emitted(spark, fn, tmp_path, tables, steps):
    """What each single record makes a stream emit: row of (key, ...) by step."""
    logs, target, ckpt = (str(tmp_path / d) for d in ("logs", "out", "ckpt"))
    for t in tables:
        os.makedirs(f"{logs}/{t}.parquet", exist_ok=True)
    seen, found = set(), []
    for i, (table, key, cols) in enumerate(steps):
        _write_step(logs, i, table, key, cols, {"0.5": "0.12345678901234567891"})
        fn(spark, logs, target=target, checkpoint=ckpt)
        rows = spark.read.parquet(target).collect()
        found.append([r for r in rows if (r["key"], r["version"]) not in seen])
        seen |= {(r["key"], r["version"]) for r in rows}
    return found


def test_stream_read_logs_equals_batch_read(spark, split, tmp_path):
    out = run_twice(lambda **kw: stateless.stream_read_logs(spark, tables=LOGS, **kw), split, tmp_path).collect()
    want = changes.read_all_logs(spark, split[1], tables=LOGS).collect()
    key = ("table", "topic", "partition", "offset")
    assert len(out) == len(want)
    assert {tuple(r[k] for k in key): (r["key"], r["value"]) for r in out} == \
        {tuple(r[k] for k in key): (r["key"], r["value"]) for r in want}


class _CountedState:
    """Stands in for the state store and counts its calls."""

    def __init__(self):
        self.value, self.calls = None, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value
