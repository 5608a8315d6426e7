"""A plain-Python model of the change-log semantics, used as the expected side of tests.

It reads the Parquet logs with pyarrow and applies each rule record by record,
with no Spark involved, so it checks the distributed plans independently.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow.parquet as pq

ENTITY_LOGS = ["person_log", "address_log", "person_address_log", "attribute_log", "document_log", "geo_log"]
ALL_LOGS = ENTITY_LOGS + ["roster_log"]


@lru_cache(maxsize=None)
def records(folder: str, table: str) -> tuple:
    """Distinct records of a log, as dicts (copies share topic, partition and offset)."""
    seen = {}
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return tuple(seen.values())


def decode(value):
    """('tomb', None), ('bad', None) or ('ok', envelope dict)."""
    if value is None:
        return "tomb", None
    try:
        env = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad", None
    if not isinstance(env, dict) or not isinstance(env.get("Columns"), dict):
        return "bad", None
    return "ok", env


def decode_list(value):
    if value is None:
        return "ok", []
    try:
        arr = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad", None
    if not isinstance(arr, list) or not all(isinstance(e, dict) and isinstance(e.get("Columns"), dict) for e in arr):
        return "bad", None
    return "ok", arr


def op_of(env):
    op = env.get("Operation")
    return None if op is None else (op if isinstance(op, str) else json.dumps(op))


def latest(folder, table, as_of=None, skip_commits=False, lists=False):
    """Per key, the highest-offset valid record: key -> (record, status, decoded)."""
    best = {}
    for r in records(folder, table):
        if r["key"] is None:
            continue
        if as_of is not None and r["timestamp"] > as_of:
            continue
        status, env = (decode_list if lists else decode)(r["value"])
        if status == "bad":
            continue
        if skip_commits and status == "ok" and op_of(env) == "COMMIT":
            continue
        k = r["key"]
        if k not in best or r["offset"] > best[k][0]["offset"]:
            best[k] = (r, status, env)
    return best


def current(folder, table, commits="hide", deletes="remove", as_of=None):
    """key -> (offset, operation, columns) of live keys."""
    out = {}
    for k, (r, status, env) in latest(folder, table, as_of, skip_commits=(commits == "skip")).items():
        if status == "tomb":
            continue
        op = op_of(env)
        if op == "COMMIT" and commits == "hide":
            continue
        if op == "DELETE" and deletes == "remove":
            continue
        out[k] = (r["offset"], op, env["Columns"])
    return out


def person_documents(folder, link_deletes="remove", as_of=None):
    persons = current(folder, "person_log", as_of=as_of)
    links = current(folder, "person_address_log", deletes=link_deletes, as_of=as_of)
    addresses = current(folder, "address_log", deletes=link_deletes, as_of=as_of)
    lists = {}
    for k, (_, _, link) in links.items():
        if k in addresses and link.get("personid") is not None:
            lists.setdefault(link["personid"], []).append((k, {**link, **addresses[k][2]}))
    out = {}
    for k, (_, _, p) in persons.items():
        items = sorted(lists.get(k, []), key=lambda x: x[0].encode("utf-8"))
        doc = dict(p)
        doc["addresses"] = [m for _, m in items]
        out[k] = (doc, len(items))
    return out


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def lower_name(s: str) -> str:
    return s.lower()
