"""From change logs to tables.

A *change frame* is a decoded log (see ``cdcflow.functions.envelope.decode``):
one row per record with ``key``, ``offset``, ``tombstone``, ``corrupt``,
``operation`` and ``cols``. A *current table* holds one row per live key.

"Latest" always means the highest offset of a key, never the envelope
timestamp. The latest record per key is found with ``row_number() == 1`` over a
window partitioned by key; Spark plans a partial top-1 before the shuffle, so a
key that is republished very often sends at most one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.envelope import COMMIT, DELETE

# Columns of a change frame that a current table does not carry: the raw bytes
# (kept only for the quarantine) and the flags consumed by the window.
NOT_CARRIED = {"value", "tombstone", "corrupt"}


def is_op(name: str) -> Column:
    """Exact, case-sensitive operation test that is FALSE (not NULL) for NULL."""
    return F.col("operation").eqNullSafe(F.lit(name))


def drop_commits(changes: DataFrame) -> DataFrame:
    """Remove COMMIT markers; NULL operations (tombstones included) pass."""
    return changes.where(~is_op(COMMIT))


def drop_null_records(changes: DataFrame) -> DataFrame:
    """Remove records without a key or without a value (tombstones)."""
    return changes.where(F.col("key").isNotNull() & ~F.col("tombstone"))


def deletes_to_tombstones(changes: DataFrame) -> DataFrame:
    """Turn each DELETE message into a tombstone with a NULL message."""
    delete = is_op(DELETE)
    out = changes.withColumn("tombstone", F.col("tombstone") | delete)
    for c in ("operation", "source_ms", "primary_keys", "cols"):
        if c in changes.columns:
            out = out.withColumn(c, F.when(~delete, F.col(c)))
    return out


def change_stream(changes: DataFrame) -> DataFrame:
    """Every change as a separate fact: no NULL keys, tombstones, corrupt values or COMMITs.

    Stateless, so the same code serves batch and streaming frames.
    """
    return drop_commits(
        changes.where(F.col("key").isNotNull() & ~F.col("tombstone") & ~F.col("corrupt"))
    )


def _latest(changes: DataFrame, partition_by: list[str]) -> DataFrame:
    """Highest-offset valid record per key; keys with only corrupt records drop out.

    Corrupt records are ranked last inside the window instead of being filtered
    before it: a filter there would be pushed below the JSON parse and parse
    every value a second time. Every other column of the input is carried, so
    callers can slim rows (derive flags, drop large members) before the shuffle.
    """
    keep = [c for c in changes.columns if c not in NOT_CARRIED] + ["tombstone", "corrupt"]
    rank = F.when(~F.col("corrupt"), F.col("offset"))
    w = Window.partitionBy(*partition_by).orderBy(rank.desc_nulls_last())
    return (
        changes.select(*keep)
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & ~F.col("corrupt"))
        .drop("_rn", "corrupt")
    )


def latest_by_key(changes: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Last message per key whatever its operation; a trailing tombstone removes the key."""
    latest = _latest(changes.where(F.col("key").isNotNull()), partition_by or ["key"])
    return latest.where(~F.col("tombstone")).drop("tombstone")


def current_table(
    changes: DataFrame,
    commits: str = "hide",
    deletes: str = "remove",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Live row of every key.

    ``commits="hide"``: a COMMIT as latest record removes the key (markers are
    filtered after taking the latest message, as a keyed table of the log does);
    ``commits="skip"`` drops markers first, so they never hide a row.
    ``deletes="remove"``: a DELETE as latest record removes the key;
    ``deletes="keep"`` keeps it as a live row with the DELETE message's columns.
    A tombstone always removes the key. Any other operation, NULL included, is
    an upsert. Corrupt records and NULL keys never count.
    """
    if commits not in ("hide", "skip"):
        raise ValueError("commits must be 'hide' or 'skip'")
    if deletes not in ("remove", "keep"):
        raise ValueError("deletes must be 'remove' or 'keep'")
    valid = changes.where(F.col("key").isNotNull())
    if commits == "skip":
        # A COMMIT marker is ranked like a corrupt record: it never wins.
        valid = valid.withColumn("corrupt", F.col("corrupt") | is_op(COMMIT))
    latest = _latest(valid, partition_by or ["key"])
    dead = F.col("tombstone")
    if commits == "hide":
        dead = dead | is_op(COMMIT)
    if deletes == "remove":
        dead = dead | is_op(DELETE)
    return latest.where(~dead).drop("tombstone")


def removed_keys(changes: DataFrame) -> DataFrame:
    """``key`` of every key whose last record, COMMIT markers aside, is a tombstone or a DELETE."""
    valid = changes.where(F.col("key").isNotNull()).withColumn("corrupt", F.col("corrupt") | is_op(COMMIT))
    latest = _latest(valid.select("key", "offset", "operation", "tombstone", "corrupt"), ["key"])
    return latest.where(F.col("tombstone") | is_op(DELETE)).select("key")


def compact(records: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Broker-style compaction: the highest-offset record of every non-NULL key, as stored."""
    w = Window.partitionBy(*(partition_by or ["key"])).orderBy(F.col("offset").desc())
    return (
        records.where(F.col("key").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def filter_changes(changes: DataFrame, predicate: Column) -> DataFrame:
    """Filter a change frame the way a filtered table behaves.

    A message that does not meet ``predicate`` becomes a tombstone instead of
    disappearing, so a key whose new version stops matching is retracted
    downstream rather than left at its older, matching version. Stateless, so
    it serves batch and streaming frames alike.
    """
    drop = ~F.col("tombstone") & ~F.col("corrupt") & ~F.coalesce(predicate, F.lit(False))
    out = changes.withColumn("tombstone", F.col("tombstone") | drop)
    for c in ("operation", "source_ms", "primary_keys", "cols"):
        if c in changes.columns:
            out = out.withColumn(c, F.when(~drop, F.col(c)))
    return out


def filter_table(table: DataFrame, predicate: Column) -> DataFrame:
    """Keep current rows meeting a predicate.

    Applied to the latest row only, so a row that stops matching is retracted
    rather than replaced by an older matching version.
    """
    return table.where(F.coalesce(predicate, F.lit(False)))
