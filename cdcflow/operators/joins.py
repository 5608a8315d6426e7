"""Joins and enrichment between current tables.

Every join is an equi-join on record keys. Current tables come out of a window
partitioned by key, so joining two of them on ``key`` reuses that partitioning
and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions import rows as R

RowTest = Callable[[Column], Column]


def present(row: Column, name: str) -> Column:
    """Member is present and not JSON null."""
    v = row.getItem(name)
    return v.isNotNull() & ~F.is_variant_null(v)


def join_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner one-to-one join on ``key``; ``cols`` merges both rows, the right winning.

    Output: key, left_cols, right_cols, cols.
    """
    l = left.select("key", F.col("cols").alias("left_cols"))
    r = right.select("key", F.col("cols").alias("right_cols"))
    return l.join(r, "key", "inner").withColumn("cols", R.merge("left_cols", "right_cols"))


def merge_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left merge on ``key``: add the right row's members; a missing right row leaves the left.

    Output: key, matched, cols.
    """
    l = left.select("key", F.col("cols").alias("left_cols"))
    r = right.select("key", F.col("cols").alias("right_cols"))
    return l.join(r, "key", "left").select(
        "key",
        F.col("right_cols").isNotNull().alias("matched"),
        R.merge("left_cols", "right_cols").alias("cols"),
    )


def nest_list(
    parents: DataFrame,
    lists: DataFrame,
    name: str,
    parent_key: str = "parent",
    empty_as: str = "empty",
) -> DataFrame:
    """Keep every parent and nest its child list under member ``name``.

    ``lists`` has one row per parent id with ``rows`` (ordered array of column
    bags) and ``n``. A parent without a list gets ``[]`` (``empty_as="empty"``)
    or no member (``empty_as="absent"``). Output: key, cols, n.
    """
    p = parents.select("key", F.col("cols").alias("_p"))
    l = lists.select(F.col(parent_key).alias("key"), F.col("rows").alias("_rows"), F.col("n").alias("_n"))
    j = p.join(l, "key", "left")
    if empty_as == "empty":
        nested = R.with_member("_p", name, R.rows_variant(F.coalesce(F.col("_rows"), R.empty_rows())))
    else:
        nested = F.when(F.col("_rows").isNull(), F.col("_p")).otherwise(
            R.with_member("_p", name, R.rows_variant(F.col("_rows")))
        )
    return j.select("key", nested.alias("cols"), F.coalesce(F.col("_n"), F.lit(0)).alias("n"))


def nest_one(
    parents: DataFrame,
    children: DataFrame,
    name: str,
    reject_parent: RowTest | None = None,
    child_replaces: RowTest | None = None,
) -> DataFrame:
    """Nest the child with the same key under member ``name``.

    The first case that applies: a parent matching ``reject_parent`` is dropped;
    without a child the parent is unchanged; a child matching
    ``child_replaces`` is returned in place of the parent; otherwise the
    parent gets the child as a sub-row. Output: key, replaced, cols.
    """
    p = parents.select("key", F.col("cols").alias("_p"))
    c = children.select("key", F.col("cols").alias("_c"))
    j = p.join(c, "key", "left")
    if reject_parent is not None:
        j = j.where(~F.coalesce(reject_parent(F.col("_p")), F.lit(False)))
    has_child = F.col("_c").isNotNull()
    replaces = has_child & (
        F.coalesce(child_replaces(F.col("_c")), F.lit(False)) if child_replaces else F.lit(False)
    )
    cols = (
        F.when(~has_child, F.col("_p"))
        .when(replaces, F.col("_c"))
        .otherwise(R.with_member("_p", name, F.to_variant_object(F.col("_c"))))
    )
    return j.select("key", replaces.alias("replaced"), cols.alias("cols"))


def null_variant() -> Column:
    return F.parse_json(F.lit("null"))


def attach_field(
    rows: DataFrame,
    related: DataFrame,
    link_field: str,
    name_field: str,
    value_field: str,
) -> DataFrame:
    """Add one member named by the related row's ``name_field``, case kept.

    Per row, the related row is the one whose ``link_field`` equals the row's key
    with the highest offset, of several the one with the lowest key. Its ``value_field`` is added with its JSON type,
    null included, replacing a same-named member. Without a related row or with
    a NULL name the row is unchanged. Output: key, related_key, cols.
    """
    w = Window.partitionBy("_link").orderBy(F.col("offset").desc(), "related_key")
    rel = (
        related.select(
            R.member("cols", link_field).alias("_link"),
            F.col("key").alias("related_key"),
            "offset",
            R.member("cols", name_field).alias("_name"),
            F.coalesce(F.col("cols").getItem(value_field), null_variant()).alias("_value"),
        )
        .where(F.col("_link").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
    )
    j = rows.select("key", F.col("cols").alias("_p")).join(
        rel, F.col("key") == F.col("_link"), "left"
    )
    cols = F.when(F.col("_name").isNull(), F.col("_p")).otherwise(
        R.with_member("_p", F.col("_name"), F.col("_value"))
    )
    return j.select("key", "related_key", cols.alias("cols"))


def pivot_attributes(
    related: DataFrame,
    link_field: str,
    name_field: str,
    value_field: str,
    order_field: str,
) -> DataFrame:
    """Entity-attribute-value rows to one map per entity.

    Names are lower-cased; rows are ordered by ``order_field`` (NULL first), then
    by record key, and for each name the last row wins, even with a null value.
    Rows with a NULL name are skipped. Output: parent, attrs (MAP<STRING,
    VARIANT>), attrs_json (MAP<STRING, STRING>, JSON text or NULL).
    """
    w = Window.partitionBy("parent", "_name").orderBy(
        F.col("_order").desc_nulls_last(), F.col("key").desc()
    )
    winners = (
        related.select(
            R.member("cols", link_field).alias("parent"),
            F.lower(R.member("cols", name_field)).alias("_name"),
            R.member("cols", order_field, "int").alias("_order"),
            "key",
            F.coalesce(F.col("cols").getItem(value_field), null_variant()).alias("_value"),
        )
        .where(F.col("parent").isNotNull() & F.col("_name").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
    )
    json_text = F.when(~F.is_variant_null(F.col("_value")), F.to_json(F.col("_value")))
    return winners.groupBy("parent").agg(
        F.map_from_entries(F.collect_list(F.struct("_name", "_value"))).alias("attrs"),
        F.map_from_entries(F.collect_list(F.struct(F.col("_name"), json_text))).alias("attrs_json"),
    )


def attach_fields(rows: DataFrame, attrs: DataFrame) -> DataFrame:
    """Add pivoted attributes (see ``pivot_attributes``) to rows; attributes win.

    Output: key, attrs_json (empty map without attributes), cols.
    """
    j = rows.select("key", F.col("cols").alias("_p")).join(
        attrs.withColumnRenamed("parent", "key"), "key", "left"
    )
    cols = F.when(F.col("attrs").isNull(), F.col("_p")).otherwise(R.merge("_p", "attrs"))
    empty = F.create_map().cast("map<string,string>")
    return j.select("key", F.coalesce(F.col("attrs_json"), empty).alias("attrs_json"), cols.alias("cols"))
