"""Re-keying and list aggregation: children grouped under their parent id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions import rows as R


def rekey(table: DataFrame, foreign_key: str) -> DataFrame:
    """Re-key rows by a foreign-key member; rows with a NULL foreign key drop out.

    Output: parent, child_key, cols.
    """
    return table.select(
        R.member("cols", foreign_key).alias("parent"),
        F.col("key").alias("child_key"),
        "cols",
    ).where(F.col("parent").isNotNull())


def group_to_list(rekeyed: DataFrame) -> DataFrame:
    """All children per parent, sorted by child key in binary order.

    Partial aggregation runs before the shuffle. Output: parent, child_keys,
    rows (ordered column bags), n.
    """
    grouped = rekeyed.groupBy("parent").agg(
        R.sorted_by_key(F.collect_list(F.struct(F.col("child_key").alias("k"), F.col("cols").alias("v")))).alias("_items")
    )
    return grouped.select(
        "parent",
        F.transform("_items", lambda x: x["k"]).alias("child_keys"),
        F.transform("_items", lambda x: x["v"]).alias("rows"),
        F.size("_items").alias("n"),
    )


def list_add(stored: Column, batch: Column) -> Column:
    """Stored list followed by the batch, each in order, repeats kept; NULL sides are empty."""
    return F.concat(F.coalesce(stored, F.array()), F.coalesce(batch, F.array()))


def list_remove(stored: Column, batch: Column, ident) -> Column:
    """Stored list without every element whose identity matches one in the batch.

    ``ident`` maps an element to its identity column. A NULL stored list gives an
    empty list; a NULL batch keeps the stored list.
    """
    gone = F.transform(F.coalesce(batch, F.array()), ident)
    kept = F.filter(
        F.coalesce(stored, F.array()), lambda e: ~F.exists(gone, lambda g: g.eqNullSafe(ident(e)))
    )
    return kept


def latest_two(records: DataFrame, key: str = "key") -> DataFrame:
    """Per key, the records with the highest and second-highest offset, side by side.

    Output: key, stored (latest ``elements``), batch (previous ``elements`` or NULL).
    """
    w = Window.partitionBy(key).orderBy(F.col("offset").desc())
    ranked = records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return ranked.groupBy(key).agg(
        F.first(F.when(F.col("_rn") == 1, F.col("elements")), ignorenulls=True).alias("stored"),
        F.first(F.when(F.col("_rn") == 2, F.col("elements")), ignorenulls=True).alias("batch"),
        F.max(F.when(F.col("_rn") == 2, F.lit(True))).alias("_has_batch"),
    )


def has_data(data_field: str = "data") -> Column:
    """The member is present and not JSON null."""
    v = F.col("cols").getItem(data_field)
    return v.isNotNull() & ~F.is_variant_null(v)


def slim_documents(changes: DataFrame, type_field: str = "objecttype", owner_field: str = "objectid",
                   data_field: str = "data") -> DataFrame:
    """Change frame of documents reduced to owner and type plus a ``has_data`` flag.

    Applied before the latest-per-key shuffle so large payloads never travel.
    """
    return changes.withColumn("has_data", F.coalesce(has_data(data_field), F.lit(False))).withColumn(
        "cols", F.map_filter("cols", lambda k, v: k.isin(type_field, owner_field))
    )


def documents_of_type(documents: DataFrame, type_: str, type_field: str = "objecttype",
                      owner_field: str = "objectid", data_field: str = "data") -> DataFrame:
    """Current documents of one type (exact match) with data, grouped per owner id.

    ``documents`` may be slimmed (see ``slim_documents``). Output: parent,
    child_keys, rows, n.
    """
    data = F.col("has_data") if "has_data" in documents.columns else has_data(data_field)
    kept = documents.where((R.member("cols", type_field) == F.lit(type_)) & data)
    return group_to_list(rekey(kept, owner_field))
