"""Rows as column bags: ``MAP<STRING, VARIANT>``.

A message's ``Columns`` object is kept as a map from member name to a VARIANT
value. Absent members have no entry, JSON nulls are variant nulls, and numbers,
strings and booleans keep their JSON type. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_TYPE = "map<string,variant>"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member(row: Column | str, name: str, type_: str = "string") -> Column:
    """Value of one member cast to a Spark type; NULL if absent, null or not castable."""
    return F.try_variant_get(col_(row).getItem(name), "$", type_)


def row_json(row: Column | str) -> Column:
    """Compact JSON text of a row."""
    return F.to_json(col_(row))


def parsed_row(text: Column | str) -> Column:
    """The row whose JSON text this is; NULL for NULL."""
    at_any_length = F.from_json(col_(text), ROW_TYPE, {"maxStringLen": "2147483647"})
    return F.coalesce(F.try_variant_get(F.try_parse_json(col_(text)), "$", ROW_TYPE), at_any_length)


def merge(left: Column | str, right: Column | str) -> Column:
    """Union of two rows' members; the right row wins on shared names.

    A NULL right row leaves the left one unchanged.
    """
    left, right = col_(left), col_(right)
    merged = F.map_concat(
        F.map_filter(left, lambda k, v: ~F.array_contains(F.map_keys(right), k)), right
    )
    return F.when(right.isNull(), left).otherwise(merged)


def with_member(row: Column | str, name: Column | str, value: Column) -> Column:
    """Add or replace one member; ``value`` must be a VARIANT column."""
    row = col_(row)
    name_c = F.lit(name) if isinstance(name, str) else name
    return F.map_concat(F.map_filter(row, lambda k, v: k != name_c), F.create_map(name_c, value))


def rows_variant(rows: Column) -> Column:
    """An ``ARRAY<MAP<STRING,VARIANT>>`` as one VARIANT array of objects."""
    return F.to_variant_object(rows)


def spread(id_: Column | str, *place: Column | str) -> Column:
    """An id to join on, with a text that is no id in place of NULL, so that rows without one meet in no single task."""
    return F.coalesce(col_(id_), F.concat(F.lit("\x00"), *[F.coalesce(col_(p).cast("string"), F.lit("")) for p in place]))


def empty_rows() -> Column:
    return F.array().cast(f"array<{ROW_TYPE}>")


def sorted_by_key(items: Column, key_field: str = "k") -> Column:
    """Sort an array of structs by an orderable field (strings in binary order).

    The structs hold maps, which Spark cannot order, so the (key, position)
    pairs are sorted natively and the elements fetched by position; this avoids
    an interpreted comparator call per comparison on very long lists.
    """
    positions = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)))
    pairs = F.arrays_zip(F.transform(items, lambda x: x[key_field]).alias("k"), positions.alias("i"))
    ordered = F.sort_array(F.slice(pairs, 1, F.size(items)))
    return F.when(F.size(items) == 0, items).otherwise(
        F.transform(ordered, lambda p: F.element_at(items, p["i"]))
    )


def json_type(value: Column, text: Column | None = None) -> Column:
    """JSON form of a variant value: string, integer, decimal, boolean or null.

    An integer is a number written without fraction or exponent. Variant keeps
    numbers by value (``1881.0`` becomes a scale-0 decimal), so when the member's
    JSON text is given it decides between integer and decimal.
    """
    t = F.schema_of_variant(value)
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if text is not None:
        is_int = text.rlike(r"^-?[0-9]+$")
    else:
        is_int = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return (
        F.when(t == "STRING", "string")
        .when(numeric & is_int, "integer")
        .when(numeric, "decimal")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise(F.lower(t))
    )


def value_text(value: Column, text: Column | None = None) -> Column:
    """A variant value as text: strings unquoted, null as NULL, other values as JSON.

    ``text``, the member's JSON text, is preferred for numbers so they read as written.
    """
    nested = F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
    other = F.to_json(value) if text is None else F.when(nested, F.to_json(value)).otherwise(F.coalesce(text, F.to_json(value)))
    return (
        F.when(F.is_variant_null(value), F.lit(None).cast("string"))
        .when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        .otherwise(other)
    )
