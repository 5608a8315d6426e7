"""Change envelopes: decoding log values into change messages and back.

Wire form of one change (UTF-8 JSON)::

    {"Columns": {...}, "Timestamp": <epoch ms>, "Operation": "UPDATE",
     "PrimaryKeys": ["<column name>"]}

A NULL value is a tombstone. A value that is not UTF-8 JSON of an object with a
``Columns`` object is corrupt; corrupt values are kept apart and never taken for
tombstones. List topics carry a JSON array of envelopes per value, and there a
NULL value means an empty list.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.functions.rows import ROW_TYPE

# Envelope member names of the wire format.
COLUMNS = "Columns"
TIMESTAMP = "Timestamp"
OPERATION = "Operation"
PRIMARY_KEYS = "PrimaryKeys"
# Record key of a list element; written by this library so that lists read back
# from a published list log keep each child's identity.
ELEMENT_KEY = "Key"

# The declared envelope of one change: the row as a column bag plus three typed members.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(COLUMNS, T.MapType(T.StringType(), T.VariantType()), True),
        T.StructField(TIMESTAMP, T.LongType(), True),
        T.StructField(OPERATION, T.StringType(), True),
        T.StructField(PRIMARY_KEYS, T.ArrayType(T.StringType()), True),
    ]
)

# Operation values with a meaning of their own; anything else is an upsert.
UPDATE = "UPDATE"
DELETE = "DELETE"
COMMIT = "COMMIT"


#: Texts of any length, and JSON only.
_ANY_LENGTH = {"maxStringLen": "2147483647", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def _wrapped(before: str, value: Column, after: str) -> Column:
    return F.concat(F.lit(before), value.cast("string"), F.lit(after))


def _may_close(text: Column) -> Column:
    """Whether a value has what it takes to close a wrapping object too early: it is a list, or one
    of its closing braces is followed by another, with or without white space between them."""
    followed = [F.contains(text, F.lit("}" + c)) for c in ("}", " ", "\n", "\r", "\t")]
    return reduce(or_, followed, F.startswith(F.ltrim(text, F.lit(" \n\r\t")), F.lit("[")))


def parse_value(value: Column) -> Column:
    """VARIANT of a value that is valid UTF-8 JSON, else NULL.

    The parser ignores text behind the end of a value, so the value is parsed as the member of an
    object, where such text is an error unless it closes the object itself. A value that may do
    so is also parsed as the element of a list, which the same text can't close.
    """
    member = F.try_variant_get(F.try_parse_json(_wrapped('{"v":', value, "}")), "$.v", "variant")
    whole = ~_may_close(value.cast("string")) | F.try_parse_json(_wrapped("[", value, "]")).isNotNull()
    return F.when(F.is_valid_utf8(value) & whole, member)


def _parsed_at_any_length(value: Column, type_: T.DataType) -> Column:
    """A value that the VARIANT parser rejects for a very long text or a repeated member name, as struct with the field
    ``v``, NULL if the value isn't JSON. Of repeated members the last one counts.

    Text behind the end of the value is an error in at least one of two wrappers, as in ``parse_value``.
    """
    broken = T.StructField("broken", T.StringType())
    listed = F.from_json(_wrapped('{"v":[', value, "]}"), T.StructType([T.StructField("v", T.ArrayType(type_)), broken]), _ANY_LENGTH)
    member = F.from_json(_wrapped('{"v":', value, "}"), T.StructType([T.StructField("v", type_), broken]), _ANY_LENGTH)
    return F.when(listed["broken"].isNull() & (F.size(listed["v"]) == 1), member)


def _last_of_each_name(cols: Column) -> Column:
    entries = F.map_entries(cols)
    later = lambda i: F.slice(entries, i + 2, F.size(entries))
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(later(i), lambda x: x["key"] == e["key"])))


def decode(records: DataFrame) -> DataFrame:
    """Decode a log frame into a change frame with the declared envelope schema.

    Each value is parsed once into a VARIANT, and every envelope member is read
    with its declared type (``ENVELOPE_SCHEMA``). Adds ``tombstone``,
    ``corrupt``, ``operation``, ``source_ms``, ``primary_keys`` and ``cols``
    (the row as a column bag). Message fields are NULL for tombstones and
    corrupt records. A value is corrupt unless it is UTF-8 JSON of an object
    whose ``Columns`` member is an object. ``value`` keeps the raw bytes of corrupt records only (for
    the quarantine), so shuffles of decoded records do not carry each payload
    twice.
    """
    staged = records.withColumn("_env", parse_value(F.col("value")))
    rejected = F.col("_env").isNull() & F.is_valid_utf8("value")
    staged = staged.withColumn("_long", F.when(rejected, _parsed_at_any_length(F.col("value"), ENVELOPE_SCHEMA)))
    whole = F.when(F.col("_long.broken").isNull(), F.col("_long.v"))
    typed = {f.name: F.coalesce(F.try_variant_get(F.col("_env"), f"$.{f.name}", f.dataType.simpleString()),
                                _last_of_each_name(whole[COLUMNS]) if f.name == COLUMNS else whole[f.name])
             for f in ENVELOPE_SCHEMA.fields}
    out = staged.select(
        *records.columns,
        F.col("value").isNull().alias("tombstone"),
        typed[OPERATION].alias("operation"),
        typed[TIMESTAMP].alias("source_ms"),
        typed[PRIMARY_KEYS].alias("primary_keys"),
        typed[COLUMNS].alias("cols"),
    )
    corrupt = F.col("value").isNotNull() & F.col("cols").isNull()
    return out.withColumn("corrupt", corrupt).withColumn("value", F.when(F.col("corrupt"), F.col("value")))


# The next number of a JSON text that isn't inside a string, behind all that comes before it.
NUMBER_OUTSIDE_TEXT = r'\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def with_member_text(records: DataFrame) -> DataFrame:
    """Add ``cols_text`` to raw log records: each member's JSON text.

    Numbers are quoted before the parse, so ``3.10`` and ``1e-05`` stay as written.
    Costs a second parse of the value; used before ``decode``. Nested members carry
    the quotes too, so their text is not for output.
    """
    quoted = F.regexp_replace(F.col("value").cast("string"), NUMBER_OUTSIDE_TEXT, '$1"$2"')
    text = F.from_json(quoted, f"struct<{COLUMNS}:map<string,string>>", {"maxStringLen": "2147483647"})
    return records.withColumn("cols_text", text[COLUMNS])


def envelope_struct(cols: Column, source_ms: Column, operation: Column, primary_keys: Column) -> Column:
    return F.struct(
        cols.alias(COLUMNS),
        source_ms.alias(TIMESTAMP),
        operation.alias(OPERATION),
        primary_keys.alias(PRIMARY_KEYS),
    )


def encode_value(changes: DataFrame) -> Column:
    """UTF-8 JSON bytes of each change's envelope; a tombstone stays NULL."""
    env = envelope_struct(
        F.col("cols"), F.col("source_ms"), F.col("operation"), F.col("primary_keys")
    )
    return F.when(~F.col("tombstone"), F.to_json(env).cast("binary"))


# ---------------------------------------------------------------- list topics

def decode_list(records: DataFrame) -> DataFrame:
    """Decode a list log: ``elements`` is an array of envelope structs.

    A NULL value gives an empty list. A value that is not UTF-8 JSON of an array
    whose elements are objects with a ``Columns`` object is corrupt; ``value``
    keeps the raw bytes of corrupt records only.
    """
    arr = F.try_variant_get(parse_value(F.col("value")), "$", "array<variant>")
    staged = records.withColumn("_arr", arr)
    rejected = F.col("_arr").isNull() & F.is_valid_utf8("value")
    element = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField(ELEMENT_KEY, T.StringType())])
    staged = staged.withColumn("_long", F.when(rejected, _parsed_at_any_length(F.col("value"), T.ArrayType(element))))
    elements = F.transform(
        F.col("_arr"),
        lambda e: F.struct(
            F.try_variant_get(e, f"$.{COLUMNS}", ROW_TYPE).alias("cols"),
            F.try_variant_get(e, f"$.{TIMESTAMP}", "bigint").alias("source_ms"),
            F.try_variant_get(e, f"$.{OPERATION}", "string").alias("operation"),
            F.try_variant_get(e, f"$.{PRIMARY_KEYS}", "array<string>").alias("primary_keys"),
            F.try_variant_get(e, f"$.{ELEMENT_KEY}", "string").alias("key"),
        ),
    )
    long_elements = F.transform(
        F.when(F.col("_long.broken").isNull(), F.col("_long.v")),
        lambda e: F.struct(
            _last_of_each_name(e[COLUMNS]).alias("cols"), e[TIMESTAMP].alias("source_ms"), e[OPERATION].alias("operation"),
            e[PRIMARY_KEYS].alias("primary_keys"), e[ELEMENT_KEY].alias("key"),
        ),
    )
    staged = staged.withColumn("_el", F.coalesce(elements, long_elements))
    valid = F.col("_el").isNotNull() & F.forall(F.col("_el"), lambda e: e["cols"].isNotNull())
    empty = F.array().cast(staged.schema["_el"].dataType.simpleString())
    out = staged.select(
        *records.columns,
        F.col("value").isNull().alias("tombstone"),
        (F.col("value").isNotNull() & ~F.coalesce(valid, F.lit(False))).alias("corrupt"),
        F.when(F.col("value").isNull(), empty).when(valid, F.col("_el")).alias("elements"),
    )
    return out.withColumn("value", F.when(F.col("corrupt"), F.col("value")))


def encode_list(elements: Column, pretty: bool = True) -> Column:
    """UTF-8 JSON array of envelopes, in list order; NULL list stays NULL.

    An element's ``key`` field, when present, is written as its ``Key`` member.
    """
    arr = F.transform(elements, lambda e: F.struct(
        e["cols"].alias(COLUMNS),
        e["source_ms"].alias(TIMESTAMP),
        e["operation"].alias(OPERATION),
        e["primary_keys"].alias(PRIMARY_KEYS),
        e["key"].alias(ELEMENT_KEY),
    ))
    options = {"pretty": "true"} if pretty else {}
    return F.to_json(arr, options).cast("binary")


def rows_to_elements(rows: Column, primary_key: str, now_ms: int, keys: Column | None = None) -> Column:
    """Wrap an array of rows as UPDATE envelopes with one primary-key name.

    ``keys``, an array as long as ``rows``, gives each element's record key.
    """
    def one(r, i):
        k = keys[i] if keys is not None else F.lit(None).cast("string")
        return F.struct(
            r.alias("cols"),
            F.lit(now_ms).cast("bigint").alias("source_ms"),
            F.lit(UPDATE).alias("operation"),
            F.array(F.lit(primary_key)).alias("primary_keys"),
            k.alias("key"),
        )

    return F.transform(rows, one)
