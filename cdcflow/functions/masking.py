"""Masking column bags by declared member type.

Text keeps only its length (one ``x`` per UTF-16 code unit), integers become
values derived from a salt, the record key and the member name (so reruns
agree and retries are safe), dates and timestamps become a fixed ``now``, and
every other value becomes null. Kept members (the first primary key and any
listed foreign keys) pass unchanged; nulls stay null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared member types of the registry's logs; undeclared members are masked
# by their JSON type (text masked, anything else null).
MEMBER_TYPES: dict[str, dict[str, str]] = {
    "person_log": {
        "personid": "string", "firstname": "string", "infix": "string", "lastname": "string",
        "initials": "string", "gender": "string", "birthdate": "date", "memberno": "bigint",
        "shirtnumber": "int", "email": "string", "mobile": "string", "rating": "double",
        "isactive": "boolean", "remarks": "string", "lastupdate": "timestamp",
        "preferredlanguage": "string",
    },
    "address_log": {
        "addressid": "string", "street": "string", "housenumber": "int",
        "numberappendix": "string", "zipcode": "string", "city": "string",
        "countryid": "string", "latitude": "double",
    },
    "person_address_log": {
        "addressid": "string", "personid": "string", "addresstype": "string", "startdate": "date",
    },
    "attribute_log": {
        "attributeid": "string", "personid": "string", "name": "string", "value": "json",
        "position": "int",
    },
    "document_log": {
        "documentid": "string", "objectid": "string", "objecttype": "string", "data": "string",
        "filename": "string", "mimetype": "string", "size": "int",
    },
    "geo_log": {
        "geoid": "string", "zipcode": "string", "latitude": "double", "longitude": "double",
        "precision": "string", "addressid": "string",
    },
    "roster_log": {"teamid": "string", "personid": "string", "role": "string", "shirtnumber": "int"},
}

# Text formats of dates and timestamps in the logs.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (an emoji counts two)."""
    return F.floor(F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def mask_text(s: Column) -> Column:
    return F.repeat(F.lit("x"), utf16_length(s))


def _in(name: Column, names: Iterable[str]) -> Column:
    names = sorted(set(names))
    return name.isin(*names) if names else F.lit(False)


def mask_row(
    cols: Column,
    key: Column,
    member_types: Mapping[str, str],
    keep: Column,
    now: str,
    salt: str,
) -> Column:
    """Mask every member of a column bag.

    ``keep`` is an ARRAY<STRING> column of member names left unchanged.
    """
    by_type: dict[str, list[str]] = {}
    for name, t in member_types.items():
        by_type.setdefault(t, []).append(name)
    now_ts = F.lit(now).cast("timestamp")
    null_v = F.parse_json(F.lit("null"))
    declared = list(member_types)

    def masked(k: Column, v: Column) -> Column:
        text = mask_text(F.try_variant_get(v, "$", "string"))
        return (
            F.when(F.array_contains(keep, k), v)
            .when(v.isNull() | F.is_variant_null(v), v)
            .when(_in(k, by_type.get("date", [])), F.date_format(now_ts, DATE_FORMAT).cast("variant"))
            .when(_in(k, by_type.get("timestamp", [])), F.date_format(now_ts, TIMESTAMP_FORMAT).cast("variant"))
            .when(_in(k, by_type.get("int", [])), F.hash(F.lit(salt), key, k).cast("variant"))
            .when(_in(k, by_type.get("bigint", [])), F.xxhash64(F.lit(salt), key, k).cast("variant"))
            .when(_in(k, by_type.get("string", [])), text.cast("variant"))
            .when(~_in(k, declared) & (F.schema_of_variant(v) == "STRING"), text.cast("variant"))
            .otherwise(null_v)
        )

    return F.when(cols.isNotNull(), F.transform_values(cols, masked))
