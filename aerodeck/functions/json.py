"""Decoding of JSON message payloads with built-in expressions.

A payload counts only if it is exactly one JSON object. One strict ``from_json``
(no single quotes, with a corrupt-record field that catches malformed text) of
the payload inside an array tells that and gives the field values: the array
must hold one object. Only a payload with a closing bracket of its own could end
the array early and hide trailing text; its elements are counted once more with
another one behind them.

Routing is decided by the *presence* of a key, which ``from_json`` cannot show
where the value is null (a missing key and a JSON null look the same). Only
there, and only if the text can hold the key, the key list is read with
``json_object_keys``.

Field values are decoded as text: a JSON string as is, a whole number with all
its digits, any other number as the shortest text for its 64-bit value (``12.50``
gives 12.5, from ten million on with an exponent), ``null`` or a missing key as
null. Duplicate keys keep the last value. Key names match exactly (case matters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes, no comments, no leading zeros.
STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
BAD = "_malformed"
STRICT_WITH_BAD = {**STRICT, "columnNameOfCorruptRecord": BAD}


def text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def object_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object, in order; null when not an object."""
    return F.json_object_keys(payload)


def has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def may_have_key(payload: Column, key: str) -> Column:
    """False only where the text cannot hold ``key``, neither plainly nor with escapes."""
    return payload.contains(key) | payload.contains("\\")


def has_field(payload: Column, value: Column, key: str) -> Column:
    """Whether the object ``payload`` has ``key``, whose decoded value is ``value``."""
    return value.isNotNull() | (may_have_key(payload, key) & has_key(object_keys(payload), key))


def with_decoded_fields(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """Add the struct ``name`` of the named fields of ``payload``, each decoded as text.

    It is null unless the payload is exactly one JSON object (blanks allowed
    around it). Each payload is parsed once: Spark moves filters below plain
    columns and computes those again there, but not below an exploded one.
    """
    payload, read = F.col("payload"), F.col("_read")
    schema = T.StructType([T.StructField("v", T.ArrayType(text_schema(fields))), T.StructField(BAD, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"v":['), payload, F.lit("]}")), schema, STRICT_WITH_BAD)
    whole = ~payload.contains("]") | (F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2)
    single = read[BAD].isNull() & (F.size(read["v"]) == 1) & whole
    return df.withColumn("_read", parsed).select(*df.columns, F.explode(F.array(F.when(single, read["v"][0]))).alias(name))


def key_ignoring_case(keys: Column, name: str) -> Column:
    """The first key equal to ``name`` ignoring case, or null."""
    return F.get(F.filter(keys, lambda k: F.lower(k) == name.lower()), 0)


def value_ignoring_case(payload: Column, keys: Column, exact: Column, name: str) -> Column:
    """Value of the key ``name`` compared ignoring case.

    The exactly spelled key wins when present; otherwise the first key that
    matches ignoring case is read by path.
    """
    other = key_ignoring_case(keys, name)
    return F.when(has_key(keys, name), exact).when(
        other.isNotNull(), F.call_function("get_json_object", payload, F.concat(F.lit("$."), other))
    )


def seat_number(payload: Column, text: Column) -> Column:
    """Seat as a 32-bit integer: a JSON integer, or a string of ASCII digits only.

    ``text`` is the field decoded as text. Digits-only text is a seat whether
    it came from a number or a string. A negative number is a seat only when
    it was a JSON integer, which a typed decode of the same field tells.
    """
    as_long = F.from_json(payload, "Seat_No bigint", STRICT).getField("Seat_No")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int")).when(text.rlike(r"^-[0-9]+\z"), as_long.try_cast("int"))


def decode_json(df, schema, column: str = "value"):
    """Turn a column of UTF-8 JSON payloads (text or bytes) into the columns of ``schema``."""
    parsed = F.from_json(F.col(column).cast("string"), schema, STRICT)
    return df.select(parsed.alias("_m")).select("_m.*")
