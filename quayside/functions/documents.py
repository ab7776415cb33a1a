"""Strictly typed access to JSON documents.

Spark's JSON reader coerces types: ``false`` becomes the string "false" and ``"7"`` the number 7.
The master-data system writes ``false`` for an empty field, so values are kept as variants and
extracted only when they have the requested type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    get,
    isnull,
    lit,
    lower,
    schema_of_variant,
    size,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from quayside.functions.text import column


def parse_json_object(text: Column | str) -> Column:
    """Parse text containing exactly one JSON object. Return null for any other input."""
    # The parser ignores anything after the first value, so wrap the text in an array with its hash
    # as a sentinel. Only a single JSON value produces a two-element array ending in that sentinel.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(elements: Column) -> Column:
        is_single_value = (size(elements) == 2) & (
            get(elements, 1).try_cast("bigint") == sentinel
        )
        return when(is_single_value & column(text).rlike(r"\A\s*\{"), get(elements, 0))

    return transform(array(wrapped.try_cast("array<variant>")), unwrap)[0]


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, keeping the last value of duplicate keys.

    Spark controls duplicate keys only through a session config. It is set here so that the result
    does not depend on how the session was created.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # explode_outer stops the optimizer from inlining the parse into every downstream filter.
    return df.withColumn("document", explode_outer(array(parse_json_object(json_col))))


def get_field(document: Column | str, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted path. A variant result is SQL null only for a missing key."""
    return try_variant_get(document, f"$.{path}", data_type)


def as_string(value: Column | str) -> Column:
    """Return a decoded JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", column(value).try_cast("string"))


def as_integer(value: Column | str) -> Column:
    """Return a JSON integer, or null for any other type, including ``1.0`` and ``"1"``."""
    return when(schema_of_variant(value) == "BIGINT", column(value).try_cast("bigint"))


def json_type(value: Column | str) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    dtype = lower(substring_index(schema_of_variant(value), "<", 1))
    is_json_type = dtype.isin("string", "boolean", "array", "object")
    return (
        when(is_json_type, dtype)
        .when(isnull(dtype) | (dtype == "void"), "null")
        .otherwise("number")
    )
