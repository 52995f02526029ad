"""Parse JSON with unreliable value types.

Payloads are parsed into variants, which distinguish ``1``, ``1.0``, ``"1"`` and ``true`` and
preserve numeric precision.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.text import with_pushdown_barrier
from filingferry.session import ALLOW_DUPLICATE_KEYS_SETTING

_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Maps the prefix of a variant's Spark type name to its JSON type.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def with_json_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add a variant column for :func:`member`; null unless ``text`` is exactly one JSON object.

    Spark's parser ignores content after the first value. To detect it, the text is wrapped in an
    array with a random sentinel, which the input cannot predict and which must parse as the second
    element.

    For duplicate keys, the last value is used. Spark supports this only through a session config,
    which is enabled here unless it is already set.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    sentinel = f"end-{uuid4().hex}"
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]'))
    parsed = F.when(text.rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped))
    validated = F.when(
        F.try_variant_get(F.col(name), "$[1]", "string") == sentinel, F.col(name)
    )
    return df.withColumn(name, with_pushdown_barrier(parsed)).withColumn(
        name, with_pushdown_barrier(validated)
    )


def member(document: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the field at a dotted path from a parsed object; return null if absent."""
    return F.try_variant_get(document, f"$[0].{path}", data_type)


def _type_code(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)


def has_json_type(value: Column, *json_types: str) -> Column:
    """Check whether a value has one of ``json_types``; ``'number'`` excludes ``'integer'``."""
    return _type_code(value).isin(
        [code for code, name in _JSON_TYPES.items() if name in json_types]
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    names = {**_JSON_TYPES, "BIG": "number"}
    return F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))[
        _type_code(value)
    ]


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_truthy(value: Column) -> Column:
    """Return false if a value is absent, null, false, zero or empty, and true otherwise."""
    return ~F.coalesce(F.to_json(value), F.lit("null")).isin(*_FALSY_VALUES)


def json_string(value: Column) -> Column:
    """Extract a JSON string; return null for other types."""
    return F.when(has_json_type(value, "string"), value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint; return null for other types."""
    return F.when(has_json_type(value, "integer"), value.try_cast("bigint"))


def json_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``; return null for other types or on overflow."""
    return F.when(has_json_type(value, "integer", "number"), value.try_cast(data_type))
