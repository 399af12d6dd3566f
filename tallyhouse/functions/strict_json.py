"""Strict JSON parsing that rejects what `from_json` accepts: trailing text and non-string values in string fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_object(body: Column | str, schema: str) -> Column:
    """Parse a JSON object into `struct<value: schema, fault: string>`; validate it with `is_valid_object`.

    Declare string fields as `variant` and read them with `string_value`, because a field
    declared as `string` accepts numbers and objects too.
    """
    wrapped = concat(lit('{"value":'), body, lit("}"))
    return from_json(wrapped, f"value {schema}, fault string", _STRICT_JSON_OPTIONS)


def is_valid_object(body: Column | str, parsed: Column) -> Column:
    """Check whether `body` is exactly one JSON object that matches the schema passed to `parse_object`.

    Spark stops parsing after the first value. No trailing text is valid both inside an object and
    inside a single-element array, so the body must parse in both wrappers.
    """
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))).eqNullSafe(1)
    return parsed["value"].isNotNull() & parsed["fault"].isNull() & is_single_value


def truncate_long_numbers(body: Column) -> Column:
    """Truncate digit sequences outside strings to 100 digits; Spark treats very long numbers as malformed JSON."""
    truncated = regexp_replace(
        body, r'(?s)("(?:[^"\\]++|\\.)*+"?)|([0-9]{100})[0-9]++', "$1$2"
    )
    return when(body.rlike("[0-9]{101}"), truncated).otherwise(body)


def is_null_or_type(value: Column, type_name: str) -> Column:
    """Check whether a variant is missing, JSON null, or of the given type: STRING, BIGINT or BOOLEAN."""
    return value.isNull() | schema_of_variant(value).isin("VOID", type_name)


def string_value(value: Column) -> Column:
    """Return a variant as an unescaped string; null if it is missing or JSON null."""
    return value.try_cast("string")
