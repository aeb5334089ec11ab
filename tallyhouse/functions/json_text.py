"""Strict parsing of JSON objects.

Spark's JSON functions alone are too lenient to validate a feed. They ignore trailing content after
the first value, and ``from_json`` also accepts single quotes and ``NaN`` and reformats numbers, so
``1.50`` becomes ``1.5``. These helpers close those gaps while leaving all parsing to Spark.
"""

import secrets
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^-"0-9]++)*+)([-+.0-9eE]++)'

# Randomized so that producers cannot predict or spoof the field name.
_SENTINEL = f"m{secrets.token_hex(8)}"


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array followed by a sentinel, to detect trailing content.

    The sentinel parses as the second element only if ``text`` is exactly one JSON value.
    """
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}'))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown with a generator so that filters do not each re-evaluate ``value``."""
    return explode(array(value))


def _may_be_reformatted(values: list[Column]) -> Column:
    """Check whether Spark may have reformatted a number in any of ``values``.

    Spark formats numbers with a fraction or exponent as doubles, and ``-0`` as ``0``.
    """
    joined = concat_ws("|", lit(""), *values, lit(""))
    return joined.contains(".") | joined.contains("Infinity") | joined.contains("|0|")


def with_text_fields(
    df: DataFrame,
    name: str,
    text: Column,
    fields: Collection[str],
    verbatim_fields: Iterable[str],
) -> DataFrame:
    """Add a struct of top-level ``fields`` as strings; null unless ``text`` is one JSON object.

    Unquoted numbers in ``verbatim_fields`` keep their original formatting. To preserve it, the few
    records that may have been reformatted are reparsed with their numbers quoted and prefixed with
    the sentinel. Nested objects and arrays are returned as compact JSON.
    """
    fields_ddl = ", ".join(f"`{field}`: string" for field in [*fields, _SENTINEL])
    schema = f"{_SENTINEL} array<struct<{fields_ddl}>>, corrupt string"

    def parse(json: Column) -> Column:
        return from_json(_wrap_with_sentinel(json), schema, _STRICT_JSON_OPTIONS)

    def strip_sentinels(record: Column) -> Column:
        pattern = rf'\A{_SENTINEL}|"{_SENTINEL}([^"]++)"'
        stripped = [
            regexp_replace(record[field], pattern, "$1").alias(field)
            for field in fields
        ]
        return struct(*stripped, record[_SENTINEL].alias(_SENTINEL))

    parsed = col(name)
    is_valid = (
        parsed["corrupt"].isNull() & get(parsed[_SENTINEL], 1)[_SENTINEL].isNotNull()
    )
    needs_reparse = _may_be_reformatted([parsed[field] for field in verbatim_fields])
    reparsed = parse(
        regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    )
    verbatim = get(transform(reparsed[_SENTINEL], strip_sentinels), 0)
    return (
        df.withColumn(name, with_pushdown_barrier(parse(text)))
        .withColumn(name, when(is_valid, get(parsed[_SENTINEL], 0)))
        .withColumn(name, when(needs_reparse, verbatim).otherwise(parsed))
    )


def with_variant_fields(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map of all top-level fields as variants; null unless ``text`` is one JSON object."""
    parsed = try_parse_json(_wrap_with_sentinel(text))
    is_valid = try_variant_get(name, f"$.{_SENTINEL}[1].{_SENTINEL}", "boolean")
    unwrapped = when(
        is_valid, try_variant_get(name, f"$.{_SENTINEL}[0]", "map<string, variant>")
    )
    return df.withColumn(name, with_pushdown_barrier(parsed)).withColumn(
        name, unwrapped
    )


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        when(variant_schema == "VOID", "null")
        .when(variant_schema.isin("STRING", "BOOLEAN"), lower(variant_schema))
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )
