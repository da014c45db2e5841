"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To reject truncated or concatenated
payloads, each input is wrapped in an array with a sentinel as the second element. The sentinel is random,
so it appears at that position only if the input is exactly one JSON value.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from billfold.functions.money import SCALE

_DOUBLE_DIGITS = 15
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unexpected",
}
_SENTINEL = f"seal_{uuid.uuid4().hex}"
# From the end of the last match, capture non-numeric text and whole strings, then a number not used as a key.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    # Trimming the right end too would make Spark scan every character of the line.
    return ltrim(line, lit(" \t")) == ""


def quote_numbers(text: Column, prefix: str = "") -> Column:
    """Quote every number in JSON text to avoid precision loss during parsing."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{prefix}$2"')


def protect_numbers(text: Column) -> Column:
    """Quote JSON numbers with a sentinel prefix so that `restore_numbers` can identify them."""
    return quote_numbers(text, _SENTINEL)


def restore_numbers(text: Column) -> Column:
    """Undo `protect_numbers`, even after the JSON has been parsed and reserialized."""
    return regexp_replace(text, f'"{_SENTINEL}([^"]*)"', "$1")


def is_protected_number(value: Column) -> Column:
    """Check whether a parsed string is a number encoded by `protect_numbers`."""
    return value.startswith(_SENTINEL)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain `withColumn`, Spark would inline the expression into every downstream filter on the column.
    """
    return df.withColumn(name, explode_outer(array(value)))


def parse_json_value(text: Column, schema: str = "variant") -> Column:
    """Parse exactly one JSON value as `schema`, or return null. A type mismatch nulls only the affected part."""

    def unwrap_value(elements: Column) -> Column:
        has_sentinel = get(elements, 1).try_cast("string") == _SENTINEL
        return when(has_sentinel, get(elements, 0).try_cast(schema))

    envelope = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))
    return _bind_once(envelope.try_cast("array<variant>"), unwrap_value)


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    schema: str,
    has_exact_numbers: Callable[[Column], Column],
) -> DataFrame:
    """Add column `name` by parsing `text` as the struct `schema`. It is null unless `text` is exactly one JSON object.

    The fast path uses `from_json`, which skips undeclared fields without materializing them. However, it
    parses unquoted numbers as doubles and discards a whole array if one element has the wrong type. The few
    rows with a type mismatch, or for which `has_exact_numbers` is false, fall back to `parse_json_value`.
    All leaf fields in the schema must be strings.
    """

    def unwrap_or_reparse(envelope: Column) -> Column:
        parsed = when(
            get(envelope[_SENTINEL], 1)[_SENTINEL],
            get(envelope[_SENTINEL], 0).dropFields(_SENTINEL),
        )
        is_valid = envelope["unexpected"].isNull() & has_exact_numbers(parsed)
        return when(is_valid, parsed).otherwise(
            parse_json_value(quote_numbers(text), schema)
        )

    element_type = StructType.fromDDL(schema).add(_SENTINEL, "boolean").simpleString()
    wrapped_text = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    envelope = from_json(
        wrapped_text,
        f"{_SENTINEL} array<{element_type}>, unexpected string",
        _STRICT_JSON_OPTIONS,
    )
    return with_column_evaluated_once(df, name, _bind_once(envelope, unwrap_or_reparse))


def is_exact_as_double(number: Column) -> Column:
    """Check whether a number formatted from a double is guaranteed accurate to ten decimal places."""

    def is_exact(value: Column) -> Column:
        fits_precision = (F.abs(value) < 10 ** (_DOUBLE_DIGITS - SCALE)) & (
            F.round(value, SCALE) == value
        )
        return value.isNull() | fits_precision

    return _bind_once(number.try_cast("double"), is_exact)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return transform(array(value), func)[0]
