"""Process legacy raw rows, each of which holds an entire fetch: one AWS response or one array of GCP lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
    when,
)

from billfold.functions.json_text import (
    is_protected_number,
    parse_json_value,
    protect_numbers,
    restore_numbers,
    with_column_evaluated_once,
)


def looks_like_array(payload: Column) -> Column:
    """Return whether a payload starts with `[`, ignoring leading whitespace."""
    return btrim(payload, lit(" \t\r\n")).startswith("[")


def explode_fetches(fetches: DataFrame) -> DataFrame:
    """Explode array payloads into one row per element, indexed from 1. Other rows pass through with item_index 0.

    Elements keep all their fields and numeric precision. `service` is the service description, if it is a string.
    """
    payload = col("payload")
    elements = col("elements")
    element = col("element")
    parsed = with_column_evaluated_once(
        fetches,
        "elements",
        when(
            looks_like_array(payload),
            parse_json_value(protect_numbers(payload), "array<variant>"),
        ),
    )
    exploded = (
        parsed.where(elements.isNull() | (size(elements) > 0))
        # Null out array payloads before the explode to avoid copying the full JSON string to every element.
        .withColumn("payload", when(elements.isNull(), payload)).select(
            "*", posexplode_outer(elements).alias("position", "element")
        )
    )
    description = try_variant_get(element, "$.service.description", "variant")
    is_string = (schema_of_variant(description) == "STRING") & ~is_protected_number(
        description.cast("string")
    )
    element_json = coalesce(restore_numbers(to_json(element)), lit("null"))
    return exploded.select(
        col("id").alias("raw_id"),
        coalesce(col("position") + 1, lit(0)).alias("item_index"),
        "source_system",
        "updated_at",
        when(is_string, description.cast("string")).alias("service"),
        when(isnull("position"), payload).otherwise(element_json).alias("payload"),
    )
