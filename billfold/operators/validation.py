"""Validation helpers and reject reasons for landed input, shared by both providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from billfold.domain import DELIVERY_KEY

# Reject reasons for a payload, group or line, in priority order. The first match is used.
REJECT_REASONS = (
    "missing_account",
    "bad_payload",
    "bad_time",
    "missing_service",
    "bad_amount",
)
# Reject reason for a conform version.
NULL_KEY = "null_key"


class InvalidInputError(ValueError):
    """Raised when landed input contains an invalid value in strict mode."""


def reject_reason(**conditions: Column) -> Column:
    """Return the first matching reject reason, or null for a valid item. Always checks for a missing account."""
    conditions["missing_account"] = isnull("source_system")
    return coalesce(
        *(
            when(conditions[reason], reason)
            for reason in sorted(conditions, key=REJECT_REASONS.index)
        )
    )


def is_unparseable(raw_value: Column, parsed_value: Column) -> Column:
    """Check whether a field is present but failed to parse. A missing field is not a parse error."""
    return raw_value.isNotNull() & parsed_value.isNull()


def filter_valid(items: DataFrame) -> DataFrame:
    """Return the parsed items that have no reject reason."""
    return items.where(col("reason").isNull()).drop("reason", "rejects", "payload")


def filter_rejected(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the parsed items that have a reject reason, as quarantine rows."""
    rejected = items.where(isnotnull("reason"))
    return rejected.select(
        *DELIVERY_KEY, "record_id", "reason", "rejects", "payload", *extra_columns
    )
