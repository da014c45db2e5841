"""Deduplication and change history for daily cost versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    unix_micros,
)

from billfold.domain import CLEAN_KEY, UNKNOWN_REGION
from billfold.operators.ordered import (
    OrderedGroups,
    count_if_agg,
    differs_from,
    nearest_non_null_agg,
)
from billfold.operators.validation import NULL_KEY

# Break timestamp ties by the lowest values of these columns, so results do not depend on row order.
TIE_BREAK = ("end_date", "tags", "amount")


def ascending_sort_key(*columns: str) -> Column:
    """Build a sort key for `min` and `min_by` that orders each column ascending, with nulls last."""
    fields = (
        field
        for name in columns
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    )
    return struct(*fields)


def latest_first_sort_key(
    time_col: str, tie_break: Sequence[str] = TIE_BREAK
) -> Column:
    """Build a sort key whose `min` is the latest row. The key contains the `time_col` and `tie_break` columns.

    Using an aggregate allows partial aggregation before the shuffle, so hot keys do not cause skew.
    """
    return struct(
        (-unix_micros(time_col)).alias("age"),
        ascending_sort_key(*tie_break, time_col).alias("row"),
    )


def unpack_sort_key(sort_key_col: str, *columns: str) -> list[Column]:
    """Extract columns from a key built by `latest_first_sort_key`."""
    return [col(sort_key_col)["row"][name].alias(name) for name in columns]


def has_clean_key() -> Column:
    """Check whether a version has the key columns required by the clean zone. Only region may be null."""
    return (
        isnotnull("start_date")
        & isnotnull("resource_group")
        & isnotnull("source_system")
    )


def with_default_region(df: DataFrame) -> DataFrame:
    """Fill null regions with `UNKNOWN_REGION`. Apply before deduplicating so both values map to the same key."""
    return df.withColumn("region", coalesce("region", lit(UNKNOWN_REGION)))


def filter_keyed_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that have a clean key, with null regions defaulted as in the clean zone."""
    return with_default_region(versions.where(has_clean_key()))


def reject_keyless_versions(versions: DataFrame) -> DataFrame:
    """Return quarantine rows for versions without a clean key, with each version as a JSON payload."""
    return versions.where(~has_clean_key()).select(
        "source_system",
        col("id").alias("record_id"),
        lit(NULL_KEY).alias("reason"),
        lit(1).cast("bigint").alias("rejects"),
        to_json(
            struct(*CLEAN_KEY, *TIE_BREAK, "updated_at"), {"timeZone": "UTC"}
        ).alias("payload"),
    )


def get_latest_costs(conform: DataFrame) -> DataFrame:
    """Return the latest version of each daily cost by `updated_at`, with the version count in `versions`.

    A newer null amount supersedes an older non-null one. Also supports streaming in update mode.
    """
    latest = (
        filter_keyed_versions(conform)
        .groupBy(*CLEAN_KEY)
        .agg(
            F.min(latest_first_sort_key("updated_at")).alias("winner"),
            count("*").alias("versions"),
        )
    )
    return latest.select(
        *CLEAN_KEY, *unpack_sort_key("winner", *TIE_BREAK, "updated_at"), "versions"
    )


def build_version_history(conform: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each daily cost's amount, with version numbers and validity periods."""
    versions = filter_keyed_versions(conform).select(
        *CLEAN_KEY, "updated_at", *TIE_BREAK, "id"
    )
    history = (
        OrderedGroups.of(versions, CLEAN_KEY, ["updated_at", *TIE_BREAK, "id"])
        .look_back(previous_at=nearest_non_null_agg(col("updated_at")))
        .where(~col("updated_at").eqNullSafe(col("previous_at")))
        .look_back(previous=nearest_non_null_agg(struct("amount")))
        .where(differs_from(col("previous"), col("amount")))
        .look_back(earlier_versions=count_if_agg(lit(True)))
        .look_ahead(valid_to=nearest_non_null_agg(col("updated_at")))
    )
    return history.rows().select(
        *CLEAN_KEY,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "amount",
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def drop_consecutive_duplicates(
    versions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row of each run of consecutive equal amounts, adding `run_length` and `first_seen_at`."""
    value_columns = [name for name in versions.columns if name not in keys]
    runs = (
        OrderedGroups.of(versions, keys, order_by)
        .look_back(previous=nearest_non_null_agg(struct("amount")))
        .aggregate_runs(
            differs_from(col("previous"), col("amount")),
            max_by(struct(*value_columns), struct(*order_by)).alias("last"),
            count("*").alias("run_length"),
            F.min("updated_at").alias("first_seen_at"),
        )
    )
    return runs.select(*keys, "last.*", "run_length", "first_seen_at")
