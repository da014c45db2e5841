"""Upsert logic and key constraint enforcement for the clean zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from billfold.domain import CLEAN_KEY
from billfold.functions.dates import timestamp_literal
from billfold.operators.versions import has_clean_key

INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"

# Set when a key is first inserted and never changed.
_INSERT_ONLY_COLUMNS = ("created_at", "end_date", "tags")
# The amount and its lineage columns.
_UPDATE_COLUMNS = ("amount", "provider", "version_at", "revision", "line_count")


def enforce_clean_key(df: DataFrame) -> DataFrame:
    """Return the rows of `df` unchanged, failing the job on a null or duplicate clean key.

    When followed by a join on that key, the check shares the join's shuffle and sort.
    """
    is_first_row = (
        row_number().over(Window.partitionBy(*CLEAN_KEY).orderBy(*CLEAN_KEY)) == 1
    )
    message = concat(
        lit("The clean key is null or repeated: "), to_json(struct(*CLEAN_KEY))
    )
    flagged = df.withColumn(
        "_valid_key", is_first_row & has_clean_key() & isnotnull("region")
    )
    return flagged.where(
        when(col("_valid_key"), True).otherwise(raise_error(message))
    ).drop("_valid_key")


def upsert(target: DataFrame, updates: DataFrame, run_time: datetime) -> DataFrame:
    """Merge `updates`, one row per clean key, into the `target` clean rows.

    New keys are inserted with an id derived from the key. Matched rows take the new amount, even if null,
    and keep their id, created_at, end_date and tags. No rows are deleted. `last_action` and `previous_amount`
    record the change made by the run at `updated_at`; merging again with the same run time preserves them.
    Inserts are backdated if `updates` has an `inserted_at` column.
    """
    value_columns = [name for name in target.columns if name not in CLEAN_KEY]
    old = col("old")
    new = col("new")
    now = timestamp_literal(run_time)
    updates = updates.withColumn(
        "created_at", col("inserted_at") if "inserted_at" in updates.columns else now
    )
    joined = _pack_values(target, value_columns, "old").join(
        _pack_values(updates, [*_INSERT_ONLY_COLUMNS, *_UPDATE_COLUMNS], "new"),
        list(CLEAN_KEY),
        "full",
    )
    merged_in_this_run = old["last_action"].isNotNull() & (old["updated_at"] == now)
    is_first_update = old.isNotNull() & new.isNotNull() & ~merged_in_this_run

    def set_when(name: str, condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(old[name]).alias(name)

    return joined.select(
        *CLEAN_KEY,
        set_when(
            "id", old.isNull(), substring(sha2(to_json(struct(*CLEAN_KEY)), 256), 1, 32)
        ),
        set_when("updated_at", new.isNotNull(), now),
        *(set_when(name, old.isNull(), new[name]) for name in _INSERT_ONLY_COLUMNS),
        *(set_when(name, new.isNotNull(), new[name]) for name in _UPDATE_COLUMNS),
        set_when(
            "last_action",
            old.isNull() | is_first_update,
            when(old.isNull(), INSERTED).otherwise(UPDATED),
        ),
        set_when("previous_amount", is_first_update, old["amount"]),
    )


def upsert_action(run_time: datetime) -> Column:
    """Return the action that the latest run, at `run_time`, applied to a clean row."""
    return coalesce(
        when(col("updated_at") == timestamp_literal(run_time), col("last_action")),
        lit(UNTOUCHED),
    )


def _pack_values(
    df: DataFrame, value_columns: list[str], struct_name: str
) -> DataFrame:
    return enforce_clean_key(df).select(
        *CLEAN_KEY, struct(*value_columns).alias(struct_name)
    )
