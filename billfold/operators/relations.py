"""Relational helpers: null-safe and skew-aware joins, group totals, broadcast hints, unions and grouping sets."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col

MAX_BROADCAST_ROWS = 200_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns of `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_skew_aware(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join that can split a skewed key of `left` across tasks.

    Adaptive query execution only splits a key if both sides read directly from a shuffle, which an aggregate
    on that key does not. Wrapping the join key in an array forces a separate shuffle of the small side.
    """
    right_key = f"_right_{key}"
    return left.join(
        right.withColumnRenamed(key, right_key), array(key) == array(right_key), how
    ).drop(right_key)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    Uses a join, which can be broadcast or split at run time. A window would shuffle a whole group into one task.
    """
    return join_null_safe(rows, rows.groupBy(*keys).agg(*totals), keys)


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all `rows` as a scalar subquery."""
    return rows.agg(aggregate).scalar()


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def column_subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Return every subset of `columns`, for building the grouping sets of a partial cube."""
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]
