"""Skew-aware running aggregates over ordered groups of any size.

A window function shuffles each group to a single task, so only non-skewed groups use one directly. A hot group
is range-partitioned into slices that are scanned in parallel, and each slice is then combined with a single
carry value that aggregates all preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    greatest,
    last,
    lead,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from billfold.functions.money import TOTAL_TYPE
from billfold.operators.relations import broadcast_if_small, join_null_safe
from billfold.session import materialize, get_parallelism

HOT_GROUP_ROWS_SETTING = "spark.billfold.hotGroupRows"

_DEFAULT_HOT_GROUP_ROWS = 500_000
_SAMPLES_PER_HOT_GROUP = 200
# Slices are hash-partitioned across tasks, which is only balanced if each task gets several.
_SLICES_PER_TASK = 4
_SLICE = "_slice"
_HOT_HASH = "_hot_hash"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over consecutive rows whose partial results can be merged.

    `of_rows` aggregates `value` within a slice and `of_slices` aggregates the partial results of several slices.
    `combine` merges the result within the current slice with the carry from preceding slices, which may be null.
    """

    value: Column
    of_rows: Callable[[Column], Column]
    of_slices: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def nearest_non_null_agg(value: Column) -> MergeableAggregate:
    """Aggregate to the nearest non-null value. Wrap it in a struct to get the adjacent row's value even when null."""
    last_non_null = partial(last, ignorenulls=True)
    return MergeableAggregate(value, last_non_null, last_non_null, coalesce)


def max_agg(value: Column) -> MergeableAggregate:
    """Build an aggregate for the maximum value."""
    return MergeableAggregate(value, F.max, F.max, greatest)


def sum_agg(amount: Column) -> MergeableAggregate:
    """Build an aggregate for the exact sum of an amount, which is null if there are no values."""

    def merge_sums(local_sum: Column, carry: Column) -> Column:
        return coalesce(
            local_sum.cast(TOTAL_TYPE) + carry.cast(TOTAL_TYPE), local_sum, carry
        )

    return MergeableAggregate(amount, F.sum, F.sum, merge_sums)


def count_if_agg(condition: Column) -> MergeableAggregate:
    """Build an aggregate that counts the rows matching a condition."""
    return MergeableAggregate(
        condition,
        count_if,
        F.sum,
        lambda local_count, carry: local_count + zeroifnull(carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted within each group by `order`, nulls last. The ordering must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    # Upper bound on the number of (hot group, slice) pairs.
    piece_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        source: DataFrame | None = None,
    ) -> Self:
        """Detect the hot groups in `df` by sampling, and range-partition them into slices.

        If `df` is the result of an aggregation, pass its input as `source`, which can be sampled without a shuffle.
        """
        group_hash = xxhash64(*keys)
        hot_hashes = _detect_hot_group_hashes(
            df if source is None else source, group_hash
        )
        if hot_hashes.isEmpty():
            return cls(keys, order, df)
        hot_hashes = materialize(hot_hashes)
        hot_count = hot_hashes.count()
        slice_count = get_parallelism(df.sparkSession) * _SLICES_PER_TASK
        hot_hashes = broadcast_if_small(hot_hashes, hot_count)
        is_hot = group_hash == col(_HOT_HASH)
        sort_order = map(asc_nulls_last, [*keys, *order])
        range_partitioned = df.join(hot_hashes, is_hot, "semi").repartitionByRange(
            slice_count, *sort_order
        )
        # Range boundaries come from a sample, so slice IDs are only stable once materialized.
        sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(
            keys,
            order,
            df.join(hot_hashes, is_hot, "anti"),
            sliced,
            hot_count + slice_count,
        )

    def look_back(self, **aggregates: MergeableAggregate) -> Self:
        """Add a column for each aggregate, computed over the rows preceding the current row."""
        return self._scan(aggregates, asc_nulls_last)

    def look_ahead(self, **aggregates: MergeableAggregate) -> Self:
        """Add a column for each aggregate, computed over the rows following the current row."""
        return self._scan(aggregates, desc_nulls_first)

    def where(self, condition: Column) -> Self:
        """Filter rows by a condition."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def aggregate_runs(self, is_run_start: Column, *aggregates: Column) -> DataFrame:
        """Split each group into runs starting at rows that match `is_run_start`, and return one row per run."""
        with_run_counts = self.look_back(_runs=count_if_agg(is_run_start)).rows()
        run_id = (col("_runs") + is_run_start.cast("bigint")).alias("_run")
        return with_run_counts.groupBy(*self.keys, run_id).agg(*aggregates).drop("_run")

    def _scan(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> Self:
        sort_order = [direction(name) for name in self.order]
        ordinary = _with_running_aggregates(
            self.ordinary,
            aggregates,
            Window.partitionBy(*self.keys).orderBy(*sort_order),
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*sort_order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = struct(
            *(
                agg.of_rows(agg.value).over(running_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        slice_totals = when(lead(_SLICE).over(slice_window).isNull(), totals)
        scanned = materialize(
            _with_running_aggregates(
                self.sliced.withColumn("_totals", slice_totals),
                aggregates,
                slice_window,
            )
        )
        carry_values = self._carried_values(
            scanned.dropna(subset="_totals"), aggregates, direction(_SLICE)
        )
        carry_values = broadcast_if_small(carry_values, self.piece_count)
        joined = join_null_safe(
            scanned.drop("_totals"), carry_values, [*self.keys, _SLICE]
        )
        merged_columns = {
            name: agg.combine(col(name), col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            ordinary=ordinary,
            sliced=joined.withColumns(merged_columns).drop("_carried"),
        )

    def _carried_values(
        self,
        slice_totals: DataFrame,
        aggregates: dict[str, MergeableAggregate],
        slice_order: Column,
    ) -> DataFrame:
        slice_aggregates = {
            name: replace(agg, value=col("_totals")[name], of_rows=agg.of_slices)
            for name, agg in aggregates.items()
        }
        carry_values = _with_running_aggregates(
            slice_totals,
            slice_aggregates,
            Window.partitionBy(*self.keys).orderBy(slice_order),
        )
        return carry_values.select(
            *self.keys, _SLICE, struct(*aggregates).alias("_carried")
        )


def differs_from(previous: Column, value: Column) -> Column:
    """Return whether `value` differs from the value in `previous`, a one-field struct that is null on the first row."""
    return ~previous.eqNullSafe(struct(value))


def _with_running_aggregates(
    df: DataFrame, aggregates: dict[str, MergeableAggregate], window: WindowSpec
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            name: agg.of_rows(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def _detect_hot_group_hashes(df: DataFrame, group_hash: Column) -> DataFrame:
    row_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(_DEFAULT_HOT_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / row_threshold)
    sample_counts = (
        df.select(group_hash.alias(_HOT_HASH))
        .sample(fraction, seed=0)
        .groupBy(_HOT_HASH)
        .count()
    )
    return sample_counts.where(col("count") > row_threshold * fraction).drop("count")
