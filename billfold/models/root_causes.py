"""Detect spikes in the daily spend of GCP accounts and attribute each to a few slices of spend.

A leaf is one combination of service, SKU, project, region and team; a slice fixes any subset of these dimensions.
A leaf is elevated if its cost on the spike day is more than 50% above its mean daily cost in the baseline window,
and the difference is its excess. Attribution uses greedy set cover: each iteration selects the slice whose elevated
leaves have the most excess not yet covered, provided that the slice excludes most of the non-elevated spend.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    coalesce,
    col,
    concat_ws,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping,
    grouping_id,
    least,
    lit,
    sequence,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from billfold.functions.dates import calendar_day_window, utc_date
from billfold.functions.ledger import TEAM_LABEL, label_value
from billfold.functions.money import TOTAL_TYPE, total, total_or_zero
from billfold.operators.relations import (
    join_null_safe,
    column_subsets,
    union_all,
    with_group_totals,
)
from billfold.session import materialize

DIMENSIONS = ("service", "sku_id", "project_id", "region", "team")
BASELINE_DAYS = 28

_BILL_KEY = ("source_system", "currency")
_SPIKE_KEY = (*_BILL_KEY, "spike_day")
_SPIKE_VALUES = ("baseline_days", "day_cost", "baseline")
_MIN_BASELINE_DAYS = 14
_MIN_DEVIATIONS = 3
_MIN_RISE = 0.5


def explain_spikes(ledger: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Return one row per spike and contributing slice, ranked by `place`, until `coverage` of the spike is explained.

    `dimensions` lists the dimensions a slice fixes; the others are null. Each leaf counts towards the `slice_cost`,
    `excess` and `share` of the first slice that contains it. Each rank takes one pass over the remaining spikes.
    """
    charges = ledger.dropna(subset=["usage_start_time", "cost"]).select(
        *_BILL_KEY,
        utc_date("usage_start_time").alias("day"),
        col("service.description").alias("service"),
        col("sku.id").alias("sku_id"),
        col("project.id").alias("project_id"),
        "location.region",
        label_value(TEAM_LABEL).alias("team"),
        "cost",
    )
    daily_costs = charges.groupBy(*_BILL_KEY, "day", *DIMENSIONS).agg(
        total("cost").alias("cost")
    )
    leaves = _with_account_currency(materialize(daily_costs))
    return _greedy_cover(_spike_leaves(leaves, find_spikes(leaves)), coverage)


def find_spikes(costs: DataFrame) -> DataFrame:
    """Return the days when an account's `cost` is over three standard deviations and 50% above its trailing mean.

    Days without charges count as zero, starting from the account's first day.
    """
    day_window = calendar_day_window("day", *_BILL_KEY)
    baseline_window = day_window.rangeBetween(-BASELINE_DAYS, -1)
    cost = col("day_cost")
    baseline_days = least(
        datediff("day", F.min("day").over(day_window)), lit(BASELINE_DAYS)
    )
    daily_stats = (
        costs.groupBy(*_BILL_KEY, "day")
        .agg(total("cost").cast("double").alias("day_cost"))
        .withColumns(
            {
                "baseline_days": baseline_days,
                "baseline": try_divide(
                    zeroifnull(F.sum(cost).over(baseline_window)), baseline_days
                ),
                "mean_square": try_divide(
                    zeroifnull(F.sum(cost * cost).over(baseline_window)), baseline_days
                ),
            }
        )
    )
    baseline = col("baseline")
    stddev = sqrt(greatest(col("mean_square") - baseline * baseline, lit(0.0)))
    is_spike = cost - baseline > greatest(
        stddev * _MIN_DEVIATIONS, F.abs(baseline) * _MIN_RISE
    )
    spikes = daily_stats.where((col("baseline_days") >= _MIN_BASELINE_DAYS) & is_spike)
    return spikes.select(*_BILL_KEY, col("day").alias("spike_day"), *_SPIKE_VALUES)


def _with_account_currency(costs: DataFrame) -> DataFrame:
    """Fill null currencies in single-currency accounts, so those costs are not grouped as a separate bill."""
    only_currency = when(
        F.min("currency") == F.max("currency"), F.min("currency")
    ).alias("only_currency")
    enriched_costs = with_group_totals(costs, ["source_system"], only_currency)
    return enriched_costs.withColumn("currency", coalesce("currency", "only_currency"))


def _spike_leaves(leaves: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return each spike's leaves with their `excess` if elevated or `steady` spend if not, plus per-spike totals."""
    spike_columns = [*_SPIKE_KEY, *_SPIKE_VALUES]
    day_offsets = spikes.withColumn("age", explode(sequence(lit(0), "baseline_days")))
    lookback_days = day_offsets.withColumn("day", date_sub("spike_day", col("age")))
    baseline_cost = col("earlier").cast("double") / col("baseline_days")
    spike_cost = col("on_day").cast("double")
    is_elevated = spike_cost - baseline_cost > greatest(
        baseline_cost * _MIN_RISE, lit(0.0)
    )
    spike_leaves = (
        join_null_safe(leaves, lookback_days, [*_BILL_KEY, "day"])
        .groupBy(*spike_columns, *DIMENSIONS)
        .agg(
            total_or_zero(when(col("age") == 0, col("cost"))).alias("on_day"),
            total_or_zero(when(col("age") > 0, col("cost"))).alias("earlier"),
        )
        .withColumns(
            {
                "excess": when(
                    is_elevated, (spike_cost - baseline_cost).cast(TOTAL_TYPE)
                ),
                "steady": when(~is_elevated, F.abs("earlier")),
            }
        )
    )
    totals = total("excess").cast("double").alias("all_excess"), total_or_zero(
        "steady"
    ).alias("all_steady")
    # The spike can be smaller than the total excess (some leaves decreased) or larger (some rose below the threshold).
    explainable_excess = least("all_excess", col("day_cost") - col("baseline"))
    return with_group_totals(materialize(spike_leaves), _SPIKE_KEY, *totals).withColumn(
        "whole", explainable_excess
    )


def _greedy_cover(leaves: DataFrame, coverage: float) -> DataFrame:
    uncovered = materialize(leaves.withColumn("covered", lit(0.0)))
    selected_slices = []
    slice_col = col("slice")
    while True:
        best_slices = materialize(_select_best_slices(uncovered))
        selected_slices.append(
            best_slices.withColumn("place", lit(len(selected_slices) + 1))
        )
        pending_spikes = best_slices.where(col("covered") < coverage).select(
            *_SPIKE_KEY, "covered", "slice"
        )
        if pending_spikes.isEmpty():
            break
        fixed_dims = split(slice_col["dimensions"], ",")
        mismatches = (
            array_contains(fixed_dims, name) & ~col(name).eqNullSafe(slice_col[name])
            for name in DIMENSIONS
        )
        uncovered = join_null_safe(
            uncovered.drop("covered"), pending_spikes, _SPIKE_KEY
        ).where(reduce(or_, mismatches))
        uncovered = materialize(uncovered.drop("slice"))
    slice_fields = (
        f"slice.{name}"
        for name in ("dimensions", *DIMENSIONS, "slice_cost", "excess", "share")
    )
    return union_all(selected_slices).select(
        *_SPIKE_KEY, "day_cost", "baseline", "place", *slice_fields
    )


def _select_best_slices(leaves: DataFrame) -> DataFrame:
    """Select the `slice` with the most excess per spike and add its share to `covered`. Ties go to the most specific.

    A slice is excluded as too broad if its share of the steady spend is more than half its share of the excess.
    """
    spike_columns = [
        *_SPIKE_KEY,
        "day_cost",
        "baseline",
        "covered",
        "whole",
        "all_excess",
        "all_steady",
    ]
    grouping_sets = [
        [*spike_columns, *fixed_dims]
        for fixed_dims in column_subsets(DIMENSIONS)
        if fixed_dims
    ]
    slices = leaves.groupingSets(grouping_sets, *spike_columns, *DIMENSIONS).agg(
        bit_count(grouping_id()).alias("open_dimensions"),
        concat_ws(",", *(when(grouping(name) == 0, name) for name in DIMENSIONS)).alias(
            "dimensions"
        ),
        total("on_day").cast("double").alias("slice_cost"),
        total("excess").cast("double").alias("excess"),
        total_or_zero("steady").alias("steady"),
    )
    excess = col("excess")
    is_selective = 2 * col("steady") * col("all_excess") <= col("all_steady") * excess
    share = (excess / col("whole")).alias("share")
    sort_key = struct(
        -excess,
        "open_dimensions",
        "dimensions",
        *DIMENSIONS,
        "slice_cost",
        "excess",
        share,
    )
    best_slices = (
        slices.where((excess > 0) & is_selective)
        .groupBy(*spike_columns)
        .agg(F.min(sort_key).alias("slice"))
    )
    return best_slices.withColumn("covered", col("covered") + col("slice.share"))
