"""Data quality checks on the persisted conform and clean zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from billfold.domain import CLEAN_KEY
from billfold.functions.dates import calendar_day_window
from billfold.functions.money import or_zero
from billfold.operators.relations import scalar_aggregate
from billfold.operators.validation import NULL_KEY
from billfold.operators.versions import (
    has_clean_key,
    get_latest_costs,
    with_default_region,
)


def find_key_violations(conform: DataFrame) -> DataFrame:
    """Find conform keys that are null, have conflicting latest amounts, or are duplicated."""
    version_counts = (
        with_default_region(conform)
        .groupBy(*CLEAN_KEY, "updated_at")
        .agg(
            count("*").alias("rows"), count_distinct(struct("amount")).alias("amounts")
        )
    )
    key_counts = version_counts.groupBy(*CLEAN_KEY).agg(
        F.sum("rows").alias("row_count"),
        max_by("amounts", "updated_at").alias("newest_amounts"),
    )
    violation = (
        when(~has_clean_key(), NULL_KEY)
        .when(col("newest_amounts") > 1, "ambiguous")
        .when(col("row_count") > 1, "duplicate")
    )
    return key_counts.where(violation.isNotNull()).select(
        *CLEAN_KEY, violation.alias("violation"), "row_count", "newest_amounts"
    )


def reconcile(conform: DataFrame, clean: DataFrame) -> DataFrame:
    """Return the daily costs that differ between the clean zone and the latest conform version."""

    def prepare_join_side(df: DataFrame, zone: str) -> DataFrame:
        return df.select(
            *CLEAN_KEY,
            col("amount").alias(f"{zone}_amount"),
            lit(True).alias(f"in_{zone}"),
        )

    joined = prepare_join_side(get_latest_costs(conform), "conform").join(
        prepare_join_side(clean, "clean"), list(CLEAN_KEY), "full"
    )
    status = (
        when(isnull("in_clean"), "only_conform")
        .when(isnull("in_conform"), "only_clean")
        .when(~col("conform_amount").eqNullSafe(col("clean_amount")), "differs")
    )
    difference = or_zero("conform_amount") - or_zero("clean_amount")
    return joined.where(status.isNotNull()).select(
        *CLEAN_KEY,
        status.alias("status"),
        "conform_amount",
        "clean_amount",
        difference.alias("difference"),
    )


def missing_days(clean: DataFrame) -> DataFrame:
    """Find date gaps between each account's first day and the latest day across all accounts."""
    account_days = clean.select("source_system", "start_date").distinct()
    next_day = lead("start_date").over(
        calendar_day_window("start_date", "source_system")
    )
    gaps = account_days.withColumn("next_day", next_day).withColumns(
        {
            "gap_start": date_add("start_date", 1),
            "gap_end": coalesce(
                date_sub("next_day", 1),
                scalar_aggregate(account_days, F.max("start_date")),
            ),
        }
    )
    return gaps.where(col("gap_start") <= col("gap_end")).select(
        "source_system",
        "gap_start",
        "gap_end",
        (datediff("gap_end", "gap_start") + 1).alias("missing_days"),
        (last_day("gap_start") <= col("gap_end")).alias("has_month_end"),
        isnull("next_day").alias("still_open"),
    )
