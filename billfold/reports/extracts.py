"""Tables derived from the clean zone for downstream use: account extracts and the drill-down cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    grouping,
    lit,
)

from billfold.domain import COST_COLUMNS, SERIES_KEY
from billfold.functions.dates import DateRange, month_start
from billfold.functions.money import total
from billfold.operators.relations import column_subsets
from billfold.sources.storage import publish_table
from billfold.sources.zones import filter_date_range

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXTRACT_FORMATS = {"parquet": {}, "json": {}, "csv": _CSV_OPTIONS}


def write_account_extract(
    clean: DataFrame,
    account: str,
    days: DateRange,
    path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write one account's daily costs for a date range to `path`, and return the written rows."""
    account_costs = filter_date_range(clean, days).where(
        col("source_system") == account
    )
    return publish_table(
        account_costs.select(*COST_COLUMNS),
        path,
        file_format,
        **EXTRACT_FORMATS[file_format]
    )


def drill_down_cube(clean: DataFrame) -> DataFrame:
    """Aggregate spend for every combination of account, service, region and month.

    `rolled_up` is a bitmask of the dimensions a row aggregates over (8, 4, 2 and 1 respectively). The input is
    pre-aggregated to one row per series and month, with its days as a bitmask, so that counting distinct days
    does not shuffle sixteen copies of the table.
    """
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth("start_date")
    )
    sum_aggs = (total("amount").alias("amount"), F.sum("row_count").alias("row_count"))
    series_months = clean.groupBy(
        *SERIES_KEY, month_start("start_date").alias("month")
    ).agg(
        total("amount").alias("amount"),
        count("*").alias("row_count"),
        bit_or(day_bit).alias("days"),
    )
    grouping_sets = [[*columns, "month"] for columns in column_subsets(SERIES_KEY)]
    monthly_totals = series_months.groupingSets(
        grouping_sets, *SERIES_KEY, "month"
    ).agg(
        F.grouping_id().alias("subset"),
        *sum_aggs,
        bit_count(bit_or("days")).alias("active_days")
    )
    slice_key = ["subset", *SERIES_KEY]
    cube = monthly_totals.groupingSets(
        [[*slice_key, "month"], slice_key], *slice_key, "month"
    ).agg(
        grouping("month").alias("all_months"),
        *sum_aggs,
        F.sum("active_days").alias("active_days")
    )
    grouping_id = (col("subset") + col("all_months")).cast("int").alias("rolled_up")
    return cube.select(
        grouping_id, *SERIES_KEY, "month", "amount", "row_count", "active_days"
    )
