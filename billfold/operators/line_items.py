"""Compute daily costs from the providers' typed line items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, isnotnull, lit

from billfold.domain import AWS, GCP
from billfold.functions.dates import DateRange, utc_date
from billfold.functions.money import total
from billfold.operators.gcp import roll_up_by_day

_COMMON_COLUMNS = (
    "source_system",
    "start_date",
    "end_date",
    "resource_group",
    "tags",
    "region",
    "amount",
)


def deduplicate_items(aws_items: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate AWS line items, returning the line item ID and the given columns.

    Redelivered items are exact duplicates, so a hash aggregate over just the required columns is enough.
    """
    return aws_items.select("line_item_id", *columns).distinct()


def aws_daily_costs(
    aws_items: DataFrame,
    date_range: DateRange | None = None,
    dimensions: Sequence[str] = ("service", "region"),
    metric: str = "blended_cost",
) -> DataFrame:
    """Sum a cost `metric` by account, day and `dimensions`. The defaults match an AWS cost response.

    Each item is attributed entirely to its start date. `date_range` optionally filters the result. The service is
    returned as `resource_group`.
    """
    in_range = (
        isnotnull("usage_start")
        if date_range is None
        else date_range.has_instant("usage_start")
    )
    filtered_items = aws_items.where(in_range).withColumn(
        "start_date", utc_date("usage_start")
    )
    return (
        deduplicate_items(
            filtered_items, "source_system", "start_date", *dimensions, metric
        )
        .groupBy(
            "source_system",
            "start_date",
            date_add("start_date", 1).alias("end_date"),
            *dimensions
        )
        .agg(total(metric).alias("amount"), count("*").alias("items"))
        .withColumnRenamed("service", "resource_group")
    )


def gcp_daily_costs(ledger: DataFrame) -> DataFrame:
    """Compute daily costs from the GCP ledger, treating every row as a charge. Credits are excluded."""
    lines = ledger.where(isnotnull("usage_start_time")).select(
        "source_system",
        col("usage_start_time").alias("usage_start"),
        col("usage_end_time").alias("usage_end"),
        col("service.description").alias("service"),
        col("project.id").alias("project_id"),
        "location.region",
        "cost",
    )
    return roll_up_by_day(lines)


def all_daily_costs(aws_items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union AWS and GCP daily costs using the conform zone's columns. Currencies are not converted."""
    aws_costs = aws_daily_costs(aws_items).withColumn("tags", lit(None).cast("string"))
    return aws_costs.select(lit(AWS).alias("provider"), *_COMMON_COLUMNS).unionByName(
        gcp_daily_costs(ledger).select(lit(GCP).alias("provider"), *_COMMON_COLUMNS)
    )
