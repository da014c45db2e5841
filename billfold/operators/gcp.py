"""Parse GCP export lines from JSON, resolve the current hourly charges and aggregate them into daily costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from billfold.domain import CLEAN_KEY, GcpMode
from billfold.functions.dates import parse_timestamp, utc_date
from billfold.functions.json_text import (
    is_blank,
    is_exact_as_double,
    with_json_object,
    with_column_evaluated_once,
)
from billfold.functions.money import parse_amount, total
from billfold.operators.validation import reject_reason, is_unparseable, filter_valid
from billfold.operators.versions import (
    unpack_sort_key,
    ascending_sort_key,
    with_default_region,
)

# The export line fields used by the loads. Timestamps and cost remain strings until they are validated.
LINE_SCHEMA = """struct<
    usage_start_time: string,
    usage_end_time: string,
    service: struct<description: string>,
    sku: struct<id: string>,
    project: struct<id: string>,
    location: struct<region: string>,
    cost: string
>"""

# A later delivery supersedes all earlier rows with the same key.
HOUR_KEY = ("source_system", "usage_start", "service", "project_id")
LINE_TIE_BREAK = ("sku_id", "region", "usage_end", "cost")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `payload`, valid or not, without a shuffle.

    Returns the other columns of `lines` plus usage_start, usage_end, service, sku_id, project_id,
    region and cost. An invalid line has a `reason`, `rejects` set to 1, and its original `payload`.
    """
    passthrough_columns = [name for name in lines.columns if name != "payload"]
    payload = col("payload")
    line = col("line")
    typed = col("typed")
    parsed = with_json_object(
        lines.where(~is_blank(payload)),
        "line",
        payload,
        LINE_SCHEMA,
        lambda record: is_exact_as_double(record["cost"]),
    )
    typed_fields = struct(
        parse_timestamp(line["usage_start_time"]).alias("start"),
        parse_timestamp(line["usage_end_time"]).alias("end"),
        parse_amount(line["cost"]).alias("cost"),
    )
    reason = reject_reason(
        bad_payload=line.isNull(),
        bad_time=typed["start"].isNull()
        | is_unparseable(line["usage_end_time"], typed["end"]),
        missing_service=line["service"]["description"].isNull(),
        bad_amount=is_unparseable(line["cost"], typed["cost"]),
    )
    return with_column_evaluated_once(parsed, "typed", typed_fields).select(
        *passthrough_columns,
        typed["start"].alias("usage_start"),
        typed["end"].alias("usage_end"),
        line["service"]["description"].alias("service"),
        line["sku"]["id"].alias("sku_id"),
        line["project"]["id"].alias("project_id"),
        line["location"]["region"].alias("region"),
        typed["cost"].alias("cost"),
        reason.alias("reason"),
        when(reason.isNotNull(), 1).cast("bigint").alias("rejects"),
        when(reason.isNotNull(), payload).alias("payload"),
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse `lines` and return the valid ones, without deduplicating."""
    return filter_valid(parse_lines(lines))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest line per hour key, breaking ties by lowest SKU, region, end time and cost."""
    sort_order = (desc("delivered_at"), *map(asc_nulls_last, LINE_TIE_BREAK))
    # Spark also applies this filter before the shuffle, so each task emits only one line for a hot key.
    ranked = lines.withColumn(
        "place", row_number().over(Window.partitionBy(*HOUR_KEY).orderBy(*sort_order))
    )
    return ranked.where(col("place") == 1).select(
        *HOUR_KEY, "delivered_at", *LINE_TIE_BREAK
    )


def deduplicate_lines_with_stats(lines: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_lines` and add statistics on each key's candidate lines.

    `candidates` counts the lines across all deliveries. `newest_candidates` counts those in the latest
    delivery, and `newest_cost` is their total cost.
    """
    delivery_stats = lines.groupBy(*HOUR_KEY, "delivered_at").agg(
        F.min(ascending_sort_key(*LINE_TIE_BREAK)).alias("row"),
        count("*").alias("newest_candidates"),
        total("cost").alias("newest_cost"),
    )
    hourly_stats = delivery_stats.groupBy(*HOUR_KEY).agg(
        F.max(struct("delivered_at", "row", "newest_candidates", "newest_cost")).alias(
            "newest"
        ),
        F.sum("newest_candidates").alias("candidates"),
    )
    return hourly_stats.select(
        *HOUR_KEY,
        "newest.delivered_at",
        *unpack_sort_key("newest", *LINE_TIE_BREAK),
        "candidates",
        "newest.newest_candidates",
        "newest.newest_cost",
    )


def aggregate_charges_by_delivery(lines: DataFrame) -> DataFrame:
    """Sum lines per hour key, delivery and region, the finest grain needed for lossless daily costs."""
    return (
        with_default_region(lines)
        .groupBy(*HOUR_KEY, "delivered_at", "region")
        .agg(
            total("cost").alias("cost"),
            F.max("usage_end").alias("usage_end"),
            count("*").alias("lines"),
        )
    )


def with_clean_key(charges: DataFrame) -> DataFrame:
    """Add the clean key's start_date and resource_group to hourly rows."""
    return charges.withColumns(
        {"start_date": utc_date("usage_start"), "resource_group": col("service")}
    )


def format_project_ids(project_ids: Column) -> Column:
    """Format project IDs as a sorted, comma-separated string, or null if there are none."""
    return when(size(project_ids) > 0, array_join(sort_array(project_ids), ","))


def roll_up_by_day(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum hourly lines by account, start date, end date, service, project and region.

    The end date is part of the grain, so an hour that ends at midnight produces a separate row.
    """
    return lines.groupBy(
        "source_system",
        utc_date("usage_start").alias("start_date"),
        utc_date("usage_end").alias("end_date"),
        col("service").alias("resource_group"),
        col("project_id").alias("tags"),
        "region",
    ).agg(
        total("cost").alias("amount"), count("*").alias("line_count"), *extra_aggregates
    )


def compute_daily_costs(lines: DataFrame, mode: GcpMode) -> DataFrame:
    """Compute daily costs, with line_count and version_at, from the lines that are current under `mode`."""
    version_at = F.max("delivered_at").alias("version_at")
    if GcpMode(mode) is GcpMode.PICK_ONE:
        return roll_up_by_day(deduplicate_lines(lines), version_at)

    # Spark also applies a `rank = 1` filter within each task, so superseded charges are not shuffled again.
    delivery_rank = rank().over(
        Window.partitionBy(*HOUR_KEY).orderBy(desc("delivered_at"))
    )
    latest_charges = (
        aggregate_charges_by_delivery(lines)
        .withColumn("newness", delivery_rank)
        .where(col("newness") == 1)
    )
    return (
        with_clean_key(latest_charges)
        .groupBy(*CLEAN_KEY)
        .agg(
            utc_date(F.max("usage_end")).alias("end_date"),
            format_project_ids(collect_set("project_id")).alias("tags"),
            total("cost").alias("amount"),
            F.sum("lines").alias("line_count"),
            version_at,
        )
    )
