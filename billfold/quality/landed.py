"""Data quality checks for landed payloads. `deliveries` is a DataFrame read from a landing source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    create_map,
    isnotnull,
    isnull,
    length,
    lit,
    schema_of_variant,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from billfold.domain import AWS, COLUMN_WIDTHS, DELIVERY_KEY, FILE_KEY, GCP
from billfold.functions.json_text import parse_json_value, with_column_evaluated_once
from billfold.operators import aws, gcp
from billfold.operators.relations import scalar_aggregate, union_all
from billfold.operators.validation import (
    InvalidInputError,
    filter_rejected,
    filter_valid,
)
from billfold.session import READ_SETTINGS, borrowed_settings, cached, materialize
from billfold.sources.landing import filter_by_provider
from billfold.sources.storage import publish_table


def find_rejected_records(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per rejected record and reason, with the reject count and original payload."""
    return union_all(
        filter_rejected(items, *extra_columns) for items in _parse_both(deliveries)
    )


def rejected_files(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file with rejected records, with its total `rejects` and alphabetically first `reason`."""
    # Streaming rows have no record ID.
    rejects = find_rejected_records(
        deliveries.withColumn("record_id", lit(None)), "file_name", *extra_columns
    )
    aggregates = F.min("reason").alias("reason"), F.sum("rejects").alias("rejects")
    return rejects.groupBy(*FILE_KEY, *extra_columns).agg(*aggregates)


def require_valid(
    deliveries: DataFrame, judge: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Raise `InvalidInputError` if any page, group or line would be rejected.

    `judge` is an optional validator that returns the `rejected_files` of `deliveries`, e.g. using cached results.
    """
    _raise_if_invalid(
        judge(deliveries) if judge else union_all(_parse_both(deliveries))
    )


def require_widths(deliveries: DataFrame) -> None:
    """Raise `InvalidInputError` if any value is too long for its column's declared width."""
    if row := find_width_violations(deliveries).first():
        raise InvalidInputError(
            f"{row.value!r} of {row.source_system} is too long for {row.column_name}"
        )


def validate_deliveries(
    deliveries: DataFrame, output_dir: str, *, fail: bool = False
) -> DataFrame:
    """Accept or reject each delivery as a whole, and return the validation results.

    Writes the results and rejection reasons to `verdicts`, and the typed items of accepted deliveries to
    `aws_groups` and `gcp_lines`. With `fail`, any rejection raises `InvalidInputError` and nothing is written.
    """
    parsed_groups, parsed_lines = _parse_both(deliveries)
    with cached(parsed_groups) as groups, cached(parsed_lines) as lines:
        items = union_all([groups, lines]).withColumn("is_valid", isnull("reason"))
        if fail:
            _raise_if_invalid(items)
        # Include the landed rows so that deliveries with no items still get a result.
        results = (
            union_all([items, deliveries.select(*DELIVERY_KEY)])
            .groupBy(*DELIVERY_KEY)
            .agg(
                count_if("is_valid").alias("valid_items"),
                zeroifnull(F.sum("rejects")).alias("invalid_items"),
                (F.count("reason") == 0).alias("accepted"),
                sort_array(collect_set("reason")).alias("reasons"),
            )
        )
        results = publish_table(results, f"{output_dir}/verdicts")
        rejected = results.where(~col("accepted"))
        for name, parsed in (("aws_groups", groups), ("gcp_lines", lines)):
            publish_table(
                filter_valid(parsed).join(rejected, list(DELIVERY_KEY), "anti"),
                f"{output_dir}/{name}",
            )
    return results


def find_width_violations(deliveries: DataFrame) -> DataFrame:
    """Find values in valid items whose character length exceeds their column's declared width."""
    groups, lines = (filter_valid(parsed) for parsed in _parse_both(deliveries))
    items = union_all(
        [
            groups,
            lines.withColumnsRenamed(
                {"service": "resource_group", "project_id": "tags"}
            ),
        ]
    )
    too_long = [
        when(length(name) > width, col(name)).alias(name)
        for name, width in COLUMN_WIDTHS.items()
    ]
    values = items.select("provider", col("source_system").alias("account"), *too_long)
    return (
        values.unpivot(
            ["provider", "account"], list(COLUMN_WIDTHS), "column_name", "value"
        )
        .where(isnotnull("value"))
        .groupBy(
            "provider", col("account").alias("source_system"), "column_name", "value"
        )
        .agg(length("value").alias("value_length"), F.count("*").alias("occurrences"))
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile object payloads by top-level field and JSON type: frequency, account count, and first and last seen."""
    with borrowed_settings(lines.sparkSession, READ_SETTINGS):
        profile = materialize(_field_counts(lines))
    share = try_divide("line_count", scalar_aggregate(profile, F.sum("objects"))).alias(
        "share"
    )
    return profile.where(isnotnull("field")).select(
        "field",
        "json_type",
        "line_count",
        share,
        "accounts",
        "first_seen_at",
        "last_seen_at",
    )


def _field_counts(lines: DataFrame) -> DataFrame:
    objects = with_column_evaluated_once(
        lines, "line", parse_json_value(col("payload"))
    ).where(_is_object(col("line")))
    fields = lines.sparkSession.tvf.variant_explode_outer(col("line").outer())
    entries = objects.lateralJoin(fields).withColumnRenamed("key", "field")
    # Each object has exactly one entry at position 0 (null if it is empty), so counting these gives the object count.
    is_first_entry = zeroifnull("pos") == 0
    account_stats = entries.groupBy(
        "field", _json_type(col("value")).alias("json_type"), "source_system"
    ).agg(
        F.count("*").alias("line_count"),
        count_if(is_first_entry).alias("objects"),
        F.min("delivered_at").alias("first_seen_at"),
        F.max("delivered_at").alias("last_seen_at"),
    )
    return account_stats.groupBy("field", "json_type").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("objects").alias("objects"),
        F.count("*").alias("accounts"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def _parse_both(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return aws.parse_pages(filter_by_provider(deliveries, AWS)), gcp.parse_lines(
        filter_by_provider(deliveries, GCP)
    )


def _raise_if_invalid(items: DataFrame) -> None:
    rejects = items.where(isnotnull("reason"))
    count, first = rejects.agg(
        F.sum("rejects"), F.min(struct(*FILE_KEY, "reason"))
    ).first()
    if count:
        raise InvalidInputError(
            f"{count} invalid item(s), such as {first.reason} in {first.file_name} of the {first.provider} delivery"
            f" for {first.source_system} at {first.delivered_at}"
        )


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _json_type(value: Column) -> Column:
    """Return a variant's JSON type. Objects and arrays are detected by casting, far cheaper than schema inference."""
    scalar_types = create_map(
        *map(lit, ("VOID", "null", "STRING", "string", "BOOLEAN", "boolean"))
    )
    return (
        when(_is_object(value), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(
            coalesce(
                try_element_at(scalar_types, schema_of_variant(value)), lit("number")
            )
        )
    )
