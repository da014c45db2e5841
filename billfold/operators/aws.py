"""Parse JSON pages of AWS cost responses into one typed row per day, service and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
)

from billfold.functions.dates import parse_date
from billfold.functions.json_text import (
    is_exact_as_double,
    with_json_object,
    with_column_evaluated_once,
)
from billfold.functions.money import parse_amount
from billfold.operators.validation import reject_reason, is_unparseable, filter_valid

# The cost response fields used by the loads. Dates and amounts remain strings until they are validated.
RESPONSE_SCHEMA = """struct<
    GroupDefinitions: array<struct<Key: string>>,
    ResultsByTime: array<struct<
        TimePeriod: struct<Start: string, End: string>,
        Groups: array<struct<Keys: array<string>, Metrics: struct<BlendedCost: struct<Amount: string>>>>
    >>
>"""
_GROUP_FIELDS = ("start_date", "end_date", "resource_group", "region", "amount")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode each `payload` into its groups, without a shuffle.

    Each valid group produces a row with start_date, end_date, resource_group, region and amount, plus the other
    columns of `pages`. A page's invalid groups produce one row per `reason`, with their count in `rejects`
    and the page's `payload`. An unparseable page also produces a reject row.
    """
    passthrough_columns = [name for name in pages.columns if name != "payload"]
    response = col("response")
    groups = col("groups")
    responses = with_json_object(
        pages, "response", col("payload"), RESPONSE_SCHEMA, _has_exact_amounts
    )
    valid_groups = F.filter(groups, lambda group: group["reason"].isNull())
    output_rows = concat(
        transform(valid_groups, lambda group: _output_struct(group=group)),
        _build_rejects(response, groups),
    )
    return (
        with_column_evaluated_once(
            responses, "groups", coalesce(_parse_groups(response), array())
        )
        .select(*passthrough_columns, inline(output_rows))
        .select(
            *passthrough_columns,
            *(f"group.{name}" for name in _GROUP_FIELDS),
            "reason",
            "rejects",
            "payload",
        )
    )


def parse_valid_groups(pages: DataFrame) -> DataFrame:
    """Parse `pages` and return the valid groups, without deduplicating."""
    return filter_valid(parse_pages(pages))


def _parse_groups(response: Column) -> Column:
    """Parse and validate all groups of a response into a single array."""
    service_index = (
        get(response["GroupDefinitions"], 0)["Key"].eqNullSafe("REGION").cast("int")
    )

    def parse_group(day: Column, group: Column) -> Column:
        return struct(
            day["start"].alias("start_date"),
            day["end"].alias("end_date"),
            get(group["Keys"], service_index).alias("resource_group"),
            get(group["Keys"], 1 - service_index).alias("region"),
            parse_amount(_blended_cost_string(group)).alias("amount"),
            _blended_cost_string(group).alias("amount_text"),
            day["end_text"].alias("end_text"),
        )

    days = transform(
        F.filter(response["ResultsByTime"], lambda day: day["Groups"].isNotNull()),
        _parse_daily_result,
    )
    groups_by_day = transform(
        days,
        lambda day: transform(day["groups"], lambda group: parse_group(day, group)),
    )
    return transform(flatten(groups_by_day), _with_reject_reason)


def _build_rejects(response: Column, groups: Column) -> Column:
    """Build one reject record for each distinct page-level or group-level reject reason."""
    page_reason = reject_reason(bad_payload=response["ResultsByTime"].isNull())
    reasons = array_compact(array_union(groups["reason"], array(page_reason)))

    def build_reject(reason: Column) -> Column:
        count = size(F.filter(groups, lambda group: group["reason"] == reason))
        return _output_struct(
            reason=reason,
            rejects=greatest(count, lit(1)).cast("bigint"),
            payload=col("payload"),
        )

    return transform(reasons, build_reject)


def _output_struct(**fields: Column) -> Column:
    """Build an output row struct with either a valid group or the reject fields populated."""
    return struct(
        *(
            fields.get(name, lit(None)).alias(name)
            for name in ("group", "reason", "rejects", "payload")
        )
    )


def _parse_daily_result(day: Column) -> Column:
    period = day["TimePeriod"]
    return struct(
        parse_date(period["Start"]).alias("start"),
        parse_date(period["End"]).alias("end"),
        period["End"].alias("end_text"),
        day["Groups"].alias("groups"),
    )


def _with_reject_reason(group: Column) -> Column:
    reason = reject_reason(
        bad_time=group["start_date"].isNull()
        | is_unparseable(group["end_text"], group["end_date"]),
        missing_service=group["resource_group"].isNull(),
        bad_amount=is_unparseable(group["amount_text"], group["amount"]),
    )
    return group.withField("reason", reason)


def _blended_cost_string(group: Column) -> Column:
    return group["Metrics"]["BlendedCost"]["Amount"]


def _has_exact_amounts(response: Column) -> Column:
    return forall(
        response["ResultsByTime"],
        lambda day: forall(
            day["Groups"], lambda group: is_exact_as_double(_blended_cost_string(group))
        ),
    )
