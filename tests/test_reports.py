"""Tests for report and quality check outputs, and for edge cases the sample tables do not cover."""

from decimal import Decimal

import pytest

from billfold.domain import COST_COLUMNS
from billfold.functions.dates import DateRange
from billfold.operators.line_items import aws_daily_costs
from billfold.operators.validation import InvalidInputError
from billfold.quality import feeds, landed
from billfold.reports import allocation, comparable, dashboard, extracts
from billfold.sources.landing import read_deliveries
from billfold.sources.tables import AWS_LINE_ITEMS, GCP_LINE_ITEMS
from tests.building import (
    at,
    make_aws_day,
    make_aws_group,
    make_aws_page,
    cost,
    make_costs_df,
    make_df,
    gcp_line,
    land_gcp_shard,
    land_aws_page,
    may_date,
    values,
)


def test_date_range_only_affects_ranking_and_null_total_ranks_first(spark):
    amounts = {"b": 5, "a": 5, "B": 5, "unknown": None, "small": 1}
    rows = [
        cost(20, amount, resource_group=service) for service, amount in amounts.items()
    ]
    clean_df = make_costs_df(
        spark,
        [*rows, cost(1, 7, resource_group="a"), cost(1, 99, resource_group="ended")],
    )
    date_range = DateRange(may_date(10), may_date(20))
    top_services_df = dashboard.rank_top_services(clean_df, date_range, count=3)
    assert values(top_services_df, "place", "resource_group") == [
        (1, "unknown"),
        (2, "B"),
        (3, "a"),
    ]
    history = dashboard.top_services_by_day(clean_df, date_range, count=3).collect()
    assert [row.time for row in history] == [may_date(20)] * 3 + [may_date(1)]


def test_dashboard_refresh_limits_rows_and_overwrites_previous_output(spark, tmp_path):
    clean_df = make_costs_df(
        spark,
        [cost(day, 1, source_system=account) for day in (1, 2) for account in "cab"],
    )
    panels = dashboard.refresh_dashboard(
        clean_df, str(tmp_path), DateRange.trailing(may_date(2)), row_limit=2
    )
    assert values(panels.regions, "source_system", "time") == [
        ("a", may_date(1)),
        ("a", may_date(2)),
    ]
    assert values(panels.accounts, "source_system", "value") == [("a", 2), ("b", 2)]
    assert panels.top_services.count() == 6

    dashboard.refresh_dashboard(
        make_costs_df(spark, []), str(tmp_path), DateRange.trailing(may_date(2))
    )
    for name in ("regions", "accounts", "top_services"):
        stored_df = spark.read.parquet(str(tmp_path / name))
        assert stored_df.isEmpty() and stored_df.dtypes == getattr(panels, name).dtypes


def test_empty_table_has_no_grand_total(spark):
    assert dashboard.spend_by_account_with_total(make_costs_df(spark, [])).isEmpty()
    assert extracts.drill_down_cube(make_costs_df(spark, [])).isEmpty()


def test_published_series_is_sorted_by_date(spark, tmp_path):
    summary_df = dashboard.publish_series(
        make_costs_df(spark, [cost(9, 2), cost(1, None), cost(4, 2)]), str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).first().series == [
        (may_date(1), None),
        (may_date(4), 2),
        (may_date(9), 2),
    ]
    assert values(summary_df, "opening_value", "peak_time") == [(None, may_date(4))]


@pytest.mark.parametrize("file_format", extracts.EXTRACT_FORMATS)
def test_extract_preserves_edge_case_strings(spark, tmp_path, file_format):
    texts = ["", " padded ", 'say "hi", ok', "two\nlines", "地図", "back\\slash"]
    expected_rows = [
        cost(1, "0.0000000001", resource_group=text, region=text) for text in texts
    ] + [cost(2, None, tags="")]
    clean_df = make_costs_df(
        spark, [*expected_rows, cost(3, 1), cost(1, 1, source_system="acme ")]
    )
    extract_df = extracts.write_account_extract(
        clean_df,
        "acme",
        DateRange(may_date(1), may_date(2)),
        str(tmp_path),
        file_format,
    )
    assert values(extract_df, *COST_COLUMNS) == values(
        make_costs_df(spark, expected_rows), *COST_COLUMNS
    )


def test_extract_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        extracts.write_account_extract(
            make_costs_df(spark, []),
            "acme",
            DateRange(may_date(1), may_date(2)),
            str(tmp_path),
        )
    assert (tmp_path / "notes.txt").exists()


def test_aws_daily_costs_with_custom_dimension_and_metric(spark):
    common_fields = {
        "source_system": "acme",
        "usage_start": at(1, 5),
        "unblended_cost": Decimal(2),
    }
    rows = (
        {**common_fields, "line_item_id": item_id, "line_type": line_type}
        for item_id, line_type in zip((1, 1, 2, 3), "UUUT")
    )
    line_items_df = make_df(spark, AWS_LINE_ITEMS.schema, rows)
    daily_df = aws_daily_costs(
        line_items_df, dimensions=["line_type"], metric="unblended_cost"
    )
    assert values(daily_df, "line_type", "amount") == [("T", 2), ("U", 4)]
    assert aws_daily_costs(
        line_items_df, DateRange.month_before_run(may_date(1))
    ).isEmpty()


def test_shared_cost_stays_unallocated_when_no_project_has_positive_spend(spark):
    def make_charge_row(account, project_id, amount):
        row = {
            "source_system": account,
            "usage_start_time": at(1),
            "cost": Decimal(amount),
        }
        return {**row, "project": {"id": project_id}}

    rows = [
        make_charge_row("a", None, 8),
        make_charge_row("a", "p1", 1),
        make_charge_row("a", "p2", 3),
        make_charge_row("a", "p3", -2),
    ]
    line_items_df = make_df(
        spark,
        GCP_LINE_ITEMS.schema,
        [*rows, make_charge_row("b", None, 5), make_charge_row("b", "p1", -1)],
    )
    assert values(
        allocation.allocate_shared_costs(line_items_df),
        "source_system",
        "project_id",
        "total_cost",
    ) == [
        ("a", "p1", 3),
        ("a", "p2", 9),
        ("a", "p3", -2),
        ("b", "p1", -1),
        ("b", None, 5),
    ]


def test_missing_exchange_rate_falls_back_to_latest_rate_as_of_usage_start(spark):
    rates = [(1, None), (2, 2.0), (2, 4.0), (2, 0.0), (3, None), (4, 8.0)]
    common_fields = {"source_system": "acme", "currency": "EUR", "cost": Decimal(8)}
    rows = (
        {**common_fields, "usage_start_time": at(day), "currency_conversion_rate": rate}
        for day, rate in rates
    )
    spend_df = comparable.daily_spend_in_usd(
        make_df(spark, AWS_LINE_ITEMS.schema, []),
        make_df(spark, GCP_LINE_ITEMS.schema, rows),
    )
    assert values(
        spend_df, "usage_day", "cost_usd", "borrowed_rates", "unconverted"
    ) == [
        (may_date(1), 0, 0, 1),
        (may_date(2), 8, 1, 0),
        (may_date(3), 2, 1, 0),
        (may_date(4), 1, 0, 0),
    ]


def test_duplicate_deliveries_match_on_line_frequencies_ignoring_order(landing):
    for day, lines in enumerate(["aab", "abb", "baa", "ab", "aba"], 1):
        land_gcp_shard(landing, day, *lines)
    duplicates_df = feeds.find_duplicate_deliveries(read_deliveries(landing))
    assert values(duplicates_df, "delivered_at", "original_at") == [
        (at(3, 2), at(1, 2)),
        (at(5, 2), at(1, 2)),
    ]


def test_validation_writes_only_fully_valid_deliveries_or_fails_before_writing(
    spark, landing, tmp_path
):
    land_aws_page(landing, 2, make_aws_page(make_aws_day(1, make_aws_group("1"))))
    land_aws_page(landing, 3, make_aws_page(make_aws_day(1, make_aws_group("2"))))
    # Synthetic malformed page.
    land_aws_page(landing, 3, "{cut off", page=1)
    land_gcp_shard(landing, 2, gcp_line(0, 4))
    land_gcp_shard(landing, 3, " ")
    output_dir = tmp_path / "gate"
    with pytest.raises(
        InvalidInputError, match="bad_payload in 1.json of the aws delivery for acme"
    ):
        landed.validate_deliveries(read_deliveries(landing), str(output_dir), fail=True)
    assert not output_dir.exists()

    results_df = landed.validate_deliveries(read_deliveries(landing), str(output_dir))
    assert values(results_df, "accepted", "reasons") == [
        (False, ["bad_payload"]),
        *[(True, [])] * 3,
    ]
    assert values(spark.read.parquet(f"{output_dir}/aws_groups"), "amount") == [(1,)]
    assert values(spark.read.parquet(f"{output_dir}/gcp_lines"), "cost") == [(4,)]
