"""Tests for parsing provider payloads. Malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from billfold.operators import aws, gcp
from billfold.operators.fetches import explode_fetches
from billfold.plans.queries import raw_zone_split
from billfold.quality.landed import profile_fields
from billfold.sources.tables import GCP_EXPORT_LINES, RAW_DATA
from tests.building import (
    at,
    make_aws_day,
    make_aws_group,
    make_aws_page,
    make_df,
    gcp_line,
    may_date,
    collect_dicts,
    values,
)


def create_payloads_df(spark, payloads):
    rows = (
        {"line_id": line_id, "source_system": "acme", "payload": payload}
        for line_id, payload in enumerate(payloads)
    )
    return make_df(spark, GCP_EXPORT_LINES.schema, rows)


def parse_column_values(spark, payloads, column):
    return [
        value
        for _, value in values(
            gcp.parse_lines(create_payloads_df(spark, payloads)), "line_id", column
        )
    ]


def substitute_number_literal(payload, literal):
    return payload.replace('"NUMBER"', literal)


def test_aws_groups_inherit_dates_from_parent_day(spark):
    page = make_aws_page(
        make_aws_day(1, make_aws_group("1"), make_aws_group("2", ["Disk"])),
        make_aws_day(2, make_aws_group("3")),
        make_aws_day(3),
    )
    groups_df = aws.parse_valid_groups(create_payloads_df(spark, [page]))
    assert values(
        groups_df, "start_date", "end_date", "resource_group", "region", "amount"
    ) == [
        (may_date(1), may_date(2), "Compute", "north", 1),
        (may_date(1), may_date(2), "Disk", None, 2),
        (may_date(2), may_date(3), "Compute", "north", 3),
    ]


def test_group_definitions_determine_service_key(spark):
    page = make_aws_page(
        make_aws_day(1, make_aws_group("1", ["north", "Compute"])),
        GroupDefinitions=[{"Key": "REGION"}],
    )
    assert values(
        aws.parse_valid_groups(create_payloads_df(spark, [page])),
        "resource_group",
        "region",
    ) == [("Compute", "north")]


def test_element_with_wrong_type_does_not_invalidate_siblings(spark):
    page = make_aws_page(
        7,
        make_aws_day(
            1, make_aws_group("1"), 5, None, {"Keys": "Compute"}, make_aws_group("2")
        ),
    )
    assert values(
        aws.parse_pages(create_payloads_df(spark, [page])),
        "amount",
        "reason",
        "rejects",
        "payload",
    ) == [
        (1, None, None, None),
        (2, None, None, None),
        (None, "missing_service", 3, page),
    ]


def test_large_page_is_fully_parsed(spark):
    page = make_aws_page(
        make_aws_day(
            1, *[make_aws_group("1")] * 30_000, *[make_aws_group("x")] * 30_000
        )
    )
    totals_df = aws.parse_pages(create_payloads_df(spark, [page])).selectExpr(
        "sum(amount)", "sum(rejects)", "count(payload)"
    )
    assert tuple(totals_df.first()) == (30_000, 30_000, 1)


def test_group_gets_first_matching_rejection_reason(spark):
    reason_by_page = {
        "": "bad_payload",
        '{"ResultsByTime": {}}': "bad_payload",
        make_aws_page(make_aws_day(1, make_aws_group("1")))
        + " trailing text": "bad_payload",
        make_aws_page(
            make_aws_day(1, make_aws_group("x", []), Start="2024-5-1")
        ): "bad_time",
        make_aws_page(
            make_aws_day(1, make_aws_group("1"), End="2024-02-30")
        ): "bad_time",
        make_aws_page(make_aws_day(1, make_aws_group("x", []))): "missing_service",
        make_aws_page(make_aws_day(1, make_aws_group("12,50"))): "bad_amount",
        make_aws_page(make_aws_day(1, make_aws_group(None), End=None)): None,
    }
    assert values(
        aws.parse_pages(create_payloads_df(spark, reason_by_page)), "line_id", "reason"
    ) == list(enumerate(reason_by_page.values()))


def test_amounts_preserve_precision_and_round_half_up(spark):
    expected = {
        "123456789012345678.0123456789": "123456789012345678.0123456789",
        "10000000.0000000001": "10000000.0000000001",
        "0.00000000005": "0.0000000001",
        "-0.00000000005": "-0.0000000001",
        "0.000000000049999999999999999999": "0",
        "1.5E+3": "1500",
        "1.234567890123456789e8": "123456789.0123456789",
        "1.2e-5": "0.000012",
        "1e-999999999": "0",
    }
    amounts = list(map(Decimal, expected.values()))
    assert (
        parse_column_values(
            spark, [gcp_line(0, literal) for literal in expected], "cost"
        )
        == amounts
    )
    assert (
        parse_column_values(
            spark,
            [
                substitute_number_literal(gcp_line(0, "NUMBER"), literal)
                for literal in expected
            ],
            "cost",
        )
        == amounts
    )
    pages = [
        substitute_number_literal(
            make_aws_page(make_aws_day(1, make_aws_group("NUMBER"))), literal
        )
        for literal in expected
    ]
    assert values(
        aws.parse_valid_groups(create_payloads_df(spark, pages)), "line_id", "amount"
    ) == list(enumerate(amounts))


def test_invalid_decimals_are_rejected_as_bad_amount(spark):
    lines = [
        gcp_line(0, cost)
        for cost in [
            "",
            "NaN",
            "1,250",
            " 1",
            "1\n",
            "1d",
            "1e18",
            1e18,
            True,
            [1],
            "１",
        ]
    ]
    assert set(parse_column_values(spark, lines, "reason")) == {"bad_amount"}


def test_line_must_be_single_valid_json_object(spark):
    line = gcp_line(0, 1)
    malformed_lines = [
        line[:-1],
        line + "}",
        line + line,
        f"{line},{line}",
        f"[{line}]",
        "null",
        "503",
        "not ready",
    ]
    malformed_lines += [
        line.replace('"', "'"),
        substitute_number_literal(gcp_line(0, "NUMBER"), "NaN"),
    ]
    assert parse_column_values(spark, malformed_lines, "reason") == [
        "bad_payload"
    ] * len(malformed_lines)
    assert parse_column_values(spark, malformed_lines, "payload") == malformed_lines
    assert parse_column_values(spark, ["", " \t ", f"  {line}\t"], "reason") == [None]


@pytest.mark.parametrize(
    "tail",
    [
        '],"x":[1',
        '],"closed":true} junk',
        ",{}]} junk",
        ',"seal"] junk',
        '],"body":[{}',
    ],
)
def test_injection_into_json_wrapper_is_rejected(spark, tail):
    assert parse_column_values(spark, [gcp_line(0, 1) + tail], "reason") == [
        "bad_payload"
    ]
    pages_df = create_payloads_df(
        spark, [make_aws_page(make_aws_day(1, make_aws_group("1"))) + tail]
    )
    assert values(aws.parse_pages(pages_df), "reason") == [("bad_payload",)]


def test_timestamp_parsing_requires_and_applies_utc_offset(spark, far_time_zone):
    expected = {
        "2024-05-01T23:30:00-02:00": at(2, 1.5),
        "2024-05-01T08:00:00.000Z": at(1, 8),
        "2024-05-01T08:00:00": None,
        "2024-05-01 08:00:00Z": None,
        "2024-05-01T27:00:00Z": None,
        "2024-02-30T08:00:00Z": None,
    }
    lines = [gcp_line(0, 1, usage_start_time=timestamp) for timestamp in expected]
    assert parse_column_values(spark, lines, "usage_start") == list(expected.values())


def test_field_with_wrong_type_is_treated_as_missing(spark):
    lines_df = gcp.filter_valid_lines(
        create_payloads_df(
            spark, [gcp_line(0, 1, project="p1", location=[1], labels=5)]
        )
    )
    assert values(lines_df, "service", "project_id", "region", "cost") == [
        ("Compute", None, None, 1)
    ]


def test_duplicate_json_key_uses_last_value(spark):
    line = gcp_line(0, "x")[:-1] + ', "cost": 2}'
    assert parse_column_values(spark, [line], "cost") == [2]
    profile_df = profile_fields(
        create_payloads_df(
            spark,
            ['{"a": 1, "A": [], "a": "1"}', '{"a": null, "": {}}', "{}", "[]", "{}"],
        )
    )
    assert values(profile_df, "field", "json_type", "share") == [
        ("", "object", 0.25),
        ("A", "array", 0.25),
        ("a", "null", 0.25),
        ("a", "string", 0.25),
    ]


def assert_split_is_lossless(fetches_df, items_df):
    expected = {}
    for fetch in collect_dicts(fetches_df):
        try:
            parsed = json.loads(fetch["payload"] or "", parse_float=Decimal)
        except ValueError:
            parsed = None
        indexed_elements = (
            enumerate(parsed, 1)
            if isinstance(parsed, list)
            else [(0, fetch["payload"])]
        )
        expected |= {
            (fetch["id"], index): element for index, element in indexed_elements
        }
    actual = [
        (
            (raw_id, index),
            json.loads(payload, parse_float=Decimal) if index else payload,
        )
        for raw_id, index, payload in values(
            items_df, "raw_id", "item_index", "payload"
        )
    ]
    assert actual == sorted(expected.items(), key=lambda entry: entry[0])


def test_explode_fetches_preserves_all_element_types(spark):
    mixed_payload = """ [{"service": {"description": "Ü"}, "cost": 123456789.0123456789},
                 {"service": {"description": 5}}, "te\\"xt", null, [1], true, true]"""
    numeric_payload = '[1.234567890123456789e8, {"big": 1e400, "text": "1e5 \\\\", "small": -2.50E-400}]'
    payloads = [
        mixed_payload,
        numeric_payload,
        "[]",
        None,
        '{"a": [1]}',
        "[1, 2",
        "[1] 2",
        "[01]",
        "[{1: 2}]",
        "[1.]",
    ]
    fetches_df = make_df(
        spark,
        RAW_DATA.schema,
        (
            {"id": fetch_id, "payload": payload}
            for fetch_id, payload in enumerate(payloads)
        ),
    )
    assert_split_is_lossless(fetches_df, explode_fetches(fetches_df))
    assert values(
        explode_fetches(fetches_df).dropna(subset="service"), "item_index", "service"
    ) == [(1, "Ü")]


def test_raw_zone_split_is_lossless_on_sample_data(spark, sample_dir):
    assert_split_is_lossless(
        RAW_DATA.read(spark, sample_dir), raw_zone_split(spark, sample_dir)
    )
