"""Test that cached recovery validates each landed file once and is as strict as reparsing at every step.

All malformed payloads in this module are synthetic.
"""

import pytest

from billfold.domain import CLEAN_KEY, FILE_KEY
from billfold.operators.validation import InvalidInputError
from billfold.plans.loads import quarantine_invalid_files
from billfold.plans.verdicts import Verdicts
from billfold.quality import landed
from billfold.sources.zones import Zones
from billfold.statements import build_statement
from billfold.streaming.queries import stream_strict_recovery
from billfold.streaming.refresh import await_load, start_landing_stream
from tests.building import (
    make_aws_day,
    make_aws_group,
    make_aws_page,
    gcp_line,
    land_gcp_shard,
    land_aws_page,
    values,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def judged(monkeypatch):
    """Record the keys of the files parsed in each validation pass."""
    files_per_pass = []
    original_parse = landed._parse_both

    def spy_on_parse(deliveries_df):
        files_per_pass.append(set(values(deliveries_df, *FILE_KEY)))
        return original_parse(deliveries_df)

    monkeypatch.setattr(landed, "_parse_both", spy_on_parse)
    return files_per_pass


def run_strict_streaming_load(landing, zones, validation_cache):
    await_load(
        start_landing_stream(
            landing,
            zones,
            f"{zones.root.path}-checkpoint",
            strict=True,
            verdicts=validation_cache,
        )
    )


def test_recovery_validates_files_in_one_pass(spark, awkward_dir, judged):
    clean_df = stream_strict_recovery(spark, awkward_dir)
    assert_same_rows(
        clean_df, run_sql(build_statement("stream_strict_recovery"), awkward_dir)
    )
    assert len(judged) == 1


def test_files_added_or_modified_after_failure_are_validated(landing, zones, judged):
    validation_cache = Verdicts.start(landing, zones)
    for account, amount in {
        "good": "1",
        "bad": "x",
        "repaired": "x",
        "spoiled": "4",
    }.items():
        land_gcp_shard(landing, 2, gcp_line(0, amount), account=account)
    with pytest.raises(InvalidInputError, match="2 invalid item"):
        run_strict_streaming_load(landing, zones, validation_cache)

    land_gcp_shard(landing, 2, gcp_line(0, "2"), account="repaired")
    land_gcp_shard(landing, 2, gcp_line(0, "x"), account="late")
    quarantine_invalid_files(landing, zones, verdicts=validation_cache)
    assert values(zones.set_aside.read(), "source_system") == [("bad",), ("late",)]

    land_gcp_shard(landing, 2, gcp_line(0, "x"), account="spoiled")
    with pytest.raises(InvalidInputError, match="1 invalid item.* for spoiled"):
        run_strict_streaming_load(landing, zones, validation_cache)
    assert zones.raw.read().isEmpty()
    assert [{account for _, account, *_ in file_keys} for file_keys in judged[1:]] == [
        {"repaired", "late"},
        {"spoiled"},
    ]


def test_validation_cache_does_not_change_error_or_output_for_edge_case_files(
    spark, landing, tmp_path
):
    page = make_aws_page(
        make_aws_day(1, make_aws_group("1"), make_aws_group(None, ("Storage", None)))
    )
    for page_number, payload in enumerate(
        (
            page,
            page,
            "",
            make_aws_page(),
            make_aws_page(make_aws_day(1, *[make_aws_group("x")] * 2)),
        )
    ):
        land_aws_page(landing, 2, payload, "口座" * 60, page_number)
    land_gcp_shard(
        landing,
        2,
        gcp_line(0, 2),
        gcp_line(0, 2),
        "",
        gcp_line(1, None, region=None),
        account="",
    )
    land_gcp_shard(
        landing,
        3,
        gcp_line(0, 8),
        "{broken",
        "{broken",
        gcp_line(1, 1, service=None),
        account="",
    )
    land_gcp_shard(landing, 4, " ", account="")

    def run_recovery(zones, validation_cache):
        with pytest.raises(InvalidInputError, match="6 invalid item") as exc_info:
            run_strict_streaming_load(landing, zones, validation_cache)
        quarantine_invalid_files(landing, zones, verdicts=validation_cache)
        run_strict_streaming_load(landing, zones, validation_cache)
        return (
            str(exc_info.value),
            values(zones.set_aside.read().drop("record_id"), "*"),
            values(zones.raw.read(), *FILE_KEY, "payload"),
            values(zones.clean.read(), *CLEAN_KEY, "amount"),
        )

    cached_zones, uncached_zones = (
        Zones.at(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    assert run_recovery(
        cached_zones, Verdicts.start(landing, cached_zones)
    ) == run_recovery(uncached_zones, None)
