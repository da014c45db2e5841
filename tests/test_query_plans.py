"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from billfold.catalog import QUERIES
from billfold.domain import AWS, GCP, PROVIDERS
from billfold.functions.dates import DateRange
from billfold.operators.upsert import upsert
from billfold.plans.maintenance import adopt_clean, to_conform_schema
from billfold.plans.steps import deduplicate_versions
from billfold.sources.landing import LandingFolder, LandingTables
from billfold.sources.storage import BatchTable
from billfold.sources.tables import CLEAN_SPENDINGS, CONFORM_SPENDINGS
from billfold.sources.zones import CleanTable, filter_date_range
from billfold.streaming.refresh import start_landing_stream
from tests.building import (
    RUN_TIME,
    make_aws_day,
    make_aws_group,
    make_aws_page,
    gcp_line,
    land_gcp_shard,
    land_aws_page,
    may_date,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_exchanges(plan):
    return plan.count("Exchange ")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("aws_flatten", 0),
        ("gcp_flatten", 0),
        ("latest_daily_costs", 1),
        ("spend_by_region_daily", 1),
        ("gcp_invoice_totals", 1),
        ("spend_anomalies", 1),
        ("cost_weighted_sample", 1),
        ("running_spend", 2),
        ("clean_conform_reconciliation", 2),
    ],
)
def test_query_has_expected_shuffle_count_and_no_python_udfs(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert count_exchanges(plan) == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["aws_flatten", "gcp_flatten", "gcp_spend_loss_audit", "aws_restatement_drift"],
)
def test_payloads_are_parsed_once(spark, sample_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("top_services", "start_date"),
        ("month_end_projection", "start_date"),
        ("month_to_date_costs", "usage_start"),
    ],
)
def test_date_filters_are_pushed_down(spark, sample_dir, plan_of, name, column):
    plan = plan_of(QUERIES[name](spark, sample_dir), "formatted")
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({column},.*LessThanOrEqual\({column},",
        plan,
    )


def test_unused_nested_fields_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["gcp_daily_rollup"](spark, sample_dir), "formatted")
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "project:struct<id:string>" in schema and "labels" not in schema


def test_upsert_shuffles_each_side_once_and_date_filter_prunes_partitions(
    spark, sample_dir, zones, plan_of
):
    adopt_clean(CLEAN_SPENDINGS.read(spark, sample_dir), zones)
    latest_df = deduplicate_versions(
        to_conform_schema(CONFORM_SPENDINGS.read(spark, sample_dir))
    )
    assert (
        count_exchanges(plan_of(upsert(zones.clean.read(), latest_df, RUN_TIME))) == 2
    )
    plan = plan_of(
        filter_date_range(zones.clean.read(), DateRange(may_date(-40), may_date(-35))),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*month#\d+ >= 2024-03-01", plan)


def test_upsert_into_empty_zone_skips_join(spark, sample_dir, zones, plan_of):
    latest_df = deduplicate_versions(
        to_conform_schema(CONFORM_SPENDINGS.read(spark, sample_dir))
    )
    plan = plan_of(upsert(zones.clean.read(), latest_df, RUN_TIME))
    assert count_exchanges(plan) == 1 and "Join" not in plan


def test_read_account_prunes_other_buckets(spark, sample_dir, zones, plan_of):
    clean_df = CLEAN_SPENDINGS.read(spark, sample_dir)
    adopt_clean(clean_df, zones)
    account_df = zones.clean.read_account("gcloud")
    assert re.search(
        r"PartitionFilters: .*account_bucket#\d+ = \d", plan_of(account_df, "formatted")
    )
    assert account_df.count() == clean_df.where("source_system = 'gcloud'").count()


def test_aws_stream_does_not_broadcast_account_days(
    landing, zones, tmp_path, monkeypatch, plan_of
):
    written_dfs = []
    monkeypatch.setattr(
        CleanTable, "replace_partitions", lambda _, df: written_dfs.append(df)
    )
    land_aws_page(
        landing,
        3,
        make_aws_page(
            make_aws_day(1, make_aws_group("1")), make_aws_day(2, make_aws_group("2"))
        ),
    )
    start_landing_stream(
        landing, zones, str(tmp_path / "checkpoint"), providers=[AWS]
    ).awaitTermination()
    (clean_df,) = written_dfs
    assert sorted(row.amount for row in clean_df.collect()) == [1, 2]
    final_plan, _ = plan_of(clean_df).split("== Initial Plan ==")
    assert "Broadcast" not in final_plan and "Join" not in final_plan


@pytest.mark.parametrize("provider", PROVIDERS)
def test_landing_write_shuffles_payloads_once(
    spark, awkward_dir, landing, monkeypatch, plan_of, provider
):
    written_dfs = []
    monkeypatch.setattr(LandingFolder, "_write", lambda _, df: written_dfs.append(df))
    landing.put(LandingTables(spark, awkward_dir).read(provider))
    assert count_exchanges(plan_of(written_dfs[-1])) == 1


def test_gcp_stream_uses_concurrent_writers_and_small_input_partitions(
    spark, landing, zones, tmp_path, monkeypatch
):
    conf_keys = (
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.files.maxPartitionBytes",
    )
    conf_by_path = {}
    original_write = BatchTable.write

    def record_conf_and_write(table, df, *args, **kwargs):
        conf_by_path[table.folder.path] = [
            df.sparkSession.conf.get(key, None) for key in conf_keys
        ]
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(BatchTable, "write", record_conf_and_write)
    for month in range(12):
        land_gcp_shard(
            landing,
            400,
            *(gcp_line(24 * 31 * month_offset, 1) for month_offset in range(month + 1)),
            shard=month,
        )
    start_landing_stream(
        landing, zones, str(tmp_path / "checkpoint"), providers=[GCP]
    ).awaitTermination()
    assert [
        row.amount for row in zones.clean.read().orderBy("start_date").collect()
    ] == list(range(12, 0, -1))
    assert (
        conf_by_path[zones.raw.folder.path]
        == conf_by_path[zones.gcp_lines.folder.path]
        == ["8", "16m"]
    )
    assert [spark.conf.get(key, None) for key in conf_keys] == [None, None]
