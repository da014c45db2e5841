"""Tests for the CLI and for scratch and shared directory handling."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from billfold.catalog import QUERIES
from billfold.cli import main
from billfold.defaults import AS_OF
from billfold.functions.money import decimals_to_doubles
from billfold.operators.validation import InvalidInputError
from billfold.plans.maintenance import adopt_clean
from billfold.session import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_root,
)
from billfold.sources.folders import Folder
from billfold.sources.tables import CLEAN_SPENDINGS
from billfold.sources.zones import Zones
from tests.building import (
    at,
    make_aws_day,
    make_aws_group,
    make_aws_page,
    gcp_line,
    land_gcp_shard,
    land_aws_page,
    values,
)
from tests.comparing import assert_same_rows


def test_end_to_end_from_landing_to_dashboard_and_extract(spark, landing, tmp_path):
    land_aws_page(
        landing, 2, make_aws_page(make_aws_day(1, make_aws_group("1"))), "shop"
    )
    land_gcp_shard(landing, 2, gcp_line(0, 2), gcp_line(0, 4, sku="b"))
    land_gcp_shard(landing, 3, gcp_line(1, 8))

    def run_cli(command):
        main(
            [
                *command.split(),
                "--zones",
                f"{tmp_path}/zones",
                "--clean",
                f"{tmp_path}/mart",
            ]
        )

    run_cli("setup --account-buckets 2")
    run_cli(
        f"load --landing {landing.root} --run-date 2024-05-02 --mode lossless --run-time 2024-05-02T03:00"
    )
    assert values(spark.read.parquet(f"{tmp_path}/mart"), "amount", "updated_at") == [
        (1, at(2, 3)),
        (6, at(2, 3)),
    ]

    land_gcp_shard(landing, 3, gcp_line(2, 16), "{cut off for the test", shard=1)
    follow_command = (
        f"follow --landing {landing.root} --checkpoint {tmp_path}/checkpoint --strict"
    )
    with pytest.raises(
        InvalidInputError, match="bad_payload in 20240502000000000001.json"
    ):
        run_cli(follow_command)
    run_cli(f"set-aside --landing {landing.root}")
    run_cli(follow_command)
    for command in (
        "compact",
        "merge",
        "rebuild",
        f"backfill --landing {landing.root}",
    ):
        run_cli(command)
    run_cli(
        f"dashboard --output {tmp_path}/panels --between 2024-05-01T15:30 2024-05-02"
    )
    run_cli(
        f"extract acme --output {tmp_path}/extract --between 2024-05-01 2024-05-01 --format csv"
    )
    run_cli(f"totals --output {tmp_path}/totals")
    run_cli(f"report projection --as-of 2024-05-01 --save-to {tmp_path}/projection")
    assert values(spark.read.parquet(f"{tmp_path}/projection"), "projected") == [
        (31,),
        (14 * 31,),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/panels/accounts"), "*") == [
        (1, "shop"),
        (14, "acme"),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/panels/top_series"), "series.value"
    ) == [([1],), ([14],)]
    assert values(spark.read.csv(f"{tmp_path}/extract", header=True), "amount") == [
        ("14.0000000000",)
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/totals").where("zone = 'raw'"), "row_count"
    ) == [(1,), (3,)]


def test_adopt_preserves_existing_clean_rows(spark, sample_dir, tmp_path):
    main(["adopt", "--data", sample_dir, "--zones", str(tmp_path)])
    zones = Zones.at(spark, str(tmp_path))
    assert values(zones.clean.read(), "amount") == values(
        CLEAN_SPENDINGS.read(spark, sample_dir), "amount"
    )
    assert (
        not zones.raw.read().isEmpty()
        and set(zones.conform.batches()) <= zones.clean.merged_batches()
    )


@pytest.mark.parametrize(
    ("report", "query"),
    [
        ("cube", "spend_cube"),
        ("lifecycle", "service_lifecycle"),
        ("monthly-change", "monthly_spend_change"),
        ("baselines", "spend_baseline_clipping"),
        ("movers", "top_cost_movers"),
    ],
)
def test_report_on_clean_zone_matches_query_on_source_table(
    spark, sample_dir, zones, tmp_path, report, query
):
    adopt_clean(CLEAN_SPENDINGS.read(spark, sample_dir), zones)
    main(
        [
            "report",
            report,
            "--zones",
            f"{tmp_path}/zones",
            "--as-of",
            str(AS_OF),
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        decimals_to_doubles(spark.read.parquet(f"{tmp_path}/out")),
        QUERIES[query](spark, sample_dir),
    )


def test_named_query_prints_or_saves_results(spark, sample_dir, tmp_path, capsys):
    main(["query", "top_services", "--data", sample_dir])
    assert "amount_sum" in capsys.readouterr().out
    main(
        ["query", "top_services", "--data", sample_dir, "--save-to", f"{tmp_path}/top"]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_named_query_accepts_only_known_parameters(spark, sample_dir, tmp_path):
    query_args = [
        "query",
        "account_spend_extract",
        "--data",
        sample_dir,
        "--save-to",
        f"{tmp_path}/extract",
    ]
    main([*query_args, "--set", "account=aws_my", "days=2024-02-01,2024-02-02"])
    extract_df = spark.read.parquet(f"{tmp_path}/extract").selectExpr(
        "source_system", "string(start_date)"
    )
    assert values(extract_df.distinct(), "*") == [
        ("aws_my", "2024-02-01"),
        ("aws_my", "2024-02-02"),
    ]
    with pytest.raises(ValueError, match="it has: account, as_of, days"):
        main([*query_args, "--set", "region=north"])


def test_scratch_dirs_are_unique_and_under_shared_root(spark):
    first_dir = create_scratch_dir(spark, "trial")
    second_dir = create_scratch_dir(spark, "trial")
    assert first_dir != second_dir and Path(first_dir).parent == Path(
        get_shared_root(spark)
    )


def test_scratch_scope_deletes_only_dirs_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    shared_root = Folder(spark, get_shared_root(spark))
    paths_before = shared_root.find("*")
    with scratch_scope(spark):
        assert materialize(existing_df).count() == 3
    assert shared_root.find("*") == paths_before and existing_df.count() == 3


def test_shared_root_must_be_configured_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_root(cluster_session) == "hdfs:///shared"
