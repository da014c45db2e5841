"""Tests for table adoption, merges, rebuilds, compaction, archival and exports."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json

from billfold.domain import COST_COLUMNS, GCP, GcpMode
from billfold.operators.versions import get_latest_costs
from billfold.plans import maintenance
from billfold.plans.archival import FetchStore, archive_superseded_fetches
from billfold.plans.exports import export_gcp_ledger
from billfold.plans.loads import load_landed
from billfold.plans.queries import gcp_export_write
from billfold.sources import storage
from billfold.sources.folders import Folder
from billfold.sources.landing import LandingFolder
from billfold.sources.layout import format_delivery_time
from billfold.sources.tables import CONFORM_SPENDINGS, GCP_LINE_ITEMS, RAW_DATA
from billfold.statements import build_statement
from tests.building import (
    RUN_TIME,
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
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import SimulatedCrash, stopping_at


def test_merge_updates_only_selected_accounts_and_quarantines_null_keys(spark, zones):
    maintenance.adopt_clean(
        make_costs_df(spark, [cost(1, 1), cost(1, 2, source_system="other")]), zones
    )
    versions = [
        cost(1, 10),
        cost(1, 20, source_system="other"),
        cost(1, 30, resource_group=None),
    ]
    maintenance.adopt_conform(make_costs_df(spark, versions), zones)
    for _ in range(2):
        maintenance.merge_versions(zones.conform.read(), zones, RUN_TIME, ["acme"])
        assert values(zones.clean.read(), "source_system", "amount") == [
            ("acme", 10),
            ("other", 2),
        ]
        assert values(zones.quarantine.read(), "record_id", "reason") == [
            (3, "null_key")
        ]


def test_adopt_rejects_non_empty_zones(spark, landing, zones):
    land_gcp_shard(landing, 2, gcp_line(0, 1))
    load_landed(landing, zones, RUN_TIME)
    for adopt in (maintenance.adopt_clean, maintenance.adopt_conform):
        with pytest.raises(ValueError, match="already"):
            adopt(make_costs_df(spark, [cost(1, 1)]), zones)


def test_rebuild_restores_corrupted_zones_and_later_loads_succeed(landing, zones):
    land_aws_page(
        landing,
        2,
        make_aws_page(make_aws_day(1, make_aws_group("1"), make_aws_group("x"))),
        "other",
    )
    land_gcp_shard(landing, 2, gcp_line(0, 2))
    land_gcp_shard(landing, 3, gcp_line(1, 4))
    for day in (2, 3):
        load_landed(
            landing, zones, RUN_TIME, run_date=may_date(day), mode=GcpMode.LOSSLESS
        )
    raw_before = values(zones.raw.read(), "*")
    clean_before = values(zones.clean.read(), *COST_COLUMNS)
    for table in (zones.conform, zones.clean, zones.gcp_lines):
        for path in Path(table.folder.path).rglob("*.parquet"):
            # Simulate file corruption.
            path.write_bytes(b"not parquet")

    maintenance.rebuild_from_raw(zones, RUN_TIME)
    assert values(zones.clean.read(), *COST_COLUMNS) == clean_before
    assert values(zones.raw.read(), "*") == raw_before
    assert values(zones.quarantine.read(), "reason") == [("bad_amount",)]
    land_gcp_shard(landing, 4, gcp_line(2, 8))
    load_landed(landing, zones, RUN_TIME, mode=GcpMode.LOSSLESS)
    assert values(zones.clean.read(), "amount") == [(1,), (14,)]


def test_rebuild_requires_raw_data(zones):
    with pytest.raises(ValueError, match="nothing to rebuild"):
        maintenance.rebuild_from_raw(zones, RUN_TIME)


def test_compaction_preserves_latest_costs_and_is_idempotent(spark, zones, awkward_dir):
    conform_df = CONFORM_SPENDINGS.read(spark, awkward_dir)
    maintenance.adopt_conform(conform_df, zones)
    compacted_count, total_run_length = (
        maintenance.compact_conform(zones).agg(count("*"), F.sum("run_length")).first()
    )
    assert (
        zones.conform.read().count()
        == compacted_count
        < total_run_length
        == conform_df.count()
    )
    assert values(get_latest_costs(zones.conform.read()), *COST_COLUMNS) == values(
        get_latest_costs(conform_df), *COST_COLUMNS
    )
    assert maintenance.compact_conform(zones).count() == compacted_count


def test_compaction_orders_loaded_versions_by_delivery_time_not_load_time(
    landing, zones
):
    for run_index, (day, amount) in enumerate([(4, "1"), (2, "1"), (3, "2")]):
        land_aws_page(
            landing, day, make_aws_page(make_aws_day(1, make_aws_group(amount)))
        )
        load_landed(landing, zones, at(10 + run_index))
    assert maintenance.compact_conform(zones).count() == 3


@pytest.mark.parametrize(
    ("folder_name", "rows_in_sight"), [("compacted", 4), ("conform", 3)]
)
def test_compaction_is_atomic_on_crash(spark, zones, folder_name, rows_in_sight):
    versions = [
        cost(1, amount, updated_at=at(day)) for day, amount in enumerate([1, 1, 2, 1])
    ]
    maintenance.adopt_conform(make_costs_df(spark, versions), zones)
    with pytest.raises(SimulatedCrash), stopping_at(
        Folder, "mark", lambda folder, *_: f"/zones/{folder_name}" in folder.path
    ):
        maintenance.compact_conform(zones)
    assert zones.conform.read().count() == rows_in_sight
    maintenance.merge_versions(zones.conform.read(), zones, RUN_TIME)
    assert values(zones.clean.read(), "amount") == [(1,)]
    maintenance.compact_conform(zones)
    assert values(zones.conform.read(), "id") == [(2,), (3,), (4,)]


def test_adopted_rows_stay_visible_after_crash_during_clean_partition_overwrite(
    spark, landing, zones
):
    maintenance.adopt_clean(make_costs_df(spark, [cost(2, 5), cost(40, 7)]), zones)
    land_gcp_shard(landing, 2, gcp_line(0, 1))
    with pytest.raises(SimulatedCrash), stopping_at(
        storage, "_overwrite", lambda *args: "dynamic" in args[3:]
    ):
        load_landed(landing, zones, RUN_TIME)
    # Simulate a crash after Spark deletes the old partition but before it moves the new one into place.
    for path in Path(zones.clean.folder.path).glob("month=2024-05-01/*/*.parquet"):
        path.unlink()
    assert values(zones.clean.read(), "amount") == [(1,), (5,), (7,)]
    load_landed(landing, zones, RUN_TIME)
    assert values(spark.read.parquet(zones.clean.folder.path), "amount") == [
        (1,),
        (5,),
        (7,),
    ]


@pytest.mark.parametrize("folder_name", ["archive", "kept", "raw"])
def test_interrupted_archival_does_not_lose_or_duplicate_fetches(
    spark, tmp_path, folder_name
):
    payloads = [
        f"[{gcp_line(0, 1)}]",
        f"[{gcp_line(0, 2)},{gcp_line(1, 4)}]",
        f"[{gcp_line(0, 8)}]",
        "[]",
        None,
    ]
    rows = [
        {
            "id": fetch_id,
            "updated_at": at(fetch_id),
            "source_system": "acme",
            "payload": payload,
        }
        for fetch_id, payload in enumerate(payloads)
    ]
    store = FetchStore.at(spark, f"{tmp_path}/store")
    fetches_df = make_df(spark, RAW_DATA.schema, rows)
    store.raw.append(fetches_df)
    with pytest.raises(SimulatedCrash), stopping_at(
        Folder, "mark", lambda folder, *_: f"/store/{folder_name}" in folder.path
    ):
        archive_superseded_fetches(store)
    assert set(values(store.located(), *fetches_df.columns)) == set(
        values(fetches_df, "*")
    )
    archive_superseded_fetches(store)
    assert values(store.archive.read(), "*") + values(store.raw.read(), "*") == values(
        fetches_df, "*"
    )
    assert store.archive.read().count() == 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exported_totals_match_ledger(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    totals_df = gcp_export_write(spark, data_dir).where("shards >= 1").drop("shards")
    assert_same_rows(
        totals_df, run_sql(build_statement("exported_ledger_totals"), data_dir)
    )


def test_export_round_trips_every_field(
    spark, landing, awkward_dir, tmp_path, far_time_zone
):
    ledger_df = GCP_LINE_ITEMS.read(spark, awkward_dir)
    export_gcp_ledger(
        ledger_df, landing, str(tmp_path / "aside"), RUN_TIME, lines_per_shard=20
    )
    charge_col = from_json("payload", ledger_df.drop("source_system").schema).alias(
        "charge"
    )
    exported_df = (
        landing.read(GCP)
        .select("source_system", charge_col)
        .select("source_system", "charge.*")
    )
    combined_df = exported_df.unionByName(spark.read.parquet(str(tmp_path / "aside")))
    assert (
        combined_df.count() == ledger_df.count()
        and combined_df.exceptAll(ledger_df).isEmpty()
    )


def test_large_daily_export_is_sharded_idempotent_and_visible_to_next_run(
    spark, landing, tmp_path
):
    rows = (
        {"source_system": "acme", "export_time": at(1, minute / 60)}
        for minute in range(90)
    )
    ledger_df = make_df(spark, GCP_LINE_ITEMS.schema, rows)
    for _ in range(2):
        export_gcp_ledger(
            ledger_df, landing, str(tmp_path / "aside"), RUN_TIME, lines_per_shard=30
        )
    lines = values(landing.read(GCP, may_date(2)), "payload", "file_name")
    assert len(lines) == 90 and len({name for _, name in lines}) == 3
    assert json.loads(lines[0][0]) == {
        "export_time": "2024-05-01T00:00:00.000000+00:00"
    }


def test_resumed_export_moves_remaining_staged_deliveries_without_rewriting(
    spark, landing, tmp_path
):
    rows = (
        {"source_system": account, "export_time": at(day)}
        for account in ("a", "b", "c")
        for day in (1, 2)
    )
    ledger_df = make_df(spark, GCP_LINE_ITEMS.schema, rows)
    rejects_path = str(tmp_path / "aside")
    with pytest.raises(SimulatedCrash), stopping_at(LandingFolder, "_account_folders"):
        export_gcp_ledger(ledger_df, landing, rejects_path, RUN_TIME)
    assert landing.read(GCP).isEmpty()
    staged_files = sorted(Path(landing.root).rglob("*part-*"))
    first_delivery_dir = Path(
        landing.root,
        GCP,
        *staged_files[0].parts[-3:-1],
        f"delivered={format_delivery_time(RUN_TIME)}",
    )
    first_delivery_dir.parent.mkdir(parents=True)
    staged_files[0].parent.rename(first_delivery_dir)

    export_gcp_ledger(ledger_df, landing, rejects_path, RUN_TIME)
    expected = [
        (account, day)
        for account in ("a", "b", "c")
        for day in ("20240501", "20240502")
    ]
    assert values(landing.read(GCP), "source_system", "file_day") == expected
    assert values(landing.read(GCP), "file_name") == sorted(
        (path.name,) for path in staged_files
    )
