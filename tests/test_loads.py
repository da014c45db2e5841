"""Tests for batch loads from landing files to the storage zones. Malformed payloads are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from billfold.domain import AWS, GCP, GcpMode
from billfold.functions.dates import DateRange
from billfold.operators.validation import InvalidInputError
from billfold.plans.backfill import backfill_gcp
from billfold.plans.dry_runs import create_scratch_landing
from billfold.plans.loads import (
    Stage,
    compute_control_totals,
    load_landed,
    quarantine_invalid_files,
)
from billfold.plans.maintenance import rebuild_from_raw
from billfold.quality.landed import find_rejected_records
from billfold.session import READ_SETTINGS
from billfold.sources.folders import Folder
from billfold.sources.landing import LandingTables, read_export_shards
from billfold.sources.zones import Zones
from tests.building import (
    RUN_TIME,
    at,
    make_aws_day,
    make_aws_group,
    make_aws_page,
    make_df,
    gcp_line,
    land_gcp_shard,
    land_aws_page,
    may_date,
    values,
)
from tests.stopping import SimulatedCrash, stopping_at


def make_single_cost_page(amount, day=1):
    return make_aws_page(make_aws_day(day, make_aws_group(str(amount))))


def data_files(table):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.folder.path).rglob("*.parquet")
    }


def test_new_zones_are_readable_and_missing_landing_is_tolerated(landing, zones):
    assert [
        zone.read().count() for zone in (zones.raw, zones.conform, zones.clean)
    ] == [0, 0, 0]
    load_landed(landing, zones, RUN_TIME, run_date=may_date(2))
    assert compute_control_totals(zones).isEmpty()


def test_raw_preserves_payloads_and_adds_ids_and_timestamps(landing, zones):
    page = ' {\r\n "it\'s": "Ü"}\n\n'
    land_aws_page(landing, 2, page)
    land_aws_page(landing, 2, "", page=1)
    land_gcp_shard(landing, 2, "same", "", " \t", "same", " padded ")
    load_landed(landing, zones, at(3), through=Stage.RAW)
    land_aws_page(landing, 3, page)
    load_landed(landing, zones, at(4), through=Stage.RAW)
    assert values(
        zones.raw.read(),
        "provider",
        "payload",
        "delivered_at",
        "created_at",
        "updated_at",
    ) == [
        (AWS, page, at(2, 2), at(3), at(3)),
        (AWS, page, at(3, 2), at(4), at(4)),
        (GCP, " padded ", at(2, 2), at(3), at(3)),
        *[(GCP, "same", at(2, 2), at(3), at(3))] * 2,
    ]
    assert zones.raw.read().select("id").dropna().distinct().count() == 5


@pytest.mark.parametrize(
    ("mode", "compute"),
    [
        (GcpMode.PICK_ONE, (65, "p1", may_date(1))),
        (GcpMode.LOSSLESS, (91, "p1,p2", may_date(2))),
    ],
)
def test_gcp_mode_determines_which_lines_are_aggregated(landing, zones, mode, compute):
    # Costs are powers of two, so each total identifies the lines it includes.
    lines = [gcp_line(8, 1), gcp_line(8, 2, sku="b"), gcp_line(9, 4), gcp_line(23, 8)]
    land_gcp_shard(
        landing,
        2,
        *lines,
        gcp_line(8, 16, project_id="p2"),
        gcp_line(8, 32, "Storage", region=None),
    )
    land_gcp_shard(landing, 3, gcp_line(9, 64))
    load_landed(landing, zones, RUN_TIME, mode=mode)
    assert values(
        zones.clean.read(), "resource_group", "region", "amount", "tags", "end_date"
    ) == [
        ("Compute", "north", *compute),
        ("Storage", "region", 32, "p1", may_date(1)),
    ]


def test_invalid_input_is_quarantined_and_rerun_modifies_no_files(
    spark, landing, zones, tmp_path
):
    page = make_aws_page(
        make_aws_day(1, make_aws_group("1"), make_aws_group("x"), make_aws_group("y"))
    )
    land_aws_page(landing, 2, page)
    land_gcp_shard(landing, 2, gcp_line(0, 2), "{cut off", account="other")
    load_landed(landing, zones, RUN_TIME)
    assert values(zones.clean.read(), "amount") == [(1,), (2,)]
    assert values(zones.quarantine.read(), "reason", "rejects", "payload") == [
        ("bad_amount", 2, page),
        ("bad_payload", 1, "{cut off"),
    ]
    tables = (zones.raw, zones.conform, zones.clean, zones.quarantine, zones.gcp_lines)
    files_before = list(map(data_files, tables))
    load_landed(landing, Zones.at(spark, str(tmp_path / "zones")), at(99))
    assert list(map(data_files, tables)) == files_before


def test_strict_load_fails_before_writing(landing, zones):
    land_gcp_shard(landing, 2, gcp_line(0, 1), gcp_line(1, "n/a"))
    with pytest.raises(InvalidInputError, match="bad_amount"):
        load_landed(landing, zones, RUN_TIME, strict=True)
    assert not data_files(zones.raw)


def test_long_text_loads_unless_column_widths_are_enforced(landing, zones):
    land_gcp_shard(landing, 2, gcp_line(0, 1, "é" * 40))
    land_gcp_shard(landing, 3, gcp_line(0, 1, "é" * 41))
    load_landed(
        landing,
        zones,
        RUN_TIME,
        run_date=may_date(2),
        strict_widths=True,
        through=Stage.RAW,
    )
    with pytest.raises(InvalidInputError, match="too long for resource_group"):
        load_landed(landing, zones, RUN_TIME, strict_widths=True)
    load_landed(landing, zones, RUN_TIME)
    assert zones.clean.read().count() == 2


def test_late_arriving_delivery_does_not_overwrite_newer_data(landing, zones):
    land_aws_page(landing, 4, make_single_cost_page(3))
    load_landed(landing, zones, at(5))
    land_aws_page(
        landing,
        3,
        make_aws_page(
            make_aws_day(1, make_aws_group("5"), make_aws_group("7", ["Disk"]))
        ),
    )
    load_landed(landing, zones, at(6))
    assert values(zones.clean.read(), "resource_group", "amount") == [
        ("Compute", 3),
        ("Disk", 7),
    ]


def test_load_rewrites_only_affected_month_and_account_bucket(spark, landing, tmp_path):
    zones = Zones.at(spark, str(tmp_path / "zones"), account_buckets=64)
    for account in ("acme", "other"):
        land_aws_page(
            landing,
            2,
            make_aws_page(
                make_aws_day(0, make_aws_group("1")),
                make_aws_day(1, make_aws_group("2")),
            ),
            account,
        )
        land_aws_page(landing, 3, make_single_cost_page(9), account)
    load_landed(landing, zones, at(2), run_date=may_date(2))
    files_before = data_files(zones.clean)
    load_landed(
        landing, Zones.at(spark, str(tmp_path / "zones")), at(3), accounts=["acme"]
    )
    assert (
        len(files_before) == 4
        and len(files_before.items() & data_files(zones.clean).items()) == 3
    )
    amounts = values(zones.clean.read(), "source_system", "amount")
    assert amounts == [("acme", 1), ("acme", 9), ("other", 1), ("other", 2)]


def test_daily_run_reaggregates_affected_day_with_previously_loaded_hours(
    landing, zones
):
    land_gcp_shard(landing, 2, gcp_line(0, 1), gcp_line(1, 2), gcp_line(-5, 32))
    land_gcp_shard(landing, 3, gcp_line(1, 4))
    land_gcp_shard(landing, 3, gcp_line(2, 8), shard=5)
    land_gcp_shard(landing, 4, gcp_line(3, 16))
    for day in (2, 3):
        load_landed(landing, zones, at(day), run_date=may_date(day))
    assert values(zones.clean.read(), "amount", "updated_at") == [
        (13, at(3)),
        (32, at(2)),
    ]


def test_reads_manually_named_delivery_folder(landing):
    folder = (
        Path(landing.root)
        / "aws/file_day=20240502/account=acme/delivered=20240502T020600Z"
    )
    folder.mkdir(parents=True)
    (folder / "100% page+1.json").write_text(make_single_cost_page(1))
    deliveries_df = landing.read(AWS, may_date(2))
    assert values(deliveries_df, "source_system", "delivered_at") == [
        ("acme", at(2, 2.1))
    ]
    assert values(deliveries_df, "file_name") == [("100% page+1.json",)]


def test_run_date_reads_only_previous_day_export(landing):
    land_gcp_shard(landing, 2, "one", "")
    land_gcp_shard(landing, 2, "two", shard=12)
    land_gcp_shard(landing, 3, "later")
    shards_df = read_export_shards(landing, may_date(2))
    assert values(shards_df, "file_name", "shard", "payload") == [
        ("20240501000000000000.json", 0, "one"),
        ("20240501000000000012.json", 12, "two"),
    ]
    assert len(shards_df.inputFiles()) == 2
    assert read_export_shards(landing, may_date(9)).isEmpty()


@pytest.mark.parametrize("zone", ["raw", "gcp_lines", "quarantine", "conform", "clean"])
def test_next_load_recovers_from_crash_during_zone_write(landing, zones, zone):
    land_aws_page(landing, 2, make_single_cost_page(1), "other")
    land_gcp_shard(landing, 2, gcp_line(0, 2), gcp_line(0, 2), "{cut off")
    path = getattr(zones, zone).folder.path
    with pytest.raises(SimulatedCrash), stopping_at(
        Folder, "mark", lambda folder, *_: folder.path.startswith(path)
    ):
        load_landed(landing, zones, RUN_TIME, mode=GcpMode.LOSSLESS)
    if zone != "clean":
        assert (
            data_files(getattr(zones, zone)) and getattr(zones, zone).read().isEmpty()
        )

    land_gcp_shard(landing, 3, gcp_line(1, 8))
    load_landed(landing, zones, RUN_TIME, mode=GcpMode.LOSSLESS)
    assert values(zones.clean.read(), "amount") == [(1,), (12,)]
    assert [table.read().count() for table in (zones.raw, zones.quarantine)] == [5, 1]
    assert values(zones.gcp_lines.read(), "cost", "reason") == [
        (2, None),
        (2, None),
        (8, None),
        (None, "bad_payload"),
    ]
    assert (
        zones.conform.read().select("id").dropna().distinct().count()
        == zones.conform.read().count()
    )
    assert zones.conform.read().where("provider = 'aws'").count() == 1


def test_rejected_records_including_empty_pages_are_quarantined_once(
    spark, awkward_dir, zones
):
    expected_df = find_rejected_records(LandingTables(spark, awkward_dir).read(AWS))
    landing = create_scratch_landing(spark, awkward_dir, [AWS])
    columns = ("source_system", "delivered_at", "reason", "payload")
    assert not expected_df.where("payload = ''").isEmpty()
    for _ in range(2):
        load_landed(landing, zones, RUN_TIME)
        assert values(zones.quarantine.read(), *columns) == values(
            expected_df, *columns
        )


def test_long_names_and_byte_order_marks_round_trip_through_landing(spark, landing):
    metadata = {
        "provider": GCP,
        "source_system": "請求" * 60,
        "delivered_at": at(2),
        "file_day": "20240501",
    }
    rows = [
        metadata | {"file_name": name, "payload": "\ufeff{}"}
        for name in ("é" * 200, "_a b*.gz", ".json")
    ] * 2
    schema = ", ".join(
        f"{name} {'timestamp' if name == 'delivered_at' else 'string'}"
        for name in rows[0]
    )
    landing.put(make_df(spark, schema, rows))
    assert values(landing.read(GCP).where("payload <> ''"), *rows[0]) == values(
        make_df(spark, schema, rows), "*"
    )
    land_aws_page(landing, 2, "", "口座" * 60)
    assert values(landing.read(AWS), "source_system", "file_name", "payload") == [
        ("口座" * 60, "0.json", "")
    ]


def test_load_does_not_read_files_from_other_months(landing, zones):
    for day in (-40, -10):
        land_aws_page(landing, day, make_single_cost_page(1, day - 1))
        land_gcp_shard(landing, day, gcp_line(24 * (day - 2), 2))
        load_landed(landing, zones, RUN_TIME, run_date=may_date(day))
    for table in (zones.raw, zones.gcp_lines, zones.conform, zones.clean):
        for path in data_files(table):
            # Corrupt the files so the load fails if it opens any of them.
            path.write_bytes(b"not parquet")
    land_aws_page(landing, 2, make_single_cost_page(4), "other")
    land_gcp_shard(landing, 2, gcp_line(0, 8))
    load_landed(landing, zones, RUN_TIME, run_date=may_date(2))
    assert values(zones.clean.read().where("month = '2024-05-01'"), "amount") == [
        (4,),
        (8,),
    ]


def test_load_leaves_session_config_unchanged(spark, landing, tmp_path):
    session = spark.newSession()
    for key in READ_SETTINGS:
        session.conf.unset(key)
    conf_before = session.conf.getAll
    land_gcp_shard(landing, 2, gcp_line(0, 1))
    load_landed(
        type(landing)(session, landing.root),
        Zones.at(session, str(tmp_path / "zones")),
        RUN_TIME,
    )
    assert session.conf.getAll == conf_before


def test_quarantined_file_is_never_loaded(landing, zones):
    land_gcp_shard(landing, 2, gcp_line(0, 1))
    land_gcp_shard(landing, 3, gcp_line(0, 2), gcp_line(1, "n/a"))
    with pytest.raises(
        InvalidInputError, match="bad_amount in 20240502000000000000.json"
    ):
        backfill_gcp(landing, zones, RUN_TIME, strict=True)
    for _ in range(2):
        quarantine_invalid_files(landing, zones)
    backfill_gcp(landing, zones, RUN_TIME, strict=True)
    assert values(zones.clean.read(), "amount") == [(1,)]
    assert values(zones.set_aside.read(), "payload", "reason") == [
        (gcp_line(0, 2), "bad_amount"),
        (gcp_line(1, "n/a"), "bad_amount"),
    ]


class TestSharedZones:
    def test_concurrent_jobs_load_every_account(self, spark, landing, zones, tmp_path):
        def load_account(account):
            load_landed(
                landing,
                Zones.at(spark, str(tmp_path / "zones")),
                RUN_TIME,
                accounts=[account],
            )

        for amount, account in enumerate(("one", "two"), 1):
            land_aws_page(landing, 2, make_single_cost_page(amount), account)
        with ThreadPoolExecutor() as pool:
            list(pool.map(load_account, ["one", "two", "two"]))
        for table in (zones.conform, zones.clean):
            assert values(table.read(), "source_system", "amount") == [
                ("one", 1),
                ("two", 2),
            ]

    def test_partial_load_keeps_gcp_mode_across_intervening_loads(self, landing, zones):
        land_gcp_shard(
            landing, 2, gcp_line(0, 1), gcp_line(0, 2, sku="b"), gcp_line(0, 4, sku="c")
        )
        land_aws_page(landing, 2, make_single_cost_page(8), "shop")
        load_landed(
            landing,
            zones,
            RUN_TIME,
            providers=[GCP],
            mode=GcpMode.LOSSLESS,
            through=Stage.RAW,
        )
        load_landed(landing, zones, RUN_TIME, providers=[AWS], accounts=["shop"])
        assert (
            values(zones.conform.read(), "amount")
            == values(zones.clean.read(), "amount")
            == [(8,)]
        )
        with pytest.raises(ValueError, match="lossless mode"):
            load_landed(landing, zones, RUN_TIME, mode=GcpMode.PICK_ONE)
        load_landed(landing, zones, RUN_TIME)
        assert values(zones.clean.read(), "amount") == [(7,), (8,)]
        rebuild_from_raw(zones, RUN_TIME, GcpMode.PICK_ONE)
        load_landed(landing, zones, RUN_TIME, mode=GcpMode.PICK_ONE)
        assert values(zones.clean.read(), "amount") == [(1,), (8,)]

    @pytest.mark.parametrize("stage", [Stage.RAW, Stage.CONFORM])
    def test_job_resumes_partial_load_only_for_its_own_accounts(
        self, landing, zones, stage
    ):
        for account in ("acme", "other"):
            land_gcp_shard(landing, 2, gcp_line(0, 1), account=account)
        load_landed(landing, zones, RUN_TIME, mode=GcpMode.LOSSLESS, through=stage)
        land_gcp_shard(landing, 3, gcp_line(1, 2))
        load_landed(landing, zones, RUN_TIME, left_out=["other"])
        assert values(zones.clean.read(), "source_system", "amount") == [("acme", 3)]
        load_landed(landing, zones, RUN_TIME)
        assert values(zones.clean.read(), "source_system", "amount") == [
            ("acme", 3),
            ("other", 1),
        ]
        assert values(zones.conform.read(), "source_system", "amount") == [
            ("acme", 1),
            ("acme", 3),
            ("other", 1),
        ]

    def test_lines_are_not_double_counted_when_another_job_takes_over_crashed_batch(
        self, landing, zones
    ):
        land_gcp_shard(landing, 2, gcp_line(0, 1))
        land_aws_page(landing, 2, make_single_cost_page(8), "shop")
        with pytest.raises(SimulatedCrash), stopping_at(
            Folder, "mark", lambda folder, *_: "/zones/conform" in folder.path
        ):
            load_landed(
                landing, zones, RUN_TIME, providers=[GCP], mode=GcpMode.LOSSLESS
            )
        for provider in (AWS, GCP):
            load_landed(landing, zones, RUN_TIME, providers=[provider])
        assert values(zones.clean.read(), "amount") == [(1,), (8,)]


class TestBackfill:
    COLUMNS = ("region", "tags", "amount")
    EXPECTED = [("east", "p3", 64), ("north", "p1", 12), ("south", "p3", 2)]

    @pytest.fixture(autouse=True)
    def three_weeks(self, landing):
        land_gcp_shard(
            landing, 2, gcp_line(0, 1), gcp_line(1, 2, project_id="p3", region="south")
        )
        land_gcp_shard(landing, 7, gcp_line(0, 4), gcp_line(0, 8, project_id="p2"))
        land_gcp_shard(landing, 14, gcp_line(1, 16, project_id="p3", region="west"))
        land_gcp_shard(landing, 15, gcp_line(1, 64, project_id="p3", region="east"))

    def test_keeps_initial_tags_latest_amounts_and_superseded_keys(
        self, landing, zones
    ):
        backfill_gcp(landing, zones, RUN_TIME)
        assert values(zones.clean.read(), *self.COLUMNS) == self.EXPECTED
        assert values(zones.clean.read(), "created_at") == [
            (at(-1),),
            (at(-1),),
            (at(13),),
        ]

    def test_can_be_split_into_date_ranges(self, landing, zones):
        for start_day, end_day in ((1, 5), (8, 9), (6, 19)):
            backfill_gcp(
                landing,
                zones,
                RUN_TIME,
                DateRange(may_date(start_day), may_date(end_day)),
            )
        assert values(zones.clean.read(), *self.COLUMNS) == self.EXPECTED

    def test_first_load_includes_deliveries_before_start_date(self, landing, zones):
        backfill_gcp(landing, zones, RUN_TIME, DateRange(may_date(6), may_date(12)))
        assert values(zones.clean.read(), *self.COLUMNS) == [
            ("north", "p1,p2", 12),
            ("south", "p3", 2),
        ]

    def test_resumes_after_crash(self, landing, zones):
        with pytest.raises(SimulatedCrash), stopping_at(
            type(zones.clean), "replace_partitions"
        ):
            backfill_gcp(landing, zones, RUN_TIME)
        backfill_gcp(landing, zones, RUN_TIME)
        assert values(zones.clean.read(), *self.COLUMNS) == self.EXPECTED
