"""Test that streaming output is independent of arrival order, batch size and restarts."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billfold.domain import AWS, CLEAN_KEY, GCP
from billfold.functions.money import decimals_to_doubles
from billfold.plans.maintenance import adopt_clean
from billfold.sources import storage
from billfold.sources.landing import LandingTables
from billfold.sources.tables import (
    AWS_LINE_ITEMS,
    CLEAN_SPENDINGS,
    CONFORM_SPENDINGS,
    GCP_LINE_ITEMS,
)
from billfold.statements import build_statement
from billfold.streaming import refresh, sessions, spend
from tests.building import (
    make_arrow_table,
    at,
    gcp_line,
    land_gcp_shard,
    may_date,
    values,
)
from tests.comparing import assert_same_rows, run_sql


class IncrementalFileSource:
    """A streaming source table to which Parquet files are added incrementally."""

    def __init__(self, spark, table, data_dir):
        self.spark = spark
        self.table = table
        self.folder = data_dir
        self.files = data_dir / f"{table.name}.parquet"
        self.files.mkdir(parents=True)

    def add(self, batch):
        pq.write_table(batch, self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def stream(self):
        return self.table.stream(self.spark, str(self.folder), max_files=1)


def split_into_random_thirds(data_dir, table):
    arrow_table = pq.read_table(f"{data_dir}/{table.name}.parquet")
    shuffled_indices = random.Random(2).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in range(3)]


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a failure between writing and committing a batch."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "table", "follow", "result"),
    [
        (
            "stream_dashboard_totals",
            CONFORM_SPENDINGS,
            refresh.follow_regional_spend,
            refresh.regional_panel,
        ),
        (
            "stream_hourly_spend",
            GCP_LINE_ITEMS,
            spend.follow_hourly_spend,
            spend.hourly_spend,
        ),
        ("stream_burn_rate", AWS_LINE_ITEMS, spend.follow_burn_rate, spend.burn_rate),
        (
            "stream_threshold_alerts",
            AWS_LINE_ITEMS,
            spend.follow_threshold_alerts,
            spend.alerts,
        ),
        (
            "stream_resource_sessions",
            AWS_LINE_ITEMS,
            sessions.follow_resource_sessions,
            sessions.resource_sessions,
        ),
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_restart_and_replay(
    spark, awkward_dir, tmp_path, name, table, follow, result
):
    source = IncrementalFileSource(spark, table, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    late_batch, *initial_batches = split_into_random_thirds(awkward_dir, table)
    for batch in initial_batches:
        source.add(batch)
    follow(source.stream(), output_dir).awaitTermination()
    delete_last_commit(f"{output_dir}/checkpoint")
    source.add(late_batch)
    source.add(late_batch.slice(0, 0))
    follow(source.stream(), output_dir).awaitTermination()
    assert_same_rows(
        decimals_to_doubles(result(spark, output_dir).current()),
        run_sql(build_statement(name), awkward_dir),
    )


def test_conform_streams_preserve_insert_only_columns_and_quarantine_once(
    spark, awkward_dir, zones, tmp_path
):
    source = IncrementalFileSource(spark, CONFORM_SPENDINGS, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    adopt_clean(CLEAN_SPENDINGS.read(spark, awkward_dir), zones)
    preserved_columns = ("id", "created_at", "end_date", "tags", *CLEAN_KEY)
    initial_rows = set(values(zones.clean.read(), *preserved_columns))
    for batch in split_into_random_thirds(awkward_dir, CONFORM_SPENDINGS):
        source.add(batch)
        for query in refresh.start_conform_streams(source.stream(), zones, output_dir):
            query.awaitTermination()
        delete_last_commit(f"{output_dir}/checkpoint")
    clean_df = decimals_to_doubles(
        zones.clean.read().select(*CLEAN_KEY, "amount", "version_at")
    )
    assert_same_rows(
        clean_df, run_sql(build_statement("stream_clean_upsert"), awkward_dir)
    )
    assert initial_rows <= set(values(zones.clean.read(), *preserved_columns))
    conform_df = CONFORM_SPENDINGS.read(spark, awkward_dir)
    null_key_df = conform_df.where(
        "start_date is null or resource_group is null or source_system is null"
    )
    assert values(
        spark.read.parquet(f"{output_dir}/quarantine"), "record_id"
    ) == values(null_key_df, "id")


@pytest.mark.parametrize(
    ("provider", "detail"), [(AWS, "version_at"), (GCP, "line_count")]
)
def test_landing_stream_handles_delivery_split_across_batches(
    spark, awkward_dir, landing, zones, tmp_path, provider, detail
):
    deliveries_df = LandingTables(spark, awkward_dir).read(provider)
    checkpoint_dir = str(tmp_path / "checkpoint")
    for bucket in range(3):
        landing.put(
            deliveries_df.where(
                f"pmod(hash(source_system, delivered_at, file_name), 3) = {bucket}"
            )
        )
        refresh.start_landing_stream(landing, zones, checkpoint_dir).awaitTermination()
        delete_last_commit(checkpoint_dir)
    clean_df = decimals_to_doubles(
        zones.clean.read().select(*CLEAN_KEY, "amount", detail)
    )
    assert_same_rows(
        clean_df, run_sql(build_statement(f"stream_{provider}_refresh"), awkward_dir)
    )
    blank_pattern = "^$" if provider == AWS else "^[ \t]*$"
    assert (
        zones.raw.read().count()
        == deliveries_df.where(~deliveries_df["payload"].rlike(blank_pattern)).count()
    )


def test_running_stream_picks_up_files_in_initially_empty_directory(
    landing, zones, tmp_path
):
    query = refresh.start_landing_stream(
        landing, zones, str(tmp_path / "checkpoint"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        land_gcp_shard(landing, 2, gcp_line(0, 1, region="south"))
        query.processAllAvailable()
        land_gcp_shard(landing, 3, gcp_line(0, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(zones.clean.read(), "source_system", "region", "amount") == [
        ("acme", "north", 2)
    ]


def make_line_items_table(*items):
    rows = (
        {
            "line_item_id": item_id,
            "source_system": "acme",
            "resource_id": "vm",
            "line_type": "Usage",
            "usage_start": at(1, start_hour),
            "usage_end": at(1, end_hour),
            "blended_cost": Decimal(amount),
        }
        for item_id, start_hour, end_hour, amount in items
    )
    return make_arrow_table(AWS_LINE_ITEMS.schema, rows)


def test_late_items_update_retract_and_restore_alert(spark, tmp_path):
    source = IncrementalFileSource(spark, AWS_LINE_ITEMS, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    for item, expected in [
        ((1, 9, 10, 90), [(at(1, 9), 90, 90)]),
        ((2, 5, 6, 80), [(at(1, 5), 80, 170)]),
        ((3, 5, 6, -100), []),
        ((4, 12, 13, 10), [(at(1, 12), 80, 80)]),
    ]:
        source.add(make_line_items_table(item))
        spend.follow_threshold_alerts(source.stream(), output_dir).awaitTermination()
        alerts_df = spend.alerts(spark, output_dir).current()
        assert (
            values(alerts_df, "crossed_at", "cost_at_crossing", "day_cost") == expected
        )


def test_alerts_write_state_without_shuffle_and_evaluate_only_affected_days(
    spark, tmp_path, monkeypatch, capsys
):
    source = IncrementalFileSource(spark, AWS_LINE_ITEMS, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    evaluated_batches = []
    original_overwrite = storage._overwrite
    original_crossings = spend.threshold_crossings

    def spy_on_overwrite(df, path, *args):
        if path == f"{output_dir}/instants":
            df.explain()
        original_overwrite(df, path, *args)

    def spy_on_crossings(df, threshold):
        df.explain()
        evaluated_batches.append(values(df, "usage_day", "cost"))
        return original_crossings(df, threshold)

    monkeypatch.setattr(storage, "_overwrite", spy_on_overwrite)
    monkeypatch.setattr(spend, "threshold_crossings", spy_on_crossings)
    for items in ([(1, 9, 10, 50), (2, 33, 34, 90)], [(3, 5, 6, 40)]):
        source.add(make_line_items_table(*items))
        spend.follow_threshold_alerts(source.stream(), output_dir).awaitTermination()
    assert evaluated_batches == [
        [(may_date(1), 50), (may_date(2), 90)],
        [(may_date(1), 40), (may_date(1), 50)],
    ]
    assert values(spend.alerts(spark, output_dir).current(), "crossed_at") == [
        (at(1, 9),),
        (at(2, 9),),
    ]
    plans = capsys.readouterr().out
    assert plans.count("FileScan parquet") == 4 and "Exchange" not in plans


def test_alerts_deduplicate_skip_incomplete_items_and_group_null_services(
    spark, tmp_path
):
    source = IncrementalFileSource(spark, AWS_LINE_ITEMS, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    columns = (
        "line_item_id",
        "source_system",
        "service",
        "usage_start",
        "blended_cost",
    )
    duplicate_item = (1, "acme", None, at(1, 9), Decimal(50))
    for items in (
        [(2, "acme", None, None, Decimal(90)), (3, "acme", None, at(1, 1), None)],
        [duplicate_item, duplicate_item, (4, "acme", "", at(1, 9), Decimal(50))],
        [
            duplicate_item,
            (5, "acme", None, at(1, 11), Decimal(40)),
            (6, "acme", None, at(1, 11), Decimal(-10)),
        ],
    ):
        source.add(
            make_arrow_table(
                AWS_LINE_ITEMS.schema,
                (dict(zip(columns, item, strict=True)) for item in items),
            )
        )
        spend.follow_threshold_alerts(source.stream(), output_dir).awaitTermination()
    alerts_df = spend.alerts(spark, output_dir).current()
    assert values(
        alerts_df, "service", "crossed_at", "cost_at_crossing", "day_cost"
    ) == [(None, at(1, 11), 80, 80)]


def test_late_item_merges_sessions_across_weeks(spark, tmp_path):
    source = IncrementalFileSource(spark, AWS_LINE_ITEMS, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    for items, expected in [
        ([(1, 0, 1, 1), (2, 400, 401, 2)], [(at(1), 1, 1), (at(1, 400), 1, 2)]),
        ([(3, 1, 400, 4), (1, 0, 1, 1)], [(at(1), 3, 7)]),
    ]:
        source.add(make_line_items_table(*items))
        sessions.follow_resource_sessions(
            source.stream(), output_dir
        ).awaitTermination()
        sessions_df = sessions.resource_sessions(spark, output_dir).current()
        assert values(sessions_df, "session_start", "items", "cost") == expected
