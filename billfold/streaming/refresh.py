"""Streaming jobs that incrementally update the zones and the regional spend panel."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from billfold.domain import AWS, CLEAN_KEY, PROVIDERS, GcpMode
from billfold.functions.money import TOTAL_TYPE, total
from billfold.operators.relations import union_all
from billfold.operators.upsert import upsert
from billfold.operators.validation import InvalidInputError
from billfold.operators.versions import (
    filter_keyed_versions,
    reject_keyless_versions,
    get_latest_costs,
)
from billfold.plans.loads import load
from billfold.plans.maintenance import to_conform_schema
from billfold.plans.scope import Scope
from billfold.plans.verdicts import Verdicts
from billfold.quality.landed import require_valid
from billfold.session import cached, materialize
from billfold.sources.folders import Folder
from billfold.sources.landing import LandingFolder, filter_by_provider
from billfold.sources.zones import DEFAULT_ACCOUNT_BUCKETS, Zones
from billfold.streaming.sinks import LiveTable, start_stream, with_trigger


def start_landing_stream(
    landing: LandingFolder,
    zones: Zones,
    checkpoint_dir: str,
    *,
    providers: Sequence[str] = PROVIDERS,
    max_files: int | None = None,
    interval: str | None = None,
    strict: bool = False,
    verdicts: Verdicts | None = None,
) -> StreamingQuery:
    """Ingest new landing files using the batch load steps. The zones are the only state.

    GCP lines are summed losslessly, and a key whose lines were all replaced is deleted from the clean zone.
    Otherwise the table would depend on file arrival order.

    With `strict`, an invalid file fails the stream before its micro-batch writes anything. Restart the stream
    after running `quarantine_invalid_files`. If those three steps share the same `verdicts` cache and use
    distributed listing, each file is parsed for validation only by the first step that encounters it.

    Without an `interval`, Spark tasks list the landing folder once and the stream processes the new files, so the
    backlog can be any size. With an `interval`, Spark's file source monitors the folder and keeps its listing on
    the driver. A checkpoint created by the file source continues to use the file source.
    """
    checkpoint = Folder(landing.spark, checkpoint_dir)
    listings_dir = checkpoint / "lists"
    has_file_source_checkpoint = (
        checkpoint / "offsets"
    ).exists() and not listings_dir.exists()
    use_distributed_listing = (
        interval is None
        and not has_file_source_checkpoint
        and landing.is_open_to_tasks()
    )

    def read_deliveries(batch_df: DataFrame) -> DataFrame:
        if use_distributed_listing:
            return union_all(
                landing.read_paths(filter_by_provider(batch_df, provider), provider)
                for provider in providers
            )
        return batch_df.union(landing.empty_pages()) if AWS in providers else batch_df

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if verdicts is not None and use_distributed_listing:
            files = verdicts.new_files(providers, batch_df)
            deliveries = union_all(
                landing.read_files(filter_by_provider(files, provider), provider)
                for provider in providers
            )
            check = partial(
                require_valid, judge=partial(verdicts.rejected_files, files)
            )
        else:
            deliveries = read_deliveries(batch_df)
            check = require_valid
        load(
            landing.with_full_names(deliveries),
            zones,
            datetime.now(UTC),
            scope=Scope(providers),
            mode=GcpMode.LOSSLESS,
            checks=[check] if strict else [],
            drop_replaced_gcp_keys=True,
        )

    if use_distributed_listing:
        paths = union_all(
            landing.stream_paths(provider, listings_dir.path, max_files)
            for provider in providers
        )
        return start_stream(paths, process_batch, checkpoint_dir, interval)
    file_stream = union_all(
        landing.stream(provider, max_files) for provider in providers
    )
    return start_stream(
        file_stream,
        process_batch,
        f"{checkpoint_dir}/watched" if listings_dir.exists() else checkpoint_dir,
        interval,
    )


def await_load(query: StreamingQuery) -> None:
    """Wait for a `start_landing_stream` query to terminate. Raise `InvalidInputError` on an invalid file."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        # Spark propagates only the message of an exception raised in a micro-batch.
        if error_match := re.search(rf"{InvalidInputError.__name__}: (.*)", str(error)):
            raise InvalidInputError(error_match[1]) from error
        raise


def start_conform_streams(
    versions: DataFrame, zones: Zones, folder: str, *, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the latest version of each key from a conform stream into the clean zone.

    The state store tracks the latest version per key, so late-arriving older versions are ignored.
    A second query appends the versions without a clean key to `quarantine` under `folder`.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(to_conform_schema(batch_df)) as latest_df:
            existing_df = zones.clean.read_partitions_of(latest_df)
            zones.clean.replace_partitions(
                upsert(existing_df, latest_df, datetime.now(UTC))
            )

    quarantine_writer = reject_keyless_versions(versions).writeStream.format("parquet")
    return [
        start_stream(
            get_latest_costs(versions), process_batch, f"{folder}/checkpoint", interval
        ),
        with_trigger(
            quarantine_writer, f"{folder}/quarantine_checkpoint", interval
        ).start(f"{folder}/quarantine"),
    ]


def regional_panel(spark: SparkSession, folder: str) -> LiveTable:
    """Return the output table of `follow_regional_spend`."""
    columns = f"value {TOTAL_TYPE}, source_system string, region string, time date, services bigint"
    key = ("source_system", "region", "time")
    return LiveTable.declare(
        Folder(spark, folder) / "panel",
        columns,
        key,
        col("time"),
        DEFAULT_ACCOUNT_BUCKETS,
    )


def follow_regional_spend(
    versions: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily spend per account and region from the latest versions in a conform stream.

    The latest version of each key is stored in a table next to the panel. Each micro-batch idempotently merges
    its versions into the affected accounts and days, then re-aggregates only those.
    """
    spark = versions.sparkSession
    panel = regional_panel(spark, folder)
    columns = f"""
        start_date date, resource_group string, source_system string, region string,
        end_date date, tags string, amount {TOTAL_TYPE}, updated_at timestamp
    """
    latest_dir = Folder(spark, folder) / "latest"
    join_keys = ["source_system", "start_date"]
    latest_table = LiveTable.declare(
        latest_dir, columns, CLEAN_KEY, col("start_date"), DEFAULT_ACCOUNT_BUCKETS
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(get_latest_costs(batch_df)) as updates_df:
            existing_df = latest_table.read_partitions_of(updates_df).join(
                updates_df.select(join_keys).distinct(), join_keys, "semi"
            )
            latest_df = materialize(
                get_latest_costs(union_all([existing_df, updates_df]))
            )
        latest_table.upsert(latest_df)
        by_region = latest_df.groupBy(
            "source_system", "region", col("start_date").alias("time")
        )
        panel.upsert(
            by_region.agg(total("amount").alias("value"), count("*").alias("services"))
        )

    return start_stream(
        filter_keyed_versions(versions), process_batch, f"{folder}/checkpoint", interval
    )
