"""Zone maintenance jobs: importing existing tables, re-merging, rebuilding and compacting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from billfold.domain import PROVIDERS, GcpMode
from billfold.operators.fetches import explode_fetches
from billfold.operators.upsert import upsert
from billfold.operators.versions import (
    drop_consecutive_duplicates,
    filter_keyed_versions,
    reject_keyless_versions,
)
from billfold.plans import steps
from billfold.plans.scope import Scope
from billfold.session import READ_SETTINGS, borrowed_settings
from billfold.sources.storage import BatchTable, publish_table
from billfold.sources.zones import ADOPTED_BATCH, Zones

_VERSION_GROUP_KEY = (
    "start_date",
    "end_date",
    "resource_group",
    "source_system",
    "tags",
    "region",
    "provider",
)


def to_conform_schema(conform_table: DataFrame) -> DataFrame:
    """Add the conform zone's columns to an existing conform table, using `updated_at` to order versions."""
    return steps.with_month(conform_table).withColumns(
        {
            "version_at": col("updated_at"),
            "provider": lit(None).cast("string"),
            "revision": lit(None).cast("bigint"),
            "line_count": lit(None).cast("bigint"),
        }
    )


def adopt_conform(conform_table: DataFrame, zones: Zones) -> None:
    """Initialize the conform zone from a copy of an existing table. Later loads take precedence over these rows."""
    with zones.writing():
        if zones.conform.batches(after=ADOPTED_BATCH):
            raise ValueError("The conform zone has been loaded into already.")
        zones.conform.write(to_conform_schema(conform_table), ADOPTED_BATCH)


def adopt_clean(clean_table: DataFrame, zones: Zones) -> None:
    """Initialize the clean zone from a copy of an existing table, assumed to reflect all current conform batches."""
    with zones.writing():
        if not zones.clean.is_empty() and zones.clean.merged_batches():
            raise ValueError("The clean zone holds rows already.")
        zones.clean.replace_partitions(clean_table)
        zones.clean.mark_merged({ADOPTED_BATCH, *zones.conform.batches()})


def merge_versions(
    versions: DataFrame,
    zones: Zones,
    run_time: datetime,
    accounts: Sequence[str] | None = None,
) -> None:
    """Upsert the latest conform version per key into the clean zone, optionally limited to `accounts`.

    Versions without a clean key, which can only come from an imported table, are quarantined.
    """
    with zones.writing():
        zones.quarantine.write(reject_keyless_versions(versions), ADOPTED_BATCH)
        versions = versions.where(Scope(accounts=accounts).has_row())
        target = zones.clean.read_partitions_of(filter_keyed_versions(versions))
        zones.clean.replace_partitions(
            upsert(target, steps.deduplicate_versions(versions), run_time)
        )


def rebuild_from_raw(
    zones: Zones, run_time: datetime, mode: GcpMode = GcpMode.LOSSLESS
) -> None:
    """Rebuild the conform and clean zones from the raw zone alone, regardless of their current state.

    Later loads use the same `mode`. If a rebuild is interrupted, rerun it before the next load.
    """

    def overwrite_table(table: BatchTable, df: DataFrame, batch: int) -> None:
        table.replace_all(df, batch)

    with zones.writing():
        if not zones.raw.batches():
            raise ValueError(
                "The raw zone has never been loaded, so there is nothing to rebuild from."
            )
        zones.use_gcp_mode(mode, rebuilding=True)
        providers = [
            name for name in PROVIDERS if zones.raw.has_partition("provider", name)
        ]
        steps.derive_daily_costs(
            zones.raw.read(),
            providers,
            zones,
            zones.raw.last_batch(),
            run_time,
            mode,
            overwrite_table,
        )
        for raw_batch in zones.raw.batches(without_mark=steps.CONFORMED_MARKER):
            zones.raw.mark(raw_batch, steps.CONFORMED_MARKER)
        zones.clean.replace_all(
            upsert(
                zones.clean.empty(),
                steps.deduplicate_versions(zones.conform.read()),
                run_time,
            )
        )
        zones.clean.mark_merged(zones.conform.batches())


def compact_conform(zones: Zones) -> DataFrame:
    """Drop consecutive duplicate conform versions, keeping the last of each run. Latest costs are unchanged.

    The retained rows are fully staged before the zone is replaced, so an interruption loses none of them.
    Returns those rows, each with the length and start time of its run of duplicates.
    """
    with zones.writing():
        if not zones.conform.batches():
            return zones.conform.staging.empty()
        batch = zones.conform.last_batch()
        unconformed = zones.raw.batches(without_mark=steps.CONFORMED_MARKER)
        # A single compacted batch cannot track which accounts an interrupted load has yet to conform or merge.
        is_partly_merged = (
            batch in zones.clean.merged_batches()
            and steps.find_unmerged_batches(zones, Scope())
        )
        if is_partly_merged or any(
            steps.get_conformed_scopes(zones, raw_batch) for raw_batch in unconformed
        ):
            raise ValueError(
                "A load is unfinished for some accounts. Run a load of all accounts first."
            )
        versions = zones.conform.read().withColumn("version_no", steps.version_order())
        zones.conform.rewrite(
            drop_consecutive_duplicates(
                versions, _VERSION_GROUP_KEY, ["version_no", "id"]
            ),
            batch,
        )
    return zones.conform.staging.read()


def split_raw_table(fetches: DataFrame, path: str) -> DataFrame:
    """Write a new raw table with each whole-file GCP row exploded into one row per line item."""
    with borrowed_settings(fetches.sparkSession, READ_SETTINGS):
        return publish_table(explode_fetches(fetches), path)
