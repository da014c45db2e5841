"""The storage zones of the billing pipeline.

- raw stores every landed payload unchanged: one row per AWS response page or GCP export line.
- conform stores every version of every daily cost.
- clean stores one row per day, service, account and region. Reports read from it.

In addition, quarantine stores records that failed to load, and set_aside stores files that were rejected entirely.
gcp_lines stores the parsed hourly lines, so that a restated day can be re-aggregated without reparsing old payloads.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from billfold.domain import GCP, GcpMode
from billfold.functions.dates import DateRange, timestamp_literal, month_start
from billfold.functions.money import MONEY_TYPE, TOTAL_TYPE
from billfold.session import READ_SETTINGS, borrowed_settings, scratch_scope
from billfold.sources.folders import Folder
from billfold.sources.lock import WriterLock
from billfold.sources.storage import BatchTable, PartitionedTable, RewritableTable

DEFAULT_ACCOUNT_BUCKETS = 4
# Batch id of rows migrated from a legacy system. Regular loads start at the next id.
ADOPTED_BATCH = 0

_GCP_MODE = "_gcp_mode"
_AUDIT_COLUMNS = "created_at timestamp, updated_at timestamp"
# `version_at` is the delivery time of an amount. `revision` is the id of the batch that aggregated a GCP day.
_DAILY_COST_COLUMNS = f"""
    start_date date, end_date date, resource_group string, amount {TOTAL_TYPE}, source_system string,
    tags string, region string, provider string, version_at timestamp, revision bigint, line_count bigint
"""

RAW_COLUMNS = f"""
    id decimal(38,0), {_AUDIT_COLUMNS}, source_system string, delivered_at timestamp, file_name string, payload string,
    provider string, delivery_month date
"""
# `record_id` is the id of the rejected raw or conform row.
QUARANTINE_COLUMNS = """
    provider string, source_system string, delivered_at timestamp, record_id decimal(38,0),
    reason string, rejects bigint, payload string
"""
REJECTED_FILE_COLUMNS = f"{QUARANTINE_COLUMNS}, file_name string, delivery_month date"
# Rejected lines have a null start_date and month, so they are stored in a separate partition.
GCP_LINE_COLUMNS = f"""
    {QUARANTINE_COLUMNS}, usage_start timestamp, usage_end timestamp, service string, sku_id string,
    project_id string, region string, cost {MONEY_TYPE}, start_date date, month date
"""
CONFORM_COLUMNS = (
    f"id decimal(38,0), {_AUDIT_COLUMNS}, {_DAILY_COST_COLUMNS}, month date"
)
CLEAN_COLUMNS = f"""
    id string, {_AUDIT_COLUMNS}, {_DAILY_COST_COLUMNS}, last_action string, previous_amount {TOTAL_TYPE},
    month date, account_bucket int
"""


def with_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set the `created_at` and `updated_at` audit columns of new rows to `run_time`."""
    return df.withColumns(
        dict.fromkeys(("created_at", "updated_at"), timestamp_literal(run_time))
    )


def filter_date_range(daily_costs_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter to rows whose start_date is in `date_range`, pruning month partitions when reading a zone."""
    filtered_df = daily_costs_df.where(date_range.has_day("start_date"))
    if "month" in filtered_df.columns:
        filtered_df = filtered_df.where(
            DateRange(date_range.first.replace(day=1), date_range.last).has_day("month")
        )
    return filtered_df


@dataclass(frozen=True)
class CleanTable(PartitionedTable):
    """The clean zone, partitioned by month and by a hash of the account.

    A load overwrites only the affected months and account buckets. Hashing keeps the number of
    partitions independent of the number of accounts.
    """

    columns: str = CLEAN_COLUMNS
    partition_by: tuple[str, ...] = ("month", "account_bucket")
    buckets_if_new: int = DEFAULT_ACCOUNT_BUCKETS

    def account_buckets(self) -> int:
        """Return the bucket count, persisting it alongside the data on first use."""
        stored_counts = self._marked_numbers("_buckets")
        if not stored_counts:
            self.folder.mark(f"_buckets/{self.buckets_if_new}")
        return stored_counts[0] if stored_counts else self.buckets_if_new

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns, derived from start_date and source_system."""
        bucket = self._bucket_of(col("source_system"))
        return rows.withColumns(
            {"month": month_start("start_date"), "account_bucket": bucket}
        )

    def read_account(self, account: str) -> DataFrame:
        """Read one account's rows, scanning only its bucket."""
        in_bucket = col("account_bucket") == self._bucket_of(lit(account))
        return self.read().where(in_bucket & (col("source_system") == account))

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, leaving no conform batch marked as merged."""
        num_buckets = self.account_buckets()
        super().replace_all(rows)
        self.folder.mark(f"_buckets/{num_buckets}")

    def merged_batches(self) -> set[int]:
        """Return the ids of the conform batches that are fully merged into the table."""
        return set(self._marked_numbers("_merged"))

    def mark_merged(self, batch_ids: Iterable[int]) -> None:
        """Mark the given conform batches as fully merged into the table."""
        for batch_id in batch_ids:
            self.folder.mark(f"_merged/{batch_id}")

    def _bucket_of(self, account: Column) -> Column:
        return pmod(xxhash64(account), self.account_buckets())

    def _marked_numbers(self, marker_dir: str) -> list[int]:
        return [int(marker) for marker in (self.folder / marker_dir).find("*")]


@dataclass(frozen=True, kw_only=True)
class QuarantineTable(BatchTable):
    """The rejected records of each conform batch, plus `empty_files`, which are rejected before reaching the raw zone."""

    empty_files: BatchTable

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the rejected records of the given batches, or by default all of them, including empty files."""
        rejected_df = super().read(batch_ids)
        return (
            rejected_df.union(self.empty_files.read().select(*self.schema.names))
            if batch_ids is None
            else rejected_df
        )


@dataclass(frozen=True)
class Zones:
    """The tables of one cost warehouse, shared by all accounts of both providers."""

    root: Folder
    raw: BatchTable
    conform: RewritableTable
    clean: CleanTable
    quarantine: QuarantineTable
    set_aside: BatchTable
    gcp_lines: BatchTable
    lock: WriterLock

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        raw_dir: str | None = None,
        conform_dir: str | None = None,
        clean_dir: str | None = None,
        account_buckets: int = DEFAULT_ACCOUNT_BUCKETS,
    ) -> Self:
        """Open the zones under `root`, creating any that are missing. Existing data is left unchanged.

        Each zone's directory can be overridden. `account_buckets` applies only to a new clean zone.
        """

        def ensure_folder(name: str, override_path: str | None = None) -> Folder:
            folder = Folder(spark, override_path or f"{root}/{name}")
            folder.create()
            return folder

        def open_rejected_files_table(name: str) -> BatchTable:
            return BatchTable(
                ensure_folder(name), REJECTED_FILE_COLUMNS, ("delivery_month",)
            )

        clean = CleanTable(
            ensure_folder("clean", clean_dir), buckets_if_new=account_buckets
        )
        clean.account_buckets()
        return cls(
            root=Folder(spark, root),
            raw=BatchTable(
                ensure_folder("raw", raw_dir),
                RAW_COLUMNS,
                ("provider", "delivery_month"),
            ),
            conform=RewritableTable(
                ensure_folder("conform", conform_dir),
                CONFORM_COLUMNS,
                ("month",),
                staging_folder=ensure_folder("compacted"),
                staged_extras=("run_length bigint", "first_seen_at timestamp"),
            ),
            clean=clean,
            quarantine=QuarantineTable(
                ensure_folder("quarantine"),
                QUARANTINE_COLUMNS,
                rebalance=True,
                empty_files=open_rejected_files_table("empty_files"),
            ),
            set_aside=open_rejected_files_table("set_aside"),
            gcp_lines=BatchTable(
                ensure_folder("gcp_lines"), GCP_LINE_COLUMNS, ("month",)
            ),
            lock=WriterLock(ensure_folder("_writers")),
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Acquire the writer lock and complete any swap left pending by an interrupted job."""
        spark = self.root.spark
        with self.lock.held(), borrowed_settings(spark, READ_SETTINGS), scratch_scope(
            spark
        ):
            self.conform.finish_rewrite()
            self.clean.finish_swap()
            yield

    def use_gcp_mode(
        self, mode: GcpMode | None, *, rebuilding: bool = False
    ) -> GcpMode:
        """Resolve and persist the GCP aggregation mode: `mode` if given, else the stored mode, else `PICK_ONE`.

        Once the zones contain GCP lines, only a rebuild may change the mode, because loads re-aggregate stored days.
        """
        stored_mode = (
            self.root.text_of(_GCP_MODE)
            if self.raw.has_partition("provider", GCP)
            else None
        )
        mode = GcpMode(mode or stored_mode or GcpMode.PICK_ONE)
        if mode != stored_mode:
            if stored_mode and not rebuilding:
                raise ValueError(
                    f"These zones sum GCP lines in {stored_mode} mode. Rebuild them to change to {mode}."
                )
            self.root.mark(_GCP_MODE, mode)
        return mode
