"""Helpers for starting streaming queries, and the sink tables they upsert into."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from billfold.functions.dates import week_start
from billfold.operators.relations import join_null_safe, union_all
from billfold.session import READ_SETTINGS, borrowed_settings, scratch_scope
from billfold.sources.folders import Folder
from billfold.sources.storage import PartitionedTable

TOMBSTONE_COLUMN = "withdrawn"

# State is never evicted, so store it on disk rather than on the heap. Explicit session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger: run every `interval` (e.g. "10 minutes"), or process available data and stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows and its batch id.

    Scratch folders created by `process_batch` are deleted at the end of each micro-batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    # A stream copies the session's settings when it starts.
    with borrowed_settings(
        stream_df.sparkSession, _STATE_STORE_SETTINGS | READ_SETTINGS
    ):
        return with_trigger(writer, checkpoint_dir, interval).start()


@dataclass(frozen=True, kw_only=True)
class LiveTable(PartitionedTable):
    """A table with one row per `key`, partitioned by the week of `day` and a hash of the account.

    Both partition values must be derivable from the key. Spark's writer cannot empty a partition, so a deleted
    row is marked with a tombstone and physically removed when its partition is next rewritten.
    """

    key: Sequence[str]
    day: Column
    account_buckets: int = 1
    partition_by: Sequence[str] = ("week", "account_bucket")

    @classmethod
    def declare(
        cls,
        folder: Folder,
        columns: str,
        key: Sequence[str],
        day: Column,
        account_buckets: int = 1,
    ) -> Self:
        """Define a table with the given columns plus the tombstone and partition columns."""
        stored_columns = (
            f"{columns}, {TOMBSTONE_COLUMN} boolean, week date, account_bucket int"
        )
        return cls(
            folder, stored_columns, key=key, day=day, account_buckets=account_buckets
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the `week` and `account_bucket` partition columns."""
        bucket = pmod(xxhash64("source_system"), self.account_buckets).cast("int")
        return df.withColumns({"week": week_start(self.day), "account_bucket": bucket})

    def current(self, partition_filter: Column | None = None) -> DataFrame:
        """Return the non-deleted rows, optionally filtered by a predicate on `week` and `account_bucket`."""
        df = (
            self.read()
            if partition_filter is None
            else self.read().where(partition_filter)
        )
        return df.where(~col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, *self.partition_by
        )

    def upsert(self, changes: DataFrame) -> None:
        """Upsert `changes` by key. A tombstone soft-deletes the matching row."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        existing_df = (
            self.read_partitions_of(changes)
            .where(~col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )
        joined_df = join_null_safe(
            existing_df, changes.select(*self.key, TOMBSTONE_COLUMN), self.key, "left"
        )
        retained_df = joined_df.where(coalesce(TOMBSTONE_COLUMN, lit(True))).fillna(
            {TOMBSTONE_COLUMN: False}
        )
        self.replace_partitions(
            union_all([retained_df, changes.where(~col(TOMBSTONE_COLUMN))])
        )
