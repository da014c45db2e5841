"""Archive fully superseded fetches to shrink a raw table that stores whole fetches."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from billfold.domain import CLEAN_KEY
from billfold.operators import aws, gcp
from billfold.operators.fetches import looks_like_array, explode_fetches
from billfold.operators.relations import (
    broadcast_if_small,
    union_all,
    with_group_totals,
)
from billfold.operators.versions import with_default_region
from billfold.session import READ_SETTINGS, borrowed_settings, materialize
from billfold.sources.folders import Folder
from billfold.sources.lock import WriterLock
from billfold.sources.storage import BatchTable, RewritableTable
from billfold.sources.tables import RAW_DATA


@dataclass(frozen=True)
class FetchStore:
    """A raw table of active fetches and an archive of those no longer needed to rebuild the clean zone."""

    raw: RewritableTable
    archive: BatchTable
    lock: WriterLock

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Open the raw and archive tables under `root`."""
        folder = Folder(spark, root)
        raw = RewritableTable(
            folder / "raw", RAW_DATA.schema, staging_folder=folder / "kept"
        )
        return cls(
            raw,
            BatchTable(folder / "archive", RAW_DATA.schema),
            WriterLock(folder / "_writers"),
        )

    def located(self) -> DataFrame:
        """Return the fetches from both tables, with the source table name in `location`."""
        tables = {"raw": self.raw, "archive": self.archive}
        return union_all(
            table.read().withColumn("location", lit(name))
            for name, table in tables.items()
        )


def count_items(fetches: DataFrame) -> DataFrame:
    """Count the valid groups or lines (`items`) and the current ones (`current_items`) per fetch `id`.

    An item is current unless a more recently updated fetch contains the same provider-specific key.
    Fetches with no valid items are omitted.
    """
    fetches = fetches.drop("created_at")
    is_export = looks_like_array(col("payload"))
    aws_groups = with_default_region(aws.parse_valid_groups(fetches.where(~is_export)))
    gcp_lines = (
        explode_fetches(fetches.where(is_export))
        .withColumnRenamed("raw_id", "id")
        .select(*fetches.columns)
    )
    provider_counts = []
    for items, key in (
        (aws_groups, CLEAN_KEY),
        (gcp.filter_valid_lines(gcp_lines), gcp.HOUR_KEY),
    ):
        counts = materialize(items.groupBy(*key, "id", "updated_at").count())
        provider_counts.append(
            with_group_totals(counts, key, F.max("updated_at").alias("newest"))
        )
    current_count = when(col("updated_at") == col("newest"), col("count")).otherwise(0)
    by_fetch = union_all(provider_counts).groupBy("id")
    return by_fetch.agg(
        F.sum("count").alias("items"), F.sum(current_count).alias("current_items")
    )


def archive_superseded_fetches(store: FetchStore) -> DataFrame:
    """Archive fetches that have valid items but no current ones. Return `count_items` of the fetches scanned.

    A fetch is removed from the raw table only after it is archived. If the job is interrupted, the fetch may
    be in both tables until the next run.
    """
    with store.lock.held(), borrowed_settings(store.raw.folder.spark, READ_SETTINGS):
        store.raw.finish_rewrite()
        fetches = store.raw.read()
        counts = materialize(count_items(fetches))
        superseded_ids = counts.where(col("current_items") == 0).select("id")
        if superseded_count := superseded_ids.count():
            unarchived_ids = superseded_ids.join(store.archive.read(), "id", "anti")
            store.archive.append(
                fetches.join(
                    broadcast_if_small(unarchived_ids, superseded_count), "id", "semi"
                )
            )
            retained_fetches = fetches.join(
                broadcast_if_small(superseded_ids, superseded_count), "id", "anti"
            )
            store.raw.rewrite(retained_fetches, store.raw.last_batch())
    return counts
