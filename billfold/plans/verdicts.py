"""Validation results cached across recovery steps, so each landed file is parsed only once for validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit

from billfold.domain import FILE_KEY
from billfold.operators.relations import MAX_BROADCAST_ROWS, join_null_safe, union_all
from billfold.plans.steps import filter_new_files
from billfold.quality.landed import rejected_files
from billfold.session import materialize, create_scratch_dir
from billfold.sources.folders import Folder
from billfold.sources.landing import LandingFolder
from billfold.sources.storage import BatchTable
from billfold.sources.zones import Zones

_FILE_VERSION_KEY = (*FILE_KEY, "delivery_month", "size", "modified")
# `reason` is null for valid files.
_CACHE_SCHEMA = """
    provider string, source_system string, delivered_at timestamp, file_name string, delivery_month date,
    size bigint, modified bigint, reason string, rejects bigint
"""


@dataclass(frozen=True)
class Verdicts:
    """Cached validation results for the files in `landing` that are new to `zones`.

    A result is reused while the file's size and modification time are unchanged. On a cache miss, the file is parsed.
    """

    landing: LandingFolder
    zones: Zones
    table: BatchTable

    @classmethod
    def start(cls, landing: LandingFolder, zones: Zones) -> Self:
        """Create an empty cache in a scratch directory, for use by steps that run sequentially."""
        folder = Folder(landing.spark, create_scratch_dir(landing.spark, "verdicts"))
        return cls(landing, zones, BatchTable(folder, _CACHE_SCHEMA))

    def new_files(
        self, providers: Sequence[str], paths: DataFrame | None = None
    ) -> DataFrame:
        """List the files that have not been processed yet, optionally restricted to `paths`."""
        files = union_all(
            self.landing.list_files(provider, paths) for provider in providers
        )
        # New files are detected by name only, so the path can serve as a placeholder payload.
        return materialize(
            filter_new_files(files.withColumn("payload", col("path")), self.zones).drop(
                "payload"
            )
        )

    def rejected_files(self, files: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Return the `files` that fail validation, with their `reason` and `rejects`.

        `files` must come from `new_files`, and be listed before their rows are read into `deliveries`.
        """
        file_stats = F.sum("size").alias("size"), F.max("modified").alias("modified")
        versions = files.groupBy(*FILE_KEY, "delivery_month").agg(*file_stats)
        cached_results = self.table.read().withColumn("is_judged", lit(True))
        results = materialize(
            join_null_safe(versions, cached_results, _FILE_VERSION_KEY, "left")
        )
        cache_misses = results.where(isnull("is_judged")).select(*_FILE_VERSION_KEY)
        if miss_count := cache_misses.count():
            # Above the broadcast limit, the semi join would shuffle the payloads, so parse all files instead.
            if miss_count <= MAX_BROADCAST_ROWS and miss_count < files.count():
                deliveries = join_null_safe(
                    deliveries,
                    broadcast(cache_misses.select(*FILE_KEY)),
                    FILE_KEY,
                    "semi",
                )
            self.table.append(
                join_null_safe(
                    cache_misses, rejected_files(deliveries), FILE_KEY, "left"
                )
            )
            results = union_all([results, self.table.read([self.table.last_batch()])])
        return results.dropna(subset="reason").drop("is_judged")
