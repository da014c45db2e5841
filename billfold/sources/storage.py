"""Parquet tables that support batch appends or partition overwrites.

Both kinds use Spark's built-in writers and assume a single writer. Replacement rows are first written in full to a
staging directory and are read from there until the swap is committed, so an interrupted job never hides any rows.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from billfold.sources.folders import Folder

NO_BATCH = -1

_COMPLETE = "_COMPLETE"
_METADATA_FILE = "_note.json"
# Marker file that contains "staged" from when the new rows are fully staged until they have replaced the old ones.
_SWAP = "_swap"
_STAGED = "staged"
# Larger than any bigint, so that generated ids also exceed those of rows migrated from a legacy system.
_IDS_PER_BATCH = 10**19
# Number of account hash buckets that can be written in parallel, even when a partition would fit in one task.
_WRITE_PARALLELISM = 8


def empty_dataframe(spark: SparkSession, columns: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return spark.createDataFrame([], columns).limit(0)


def publish_table(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    spark = rows.sparkSession
    rows.write.save(
        _safe_overwrite_path(Folder(spark, path)), file_format, "overwrite", **options
    )
    return spark.read.load(path, file_format, rows.schema, **options)


def partition_filter(rows: DataFrame, partition_columns: Sequence[str]) -> Column:
    """Build a predicate that prunes a scan to the partitions present in `rows`.

    Only partition values are collected to the driver. Their count grows with the date range, not the data volume.
    """
    partition_key = concat_ws(
        "/", *(col(name).cast("string") for name in partition_columns)
    )
    return partition_key.isin(
        [
            row[0]
            for row in rows.select(*partition_columns)
            .distinct()
            .select(partition_key)
            .collect()
        ]
    )


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: str = "static"
) -> None:
    rows.write.option("partitionOverwriteMode", scope).parquet(
        path, "overwrite", list(partition_by)
    )


def _safe_overwrite_path(folder: Folder) -> str:
    """Return the folder's path after checking that it is safe to overwrite: it holds at most a Spark-written table."""
    if not (folder / "_SUCCESS").exists():
        unexpected_files = [
            name
            for name in folder.find("[!_.]*")
            if not name.startswith("part-") and "=" not in name
        ]
        if unexpected_files:
            raise FileExistsError(
                f"{folder.path} holds {unexpected_files[0]}, which is not part of a table."
            )
    return folder.path


@dataclass(frozen=True)
class _Table:
    folder: Folder
    columns: str
    partition_by: Sequence[str] = ()
    # Whether to shuffle before writing, for tables where every task would otherwise write many small files.
    rebalance: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, including partition columns."""
        return StructType.fromDDL(self.columns)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return empty_dataframe(self.folder.spark, self.columns)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Cast `rows` to the declared schema and optionally rebalance. As in a SQL insert, missing columns are null."""
        input_columns = set(rows.columns)
        cast_exprs = [
            f"cast({field.name if field.name in input_columns else 'null'} as {field.dataType.simpleString()})"
            for field in self.schema
        ]
        typed_df = rows.selectExpr(*cast_exprs).toDF(*self.schema.names)
        if not self.rebalance:
            return typed_df
        # Rebalancing coalesces a small partition into one file and splits large partitions or skewed accounts as needed.
        bucketed_df = typed_df.withColumn(
            "lane", pmod(xxhash64("source_system"), _WRITE_PARALLELISM)
        )
        return bucketed_df.hint("rebalance", *self.partition_by, "lane").drop("lane")


@dataclass(frozen=True)
class BatchTable(_Table):
    """An append-only table with one numbered subdirectory per batch.

    A batch becomes visible only once it is marked complete, so partial output from an interrupted job is never read,
    and writing the same batch id again overwrites it. If the table has an `id` column, rows without an id are
    assigned one greater than those of all earlier batches.
    """

    def batches(
        self, after: int = NO_BATCH, without_mark: str | None = None
    ) -> list[int]:
        """Return the ids of the completed batches in ascending order."""
        batch_ids = self._marked(_COMPLETE) - (
            self._marked(without_mark) if without_mark else set()
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id > after)

    def last_batch(self) -> int:
        """Return the id of the latest completed batch, or `NO_BATCH` if there is none."""
        return max(self.batches(), default=NO_BATCH)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        return self._read_folders(
            [
                f"batch={batch_id}"
                for batch_id in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def read_where(
        self,
        column: str,
        values: Collection[object],
        batch_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the rows whose partition column is in `values`, without listing the files of other partitions."""
        return self._read_folders(self._partition_folders(column, values, batch_ids))

    def has_partition(
        self, column: str, value: str, batch_ids: Sequence[int] | None = None
    ) -> bool:
        """Return whether any of the batches has a partition with the given value."""
        return bool(self._partition_folders(column, [value], batch_ids))

    def note(self, batch_id: int) -> dict:
        """Return the metadata stored with a batch."""
        return json.loads(self._batch(batch_id).text_of(_METADATA_FILE) or "{}")

    def mark(self, batch_id: int, name: str) -> None:
        """Write a marker file for a batch. Its name must start with an underscore."""
        self._batch(batch_id).mark(name)

    def write(
        self, rows: DataFrame, batch_id: int, note: Mapping | None = None
    ) -> None:
        """Write `rows` as a batch, with `note` as optional metadata, and mark it complete."""
        _overwrite(
            self._numbered(rows, batch_id),
            self._batch(batch_id).path,
            self.partition_by,
        )
        if note:
            self._batch(batch_id).mark(_METADATA_FILE, json.dumps(note))
        self._batch(batch_id).mark(_COMPLETE)

    def append(self, rows: DataFrame) -> None:
        """Write `rows` as the next batch."""
        self.write(rows, self.last_batch() + 1)

    def replace_all(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with `rows` as its only batch. `rows` must not be read from this table."""
        batch_df = self._numbered(rows, batch_id).withColumn("batch", lit(batch_id))
        _overwrite(
            batch_df, _safe_overwrite_path(self.folder), ["batch", *self.partition_by]
        )
        self._batch(batch_id).mark(_COMPLETE)

    def _numbered(self, rows: DataFrame, batch_id: int) -> DataFrame:
        prepared_df = self._arranged(rows)
        if "id" not in self.schema.names:
            return prepared_df
        # Generate ids after the last shuffle, so that a retried task cannot duplicate another task's ids.
        new_id = lit(Decimal(batch_id * _IDS_PER_BATCH)) + monotonically_increasing_id()
        return prepared_df.withColumn(
            "id", coalesce("id", new_id).cast(self.schema["id"].dataType)
        )

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _readable_folder(self) -> Folder:
        return self.folder

    def _marked(self, name: str) -> set[int]:
        markers = self._readable_folder().find(f"batch=*/{name}")
        return {int(marker.split("/")[0].removeprefix("batch=")) for marker in markers}

    def _partition_folders(
        self, column: str, values: Collection[object], batch_ids: Sequence[int] | None
    ) -> list[str]:
        batch_dirs = {
            f"batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        }
        parent_glob = "*/" * self.partition_by.index(column)
        folder = self._readable_folder()
        matched_paths = (
            path
            for value in values
            for path in folder.find(f"batch=*/{parent_glob}{column}={value}")
        )
        return [path for path in matched_paths if path.split("/")[0] in batch_dirs]

    def _read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        if not subdirs:
            return self.empty()
        folder = self._readable_folder()
        reader = folder.spark.read.schema(self.schema).option("basePath", folder.path)
        return reader.parquet(*((folder / subdir).path for subdir in subdirs)).select(
            *self.schema.names
        )


@dataclass(frozen=True, kw_only=True)
class RewritableTable(BatchTable):
    """A batch table that can be fully overwritten with rows derived from its own contents.

    The new rows are staged outside the table, under `staging_folder`, with `staged_extras` as additional columns.
    """

    staging_folder: Folder
    staged_extras: Sequence[str] = ()

    @cached_property
    def staging(self) -> BatchTable:
        """The staging table, which holds the rows of the latest rewrite."""
        columns = ", ".join([self.columns, *self.staged_extras])
        return BatchTable(self.staging_folder / "rows", columns, self.partition_by)

    def rewrite(self, rows: DataFrame, batch_id: int) -> None:
        """Rewrite the table with `rows` as its only batch. If interrupted, readers see either the old or the new rows."""
        self.staging.replace_all(rows, batch_id)
        self.staging_folder.mark(_SWAP, _STAGED)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete an interrupted rewrite. A job must call this before writing to the table."""
        if self._is_being_swapped():
            self.replace_all(self.staging.read(), self.staging.last_batch())

    def replace_all(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with `rows` as its only batch. `rows` must not be read from the table's own directory."""
        super().replace_all(rows, batch_id)
        self.staging_folder.mark(_SWAP)

    def _is_being_swapped(self) -> bool:
        return self.staging_folder.text_of(_SWAP) == _STAGED

    def _readable_folder(self) -> Folder:
        return self.staging.folder if self._is_being_swapped() else self.folder


@dataclass(frozen=True)
class PartitionedTable(_Table, ABC):
    """A table that is updated by overwriting only the affected partitions."""

    rebalance: bool = True

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self._has_partitions(self.folder) and not self._is_being_swapped()

    def read(self) -> DataFrame:
        """Read all rows, preferring staged partitions while a swap is pending."""
        existing_df = self._rows_in(self.folder)
        if not self._is_being_swapped():
            return existing_df
        staged_df = self._rows_in(self._staging)
        return existing_df.where(
            ~partition_filter(staged_df, self.partition_by)
        ).unionByName(staged_df)

    @abstractmethod
    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to `rows`."""

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions affected by `rows`, for a job that is about to overwrite them."""
        self.finish_swap()
        if self.is_empty():
            return self.empty()
        return self.read().where(partition_filter(self.placed(rows), self.partition_by))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions affected by `rows`. If interrupted, readers see either the old or the new rows.

        An empty table has no data to protect, so it is written directly, without staging.
        """
        self.finish_swap()
        prepared_df = self._arranged(self.placed(rows))
        if self.is_empty():
            _overwrite(prepared_df, self.folder.path, self.partition_by, "dynamic")
            return
        _overwrite(prepared_df, self._staging.path, self.partition_by)
        self.folder.mark(_SWAP, _STAGED)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Overwrite existing partitions with the staged ones if a swap is pending."""
        if self._is_being_swapped():
            _overwrite(
                self._rows_in(self._staging),
                self.folder.path,
                self.partition_by,
                "dynamic",
            )
            self.folder.mark(_SWAP)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, which must not be read from this table."""
        _overwrite(
            self._arranged(self.placed(rows)),
            _safe_overwrite_path(self.folder),
            self.partition_by,
        )

    @property
    def _staging(self) -> Folder:
        return self.folder / "_staging/rows"

    def _is_being_swapped(self) -> bool:
        return self.folder.text_of(_SWAP) == _STAGED

    def _has_partitions(self, folder: Folder) -> bool:
        return bool(folder.find(f"{self.partition_by[0]}=*"))

    def _rows_in(self, folder: Folder) -> DataFrame:
        if not self._has_partitions(folder):
            return self.empty()
        return folder.spark.read.schema(self.schema).parquet(folder.path)
