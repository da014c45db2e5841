"""Landing zone sources for fetched billing data awaiting ingestion.

All implementations return the same schema, with one row per AWS response page or GCP export line:

- `provider`, `source_system` and `delivered_at` identify the delivery and are shared by all its pages or shards.
- `file_day` is the file's partition date (yyyyMMdd), and `file_name` identifies the file within its delivery.
- `record_id` is unique within a provider, and `payload` is the raw fetched text.
"""

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    date_sub,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    row_number,
    substring,
    substring_index,
    to_timestamp,
    try_url_decode,
    when,
    xxhash64,
)

from billfold.domain import AWS, GCP, PROVIDERS
from billfold.functions.dates import utc_date
from billfold.functions.json_text import is_blank
from billfold.operators.fetches import looks_like_array, explode_fetches
from billfold.operators.relations import broadcast_if_small, union_all
from billfold.session import (
    READ_SETTINGS,
    borrowed_settings,
    materialize,
    scratch_scope,
    get_parallelism,
)
from billfold.sources import layout
from billfold.sources.folders import Folder
from billfold.sources.storage import empty_dataframe
from billfold.sources.tables import (
    AWS_COST_REPORTS,
    GCP_EXPORT_LINES,
    MICRO_BATCH_BYTES,
    stream_options,
)

_FILE_ROW_SCHEMA = """
    provider string, source_system string, delivered_at timestamp, file_day string, file_name string, payload string
"""
_PATH_KEY = ("provider", "file_day", "source_system", "delivered_at", "file_name")
_NAMED_COLUMNS = ("source_system", "file_name")
_PARTITION_SCHEMA = "file_day string, account string, delivered string"
_FORMATS = {
    AWS: (
        "binaryFile",
        f"path string, modificationTime timestamp, length bigint, content binary, {_PARTITION_SCHEMA}",
    ),
    GCP: ("text", f"content string, {_PARTITION_SCHEMA}"),
}
_PARTITION_PATH_PATTERN = (
    "/file_day=([^/]*)/account=([^/]*)/delivered=([^/]*)/(?:[^/=]*/)*([^/]*)$"
)
_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"
_ENTRY_SCHEMA = "path string, size bigint"
# Larger or compressed GCP files are read with Spark's text reader, which splits or decompresses them.
_WHOLE_FILE_BYTES = 16 * 2**20
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
# Target bytes per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 16 * 2**10
_LISTS_PER_MICRO_BATCH = 16
_EXPORTS_FOLDER = "_exports"
_STAGED_MARKER = "_STAGED"
# Object stores do not support directory renames.
_RENAMING_FILE_SYSTEMS = ("local", "hdfs")
# On a local file system, Hadoop would otherwise write a checksum file per shard, doubling the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Spark's default of 10,000 rows per batch would allocate several large buffers in the JVM and in Python.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}

# A GCP export shard name consists of the date, a 12-digit shard number and the file extension.
SHARD_NAME_FORMAT = "%s%012d.json"
_SHARD_NAME_PATTERN = r"\A\d{8}(\d{12})\.json\z"


class Landing(Protocol):
    """A source of landed deliveries."""

    def read(self, provider: str, run_date: date | None = None) -> DataFrame:
        """Read a provider's deliveries, optionally filtered to one run date."""
        ...


def read_deliveries(
    landing: Landing, providers: Sequence[str] = PROVIDERS, run_date: date | None = None
) -> DataFrame:
    """Union the deliveries of the given providers into one DataFrame."""
    return union_all(landing.read(provider, run_date) for provider in providers)


def filter_by_provider(deliveries: DataFrame, provider: str) -> DataFrame:
    """Return the rows for the given provider."""
    return deliveries.where(col("provider") == provider)


def file_day_for_run(provider: str, run_date: date) -> str:
    """Return the `file_day` partition for a run: the run date for AWS responses, the day before for GCP exports."""
    return f"{run_date - timedelta(1) if provider == GCP else run_date:%Y%m%d}"


def format_file_day(day: Column) -> Column:
    """Format a date column as a yyyyMMdd string."""
    return date_format(day, "yyyyMMdd")


def read_export_shards(landing: Landing, run_date: date) -> DataFrame:
    """Read the non-blank lines of a run date's GCP export shards, with their shard numbers."""
    shard = regexp_extract("file_name", _SHARD_NAME_PATTERN, 1).try_cast("bigint")
    lines = landing.read(GCP, run_date).where(
        shard.isNotNull() & ~is_blank(col("payload"))
    )
    return lines.select(
        "source_system", "file_name", shard.alias("shard"), "delivered_at", "payload"
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing zone of files under `<root>/<provider>/file_day=<yyyyMMdd>/account=<label>/delivered=<time>/`.

    The delivery time comes from the partition path, not file metadata, so a delivery's shards never supersede
    each other. An AWS file is one response page and is read whole. A GCP file is read by line and split across tasks.
    """

    spark: SparkSession
    root: str

    def delivery_dir(
        self, provider: str, run_date: date, account: str, delivered_at: datetime
    ) -> str:
        """Return the directory a fetcher should write a delivery to, registering an account alias if needed."""
        if (alias := layout.shorten_label(account)) != account and not (
            self._names / alias
        ).exists():
            self._names.mark(alias, account)
        return f"{self.root}/{layout.delivery_path(provider, file_day_for_run(provider, run_date), account, delivered_at)}"

    def read(self, provider: str, run_date: date | None = None) -> DataFrame:
        """Read landed files. If `run_date` is given, other date partitions are pruned without being listed.

        Spark's readers keep every file status on the driver, which is acceptable for one day. Full reads list
        files on the executors instead, unless the file system is only accessible through Spark.
        """
        if run_date is None and self.is_open_to_tasks():
            df = self.read_paths(self._account_folders(provider), provider)
        else:
            df = self._scanned_rows(provider, run_date)
        return self.with_full_names(df).withColumn(
            "record_id", monotonically_increasing_id()
        )

    def is_open_to_tasks(self) -> bool:
        """Return whether tasks can list and open files directly, as `read_paths` and `stream_paths` require."""
        return layout.file_system_type(self._uri) is not None

    def list_files(self, provider: str, paths: DataFrame | None = None) -> DataFrame:
        """List a provider's files with their parsed path columns, `path`, `size` and `modified` time.

        No file is opened. If `paths` (a micro-batch from `stream_paths`) is given, only its files are listed.
        """
        root_paths = (
            self._account_folders(provider)
            if paths is None
            else filter_by_provider(paths, provider)
        )
        repartitioned = root_paths.select("path").repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        files = repartitioned.mapInArrow(
            partial(layout.list_files, self._uri), f"{_ENTRY_SCHEMA}, modified bigint"
        )
        return self.with_full_names(
            files.select(
                lit(provider).alias("provider"), *_parse_path_columns(col("path")), "*"
            )
        )

    def read_paths(self, paths: DataFrame, provider: str) -> DataFrame:
        """Read the files currently at or under each `path`, without adding `record_id` or resolving aliases."""
        return self.read_files(materialize(self._entries(paths)), provider)

    def read_files(self, files: DataFrame, provider: str) -> DataFrame:
        """Read files like `read_paths`, given a fresh, materialized listing of their `path` and `size`."""
        if provider == AWS:
            is_empty = col("size") == 0
            # The redundant payload filter lets the optimizer answer queries for empty pages from the listing alone.
            pages = self._opened(files.where(~is_empty), AWS).where(
                col("payload") != ""
            )
            return pages.union(
                files.where(is_empty).select(
                    lit(AWS), *_parse_path_columns(col("path")), lit("")
                )
            )
        needs_scan = (col("size") > _WHOLE_FILE_BYTES) | col("path").rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        lines = self._opened(files.where(~needs_scan), GCP)
        scan_paths = [
            f"{self.root}/{_escape_glob(file.path)}"
            for file in files.where(needs_scan).collect()
        ]
        if not scan_paths:
            return lines
        with borrowed_settings(self.spark, READ_SETTINGS):
            scanned = self.spark.read.load(
                scan_paths, *_FORMATS[GCP], basePath=f"{self.root}/{GCP}"
            )
        return lines.union(_files_to_deliveries(scanned, GCP))

    def stream_paths(
        self, provider: str, manifest_root: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the (provider, path) of each file landed so far. Pass micro-batches to `read_paths`.

        Each call records new files in manifests under `manifest_root`, and the stream reads those manifests.
        The driver therefore tracks only a few manifests per call, regardless of how many files they list.
        """
        manifest_dir = Folder(self.spark, manifest_root) / provider
        manifest_dir.create()
        known_files = self.spark.read.schema(_ENTRY_SCHEMA).parquet(manifest_dir.path)
        with scratch_scope(self.spark):
            landed_files = self._entries(self._account_folders(provider))
            new_files = materialize(
                landed_files.join(known_files.hint("merge"), "path", "anti")
            )
            num_files, total_bytes = new_files.agg(count("*"), F.sum("size")).first()
            batch_size = 1 if max_files else _LISTS_PER_MICRO_BATCH
            if num_files:
                batches = (
                    math.ceil(num_files / max_files)
                    if max_files
                    else total_bytes // MICRO_BATCH_BYTES + 1
                )
                writer = new_files.repartition(batches * batch_size).write.option(
                    "maxRecordsPerFile", max_files or 0
                )
                writer.parquet(manifest_dir.path, "append")
        reader = self.spark.readStream.schema(_ENTRY_SCHEMA).options(
            **stream_options(batch_size)
        )
        return reader.parquet(manifest_dir.path).select(
            lit(provider).alias("provider"), "path"
        )

    def empty_pages(self) -> DataFrame:
        """Return a row for each zero-byte AWS file, which `stream` skips. Aliases are not resolved."""
        return _empty_file_rows(self._scan(AWS))

    def stream(self, provider: str, max_files: int | None = None) -> DataFrame:
        """Read a provider's directory as a stream, without `record_id`. No file spans two micro-batches.

        Pass each micro-batch through `with_full_names`.
        """
        provider_dir = Folder(self.spark, self.root) / provider
        provider_dir.create()
        reader = self.spark.readStream.options(**stream_options(max_files))
        return _files_to_deliveries(
            reader.load(provider_dir.path, *_FORMATS[provider]), provider
        )

    def with_full_names(self, df: DataFrame) -> DataFrame:
        """Resolve aliases to the full account labels and file names."""
        if alias_count := len(self._names.find("[!_.]*")):
            files = self.spark.read.load(self._names.path, "binaryFile")
            lookup = files.select(
                "_metadata.file_name", col("content").cast("string")
            ).toDF("alias", "full_name")
            for column in _NAMED_COLUMNS:
                joined = df.join(
                    broadcast_if_small(lookup, alias_count),
                    col(column) == col("alias"),
                    "left",
                )
                df = joined.withColumn(column, coalesce("full_name", column)).drop(
                    *lookup.columns
                )
        return df

    def put(self, deliveries: DataFrame) -> None:
        """Write rows in the landing schema to the files they represent.

        Tasks write the files directly, because Spark's text writer would generate its own file names and
        append a newline to every AWS page.
        """
        # Partition by hash: with the raw key, a constant column such as the provider would cause a second shuffle.
        hashed = deliveries.withColumn("path_hash", xxhash64(*_PATH_KEY))
        files = hashed.repartition(get_parallelism(self.spark), "path_hash")
        is_first = (
            row_number().over(
                Window.partitionBy("path_hash", *_PATH_KEY).orderBy("provider")
            )
            == 1
        )
        newline = when(col("provider") == GCP, "\n")
        # Start GCP files with a blank line so the reader does not strip a byte-order mark from the first payload.
        content = concat_ws("", when(col("is_first"), newline), "payload", newline)
        chunks = files.withColumn("is_first", is_first).select(
            when(col("is_first"), layout.file_path()), content
        )
        self._put_names(deliveries, *_NAMED_COLUMNS)
        self._write(chunks)

    def put_export(
        self, lines: DataFrame, delivered_at: datetime, lines_per_file: int
    ) -> None:
        """Write rows of (source_system, file_day, payload) as one GCP delivery per account.

        File names depend on the tasks, so the export is skipped if it already completed for this delivery time.
        Files are fully staged and then moved into place by tasks, since Spark would overwrite the partitions
        serially on the driver. An export interrupted after staging resumes with the remaining directories.
        """
        exports = Folder(self.spark, self.root) / _EXPORTS_FOLDER
        timestamp = layout.format_delivery_time(delivered_at)
        if (exports / timestamp).exists():
            return
        exports.create()
        self._put_names(lines, "source_system")
        account = layout.escape_name(col("source_system")).alias("account")
        # Rebalance to write a low-volume day as one file and split a skewed day across as many tasks as needed.
        df = lines.hint("rebalance", "file_day", "source_system").select(
            "payload", "file_day", account
        )
        if (fs_type := layout.file_system_type(self._uri)) in _RENAMING_FILE_SYSTEMS:
            if markers := exports.find(f"staged/{timestamp}*/{_STAGED_MARKER}"):
                staging_dir = markers[0].removesuffix(f"/{_STAGED_MARKER}")
            else:
                # Stage each attempt in its own directory so partial output is never published.
                staging_dir = f"staged/{timestamp}-{uuid.uuid4().hex}"
                _write_shards(
                    df,
                    (exports / staging_dir).path,
                    "static",
                    lines_per_file,
                    direct=fs_type == "local",
                )
                (exports / staging_dir).mark(_STAGED_MARKER)
            self._deliver(f"{_EXPORTS_FOLDER}/{staging_dir}", timestamp)
        else:
            _write_shards(
                df.withColumn("delivered", lit(timestamp)),
                f"{self.root}/{GCP}",
                "dynamic",
                lines_per_file,
            )
        exports.mark(timestamp)

    @property
    def _names(self) -> Folder:
        return Folder(self.spark, self.root) / layout.NAMES_FOLDER

    @property
    def _uri(self) -> str:
        return Folder(self.spark, self.root).uri()

    def _account_folders(self, base_dir: str) -> DataFrame:
        """List the day/account partition directories under `base_dir`. The driver lists only the day level."""
        day_paths = [
            f"{base_dir}/{day}"
            for day in (Folder(self.spark, self.root) / base_dir).find("file_day=*")
        ]
        if not day_paths:
            return empty_dataframe(self.spark, _ENTRY_SCHEMA)
        return self._entries(
            self.spark.createDataFrame(pa.table({"path": day_paths})), depth=1
        )

    def _entries(self, paths: DataFrame, depth: float = math.inf) -> DataFrame:
        repartitioned = paths.select("path").repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return repartitioned.mapInArrow(
            partial(layout.list_entries, self._uri, depth), _ENTRY_SCHEMA
        )

    def _opened(self, files: DataFrame, provider: str) -> DataFrame:
        """Read the listed files into delivery rows. Each file is read whole by a single task."""
        cost_bytes = files.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0]
        if not cost_bytes:
            return empty_dataframe(files.sparkSession, _FILE_ROW_SCHEMA)
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / _TASK_BYTES),
        )
        file_metadata = files.repartition(num_tasks, "path").select(
            *_parse_path_columns(col("path")), "path", "size"
        )
        schema = (
            file_metadata.drop("path", "size")
            .withColumn("content", lit(None).cast("binary"))
            .schema
        )
        df = file_metadata.mapInArrow(
            partial(layout.read_files, self._uri, provider == GCP), schema
        )
        payload = col("content").cast("string").alias("payload")
        return df.select(lit(provider).alias("provider"), "*", payload).drop("content")

    def _scanned_rows(self, provider: str, run_date: date | None) -> DataFrame:
        files = self._scan(provider, run_date)
        dfs = [empty_dataframe(self.spark, _FILE_ROW_SCHEMA)]
        # Spark cannot discover the partition columns when there are no files.
        if not files.select("content").isEmpty():
            dfs.append(_files_to_deliveries(files, provider))
        if provider == AWS:
            # The redundant payload filter lets the optimizer skip the scan when querying for empty pages.
            dfs = [
                *(df.where(col("payload") != "") for df in dfs),
                _empty_file_rows(files),
            ]
        return union_all(dfs)

    def _scan(self, provider: str, run_date: date | None = None) -> DataFrame:
        base_dir = Folder(self.spark, self.root) / provider
        scan_dir = (
            base_dir
            if run_date is None
            else base_dir / f"file_day={file_day_for_run(provider, run_date)}"
        )
        file_format, schema = _FORMATS[provider]
        if not scan_dir.exists():
            return empty_dataframe(self.spark, schema)
        with borrowed_settings(self.spark, READ_SETTINGS):
            return self.spark.read.load(
                scan_dir.path, file_format, schema, basePath=base_dir.path
            )

    def _deliver(self, staging_dir: str, timestamp: str) -> None:
        """Move each staged day/account directory to its GCP delivery partition for `timestamp`."""
        day_and_account = substring_index("path", "/", -2)
        target = concat_ws(
            "/", lit(GCP), day_and_account, lit(f"delivered={timestamp}")
        )
        moves = self._account_folders(staging_dir).repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        moved = moves.withColumn("target", target).mapInArrow(
            partial(layout.move_folders, self._uri), "folders bigint"
        )
        moved.write.format("noop").mode("append").save()

    def _put_names(self, df: DataFrame, *columns: str) -> None:
        names = df.select(explode(array(*columns)).alias("name"))
        name = col("name")
        alias = layout.shorten_name(col("name"))
        path = concat(lit(f"{layout.NAMES_FOLDER}/"), alias)
        self._write(names.where(alias != name).distinct().select(path, name))

    def _write(self, chunks: DataFrame) -> None:
        write_fn = partial(layout.write_files, self._uri)
        binary_chunks = chunks.toDF("path", "content").withColumn(
            "content", col("content").cast("binary")
        )
        binary_chunks.mapInArrow(write_fn, "files bigint").write.format("noop").mode(
            "append"
        ).save()


@dataclass(frozen=True)
class LandingTables:
    """A landing zone backed by the `aws_cost_reports` and `gcp_export_lines` tables."""

    spark: SparkSession
    data_dir: str

    def read(self, provider: str, run_date: date | None = None) -> DataFrame:
        """Read a provider's table, filtering the scan by `run_date` if given."""
        return self._pages(run_date) if provider == AWS else self._lines(run_date)

    def _pages(self, run_date: date | None) -> DataFrame:
        df = AWS_COST_REPORTS.read(self.spark, self.data_dir)
        if run_date is not None:
            df = df.where(col("run_date") == lit(run_date))
        file_name = concat("report_id", lit(".json"))
        return _to_deliveries(
            df, AWS, format_file_day(col("run_date")), file_name, col("report_id")
        )

    def _lines(self, run_date: date | None) -> DataFrame:
        df = GCP_EXPORT_LINES.read(self.spark, self.data_dir)
        if run_date is not None:
            df = df.where(col("file_name").startswith(file_day_for_run(GCP, run_date)))
        return _to_deliveries(
            df, GCP, substring("file_name", 1, 8), col("file_name"), col("line_id")
        )


@dataclass(frozen=True)
class RawTableLanding:
    """A `Landing` adapter for loading a raw table with one row per fetch into the zones.

    Array payloads are treated as GCP files and all others as AWS responses. `updated_at` is the delivery time.
    """

    fetches: DataFrame

    def read(self, provider: str, run_date: date | None = None) -> DataFrame:
        """Read a provider's fetches. A fetch's run date is the UTC date of its delivery time."""
        is_export = looks_like_array(col("payload"))
        df = self.fetches.where(is_export if provider == GCP else ~is_export)
        if run_date is not None:
            df = df.where(utc_date("updated_at") == lit(run_date))
        df = explode_fetches(df).withColumnRenamed("updated_at", "delivered_at")
        file_day = format_file_day(
            date_sub(utc_date("delivered_at"), int(provider == GCP))
        )
        file_name = concat(lit("fetch-"), "raw_id")
        return _to_deliveries(
            df, provider, file_day, file_name, monotonically_increasing_id()
        )


def _to_deliveries(
    df: DataFrame, provider: str, file_day: Column, file_name: Column, record_id: Column
) -> DataFrame:
    return df.select(
        lit(provider).alias("provider"),
        "source_system",
        "delivered_at",
        file_day.alias("file_day"),
        file_name.alias("file_name"),
        "payload",
        record_id.alias("record_id"),
    )


def _write_shards(
    df: DataFrame,
    path: str,
    overwrite_mode: str,
    lines_per_file: int,
    direct: bool = False,
) -> None:
    """Write each `payload` as a line of text, partitioned by the remaining columns.

    With `direct`, intended for a new directory on a local file system, tasks write the files directly. Without
    Hadoop's native library, Spark's writer spawns a `chmod` process for every local file and directory.
    """
    partition_cols = df.columns[1:]
    # Write cost scales with file count, so prevent AQE from coalescing partitions by byte size.
    with borrowed_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        if direct:
            # Also sort by payload so file contents are deterministic across task retries.
            lines = df.sortWithinPartitions(*partition_cols, "payload").select(
                layout.partition_folder(*partition_cols).alias("folder"),
                concat_ws("", "payload", lit("\n")).cast("binary").alias("content"),
            )
            write_fn = partial(
                layout.write_shards, Folder(df.sparkSession, path).uri(), lines_per_file
            )
            with borrowed_settings(df.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
                lines.mapInArrow(write_fn, "files bigint").write.format("noop").mode(
                    "append"
                ).save()
        else:
            writer = (
                df.write.mode("overwrite")
                .partitionBy(*partition_cols)
                .options(**_NO_CHECKSUM_OPTIONS)
            )
            writer.options(
                partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=lines_per_file
            ).text(path)


def _files_to_deliveries(files: DataFrame, provider: str) -> DataFrame:
    return files.select(
        lit(provider).alias("provider"),
        _unescape_name(col("account")).alias("source_system"),
        to_timestamp("delivered", _TIMESTAMP_FORMAT).alias("delivered_at"),
        _unescape_name(col("file_day")).alias("file_day"),
        # Decode twice: Spark takes the file name from a URI, which adds a second layer of percent-encoding.
        _unescape_name(_url_decode(col("_metadata.file_name"))).alias("file_name"),
        col("content").cast("string").alias("payload"),
    )


def _parse_path_columns(path: Column) -> list[Column]:
    """Parse `source_system`, `delivered_at`, `file_day` and `file_name` from a file path."""
    file_day, account, delivered = (
        nullif(
            _unescape_name(regexp_extract(path, _PARTITION_PATH_PATTERN, group)),
            lit(layout.DEFAULT_PARTITION_NAME),
        )
        for group in (1, 2, 3)
    )
    return [
        _unescape_name(account).alias("source_system"),
        to_timestamp(delivered, _TIMESTAMP_FORMAT).alias("delivered_at"),
        _unescape_name(file_day).alias("file_day"),
        _unescape_name(regexp_extract(path, _PARTITION_PATH_PATTERN, 4)).alias(
            "file_name"
        ),
    ]


def _empty_file_rows(files: DataFrame) -> DataFrame:
    """Return a row for each zero-byte input file that the scan skips, without opening any files."""
    paths = files.inputFiles()
    if not paths:
        return empty_dataframe(files.sparkSession, _FILE_ROW_SCHEMA)
    listed_files = files.sparkSession.createDataFrame(pa.table({"file_path": paths}))
    scanned_files = broadcast_if_small(files.select("_metadata.file_path"), len(paths))
    relative_path = regexp_extract("file_path", _PARTITION_PATH_PATTERN, 0).alias(
        "place"
    )
    empty_files = listed_files.select(relative_path).join(
        scanned_files.select(relative_path), "place", "anti"
    )
    path_cols = _parse_path_columns(_url_decode(col("place")))
    return empty_files.select(
        lit(AWS).alias("provider"), *path_cols, lit("").alias("payload")
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _unescape_name(name: Column) -> Column:
    """Decode a percent-encoded name, leaving unencoded names unchanged."""
    return coalesce(_url_decode(name), name, lit(""))
