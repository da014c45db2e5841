"""Landing file naming, and the executor-side functions that list, read and write landing files.

Files are stored at `<provider>/file_day=<yyyyMMdd>/account=<label>/delivered=<time>/<name>`. Labels and names are
percent-encoded. Any that would be too long for a file system is replaced by a hash alias, and its full value is stored
in the file `_names/full/<alias>`.
"""

import hashlib
import math
import re
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, count, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_csv,
    url_encode,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_FOLDER = "_names/full"
# Spark's directory name for an empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Even when every byte is escaped twice, a name of this length stays within the usual 255-character limit.
_MAX_NAME_BYTES = 48
_ALIAS_PREFIX = "sha256-"
# Spark skips names that start with a dot or underscore, and may infer a compression codec from a non-JSON suffix.
_RESERVED_CHAR_ESCAPES = {r"\.(?!json\z)|\A\.": "%2E", r"\A_": "%5F"}
# File names that Spark's readers skip, such as markers, checksums and temporary files.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 4 * 2**20


def shorten_label(label: str) -> str:
    """Return the label, or its SHA-256 alias if it is too long."""
    encoded = label.encode()
    return (
        label
        if len(encoded) <= _MAX_NAME_BYTES
        else _ALIAS_PREFIX + hashlib.sha256(encoded).hexdigest()
    )


def delivery_path(
    provider: str, file_day: str, account: str, delivered_at: datetime
) -> str:
    """Return a delivery's directory relative to the landing root. Naive datetimes are treated as UTC."""
    account_partition = (
        quote(quote(shorten_label(account), safe="")) or DEFAULT_PARTITION_NAME
    )
    return f"{provider}/file_day={file_day}/account={account_partition}/delivered={format_delivery_time(delivered_at)}"


def format_delivery_time(moment: datetime) -> str:
    """Format a delivery time for use in a directory name. Naive datetimes are treated as UTC."""
    return f"{moment.astimezone(UTC) if moment.tzinfo else moment:%Y%m%dT%H%M%S.%fZ}"


def shorten_name(name: Column) -> Column:
    """Return the name, or its SHA-256 alias if it is too long. Column equivalent of `shorten_label`."""
    alias = concat(lit(_ALIAS_PREFIX), sha2(name, 256))
    return when(octet_length(name) <= _MAX_NAME_BYTES, name).otherwise(alias)


def escape_name(name: Column) -> Column:
    """Shorten and percent-encode a name to make it plain ASCII and prevent path traversal."""
    spaces_escaped = replace(url_encode(shorten_name(name)), lit("+"), lit("%20"))
    return replace(spaces_escaped, lit("*"), lit("%2A"))


def file_path() -> Column:
    """Build each row's file path, relative to the landing root, from its landing columns."""
    name = escape_name(col("file_name"))
    for pattern, replacement in _RESERVED_CHAR_ESCAPES.items():
        name = regexp_replace(name, pattern, replacement)
    # Unlike `date_format`, this does not depend on the session time zone.
    timestamp = to_csv(
        struct("delivered_at"),
        {"timestampFormat": "yyyyMMdd'T'HHmmss.SSSSSSX", "timeZone": "UTC"},
    )
    partition_values = _encode_partition_value(
        col("file_day")
    ), _encode_partition_value(col("source_system"))
    return format_string(
        "%s/file_day=%s/account=%s/delivered=%s/%s",
        "provider",
        *partition_values,
        timestamp,
        name,
    )


def partition_folder(*columns: str) -> Column:
    """Build the partition path Spark's writer uses for these columns. Values must be digits or `escape_name` output."""

    def build_segment(column: str) -> Column:
        value = when(
            col(column) != "", replace(column, lit("%"), lit("%25"))
        ).otherwise(DEFAULT_PARTITION_NAME)
        return concat(lit(f"{column}="), value)

    return concat_ws("/", *map(build_segment, columns))


def file_system_type(root: str) -> str | None:
    """Return the Arrow file system type of a directory, or None if Arrow cannot access the directory."""
    try:
        file_system, base = _resolve(root)
        return (
            file_system.type_name
            if file_system.get_file_info(base).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def list_entries(
    root: str, depth: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (path, size) for the entries `depth` levels below each path, and for any files at shallower levels."""
    file_system, base = _resolve(root)
    start_entries = (
        entry
        for batch in batches
        for entry in file_system.get_file_info(_prefix_paths(base, batch["path"]))
    )
    entries = (
        entry
        for start_entry in start_entries
        for entry in _walk_directory(file_system, start_entry, depth)
    )
    for entry_batch in batched(entries, _BATCH_ENTRIES):
        paths = [entry.path.removeprefix(f"{base}/") for entry in entry_batch]
        yield pa.record_batch(
            {
                "path": paths,
                "size": pa.array([entry.size for entry in entry_batch], pa.int64()),
            }
        )


def list_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (path, size, modified) for the files at or below each path. Modification times are in nanoseconds."""
    file_system, base = _resolve(root)
    for files in list_entries(root, math.inf, batches):
        mtimes = [
            entry.mtime_ns
            for entry in file_system.get_file_info(_prefix_paths(base, files["path"]))
        ]
        yield files.append_column("modified", pa.array(mtimes, pa.int64()))


def read_files(
    root: str, by_line: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `path` and `size` with the file's `content`, as one row per file or one row per line.

    As in Spark's text reader, lines end at LF, CR or CRLF, and a leading byte-order mark is stripped from the first.
    """
    file_system, base = _resolve(root)

    def read_records(path: str) -> list[bytes]:
        with file_system.open_input_file(path) as file:
            content = file.read()
        return content.removeprefix(BOM_UTF8).splitlines() if by_line else [content]

    for batch in batches:
        _, chunk_starts = np.unique(
            np.cumsum(batch["size"].to_numpy()) // _BATCH_BYTES, return_index=True
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            files = batch[start:end]
            records = pa.array(
                [read_records(path) for path in _prefix_paths(base, files["path"])],
                pa.list_(pa.binary()),
            )
            rows = files.drop_columns(["path", "size"]).take(
                pc.list_parent_indices(records)
            )
            yield rows.append_column("content", records.flatten())


def write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write (path, content) rows and yield the file count. A row with a null path appends to the previous file.

    Each file is written to a temporary path and then renamed, so a failed or retried task never exposes a partial file.
    """
    file_system, base = _resolve(root)
    file_count = 0
    for path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        folder = f"{base}/{path.rpartition('/')[0]}"
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path) as file:
            for _, chunk in chunks:
                file.write(chunk)
        file_system.move(temp_path, f"{base}/{path}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def write_shards(
    root: str, lines_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted (folder, content) rows to files of at most `lines_per_file` rows (unlimited if not positive).

    File names are deterministic, so a retried task overwrites the output of the earlier attempt.
    """
    partition_id = TaskContext.get().partitionId()
    file_names = (
        f"part-{partition_id:05}-{shard_index:05}.json" for shard_index in count()
    )
    return write_files(
        root,
        _assign_shards(
            batches, lines_per_file if lines_per_file > 0 else sys.maxsize, file_names
        ),
    )


def move_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each directory from `path` to `target`, unless an earlier attempt did, and yield the directory count."""
    file_system, base = _resolve(root)
    for batch in batches:
        for path, target in zip(
            _prefix_paths(base, batch["path"]),
            _prefix_paths(base, batch["target"]),
            strict=True,
        ):
            if file_system.get_file_info(path).type == FileType.Directory:
                file_system.create_dir(target.rpartition("/")[0])
                file_system.move(path, target)
        yield pa.record_batch({"folders": [len(batch)]})


def _resolve(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", root))


def _prefix_paths(base: str, paths: pa.Array) -> list[str]:
    return [f"{base}/{path}" for path in paths.to_pylist()]


def _walk_directory(
    file_system: FileSystem, entry: FileInfo, depth: float
) -> Iterator[FileInfo]:
    if entry.type == FileType.Directory and depth:
        for child in file_system.get_file_info(
            FileSelector(entry.path, allow_not_found=True)
        ):
            if not _HIDDEN_FILE_PATTERN.fullmatch(child.base_name):
                yield from _walk_directory(file_system, child, depth - 1)
    elif entry.type != FileType.NotFound:
        yield entry


def _assign_shards(
    batches: Iterator[pa.RecordBatch], max_rows: int, file_names: Iterator[str]
) -> Iterator[pa.RecordBatch]:
    """Assign file paths for `write_files`, starting a new file for each folder and after every `max_rows` rows in it."""
    current_folder, row_count = None, 0
    for batch in batches:
        paths = [None] * len(batch)
        runs = pc.run_end_encode(batch["folder"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for folder, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            if folder != current_folder:
                current_folder, row_count = folder, 0
            remaining_capacity = -row_count % max_rows
            for row_index in range(start + remaining_capacity, end, max_rows):
                paths[row_index] = f"{folder}/{next(file_names)}"
            row_count += end - start
        yield pa.record_batch(
            {"path": pa.array(paths, pa.string()), "content": batch["content"]}
        )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (path, content) for each file in each batch, with its rows as a single slice of the batch's data buffer."""
    path = None
    for batch in batches:
        content = batch["content"].cast(pa.large_binary())
        _, offsets, data = content.buffers()
        offsets = np.frombuffer(offsets, np.int64)[content.offset :]
        file_starts = pc.indices_nonzero(batch["path"].is_valid()).to_pylist()
        for start, end in pairwise(sorted({0, *file_starts, len(batch)})):
            path = batch["path"][start].as_py() or path
            yield path, data[offsets[start] : offsets[end]]


def _encode_partition_value(name: Column) -> Column:
    """Double-encode a partition value. Spark decodes it once, as ASCII only; the landing reader decodes it again."""
    return when(name == "", DEFAULT_PARTITION_NAME).otherwise(
        replace(escape_name(name), lit("%"), lit("%25"))
    )
