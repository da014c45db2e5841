"""SparkSession defaults and shared scratch directories for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from billfold.sources.folders import Folder
from billfold.sources.storage import publish_table

# Settings for reading landed billing files. Jobs apply them temporarily unless the session already sets them.
READ_SETTINGS = {
    # By default Spark runs one listing task per directory and reads at most 32 files per task, regardless of size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": "256k",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SETTINGS = {
    **READ_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this encoding has row-group statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_scratch_parent: ContextVar[Folder | None] = ContextVar("scratch_parent", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for billfold jobs. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("billfold").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of default parallelism and shuffle partitions, for stages that must not be sized by bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out, and is then given a folder that lasts until it ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(
        Folder(spark, tempfile.gettempdir())
        .temporary_child(f"billfold-{uuid.uuid4().hex}")
        .path
    )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Allocate a directory under the shared root, deleted when its `scratch_scope` or the application exits."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    parent = _scratch_parent.get()
    return (
        parent / name
        if parent
        else Folder(spark, get_shared_root(spark)).temporary_child(name)
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the `with` block."""
    with Folder(spark, get_shared_root(spark)).passing_child(
        f"scope-{uuid.uuid4().hex}"
    ) as parent:
        token = _scratch_parent.set(parent)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` under the shared root and read them back.

    The result is computed once, however often it is reused, and survives executor loss.
    """
    return publish_table(rows, create_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in a `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
