"""Sessionize a stream of AWS line items into periods of continuous usage per resource.

Spark's session windows emit only after the watermark passes, but a late item must be able to merge two sessions
of any age. The stored sessions therefore serve as the state: new items are treated as additional intervals and
merged with any overlapping or adjacent sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from billfold.functions.dates import utc_date, week_start
from billfold.functions.money import TOTAL_TYPE, total_or_zero
from billfold.operators.ordered import OrderedGroups, max_agg
from billfold.operators.relations import union_all
from billfold.session import cached
from billfold.sources.folders import Folder
from billfold.sources.storage import BatchTable
from billfold.sources.zones import DEFAULT_ACCOUNT_BUCKETS
from billfold.streaming.arrivals import deduplicate_item_stream
from billfold.streaming.sinks import TOMBSTONE_COLUMN, LiveTable, start_stream

_RESOURCE_KEY = ["source_system", "resource_id"]


def resource_sessions(spark: SparkSession, folder: str) -> LiveTable:
    """Return the output table of `follow_resource_sessions`. Sessions are partitioned by the week they end."""
    columns = f"""
        source_system string, resource_id string, session_start timestamp, session_end timestamp,
        items bigint, cost {TOTAL_TYPE}
    """
    key = (*_RESOURCE_KEY, "session_end")
    sessions_dir = Folder(spark, folder) / "sessions"
    return LiveTable.declare(
        sessions_dir, columns, key, utc_date("session_end"), DEFAULT_ACCOUNT_BUCKETS
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each resource's overlapping or adjacent intervals into sessions with the same columns."""
    aggregations = (
        F.max("session_end").alias("session_end"),
        F.sum("items").alias("items"),
        total_or_zero("cost").alias("cost"),
    )
    by_start = intervals.groupBy(*_RESOURCE_KEY, "session_start").agg(*aggregations)
    is_new_session = isnull("running_until") | (
        col("session_start") > col("running_until")
    )
    return (
        OrderedGroups.of(by_start, _RESOURCE_KEY, ["session_start"], source=intervals)
        .look_back(running_until=max_agg(col("session_end")))
        .aggregate_runs(
            is_new_session, F.min("session_start").alias("session_start"), *aggregations
        )
    )


def follow_resource_sessions(
    aws_items: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain each resource's sessions and their cost under `folder`."""
    table = resource_sessions(aws_items.sparkSession, folder)
    staged_changes = BatchTable(
        Folder(aws_items.sparkSession, folder) / "changes", table.columns
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Reading the micro-batch also commits its ids to the state store, so it must be read on replay too.
            by_bucket = table.placed(batch_df).groupBy("account_bucket")
            min_week_by_bucket = dict(
                by_bucket.agg(week_start(utc_date(F.min("session_start")))).collect()
            )
            if not min_week_by_bucket:
                return
            # Adding items to sessions is not idempotent, so the changes are staged before they are
            # applied, and a replay reuses the staged changes.
            if staged_changes.batches() != [batch_id]:
                min_weeks = lit(
                    [
                        min_week_by_bucket.get(bucket)
                        for bucket in range(table.account_buckets)
                    ]
                )
                existing_sessions = table.current(
                    col("week") >= min_weeks[col("account_bucket")]
                )
                staged_changes.replace_all(
                    _compute_session_changes(existing_sessions, batch_df), batch_id
                )
        table.upsert(staged_changes.read())

    usage = aws_items.where(
        (col("line_type") == "Usage")
        & isnotnull("resource_id")
        & (col("usage_end") > col("usage_start"))
    )
    intervals = deduplicate_item_stream(
        usage, *_RESOURCE_KEY, "usage_start", "usage_end", "blended_cost"
    ).select(
        *_RESOURCE_KEY,
        col("usage_start").alias("session_start"),
        col("usage_end").alias("session_end"),
        lit(1).alias("items"),
        col("blended_cost").alias("cost"),
    )
    return start_stream(intervals, process_batch, f"{folder}/checkpoint", interval)


def _compute_session_changes(
    existing_sessions: DataFrame, new_intervals: DataFrame
) -> DataFrame:
    """Merge new intervals with existing sessions, returning merged sessions and tombstones for superseded ones."""
    earliest_starts = new_intervals.groupBy(_RESOURCE_KEY).agg(
        F.min("session_start").alias("first_new_start")
    )
    candidates = existing_sessions.join(earliest_starts, _RESOURCE_KEY).where(
        col("session_end") >= col("first_new_start")
    )
    merged = merge_intervals(union_all([candidates, new_intervals]))
    join_keys = [*_RESOURCE_KEY, "session_end"]
    return merged.join(candidates.select(join_keys), join_keys, "full").withColumn(
        TOMBSTONE_COLUMN, isnull("session_start")
    )
