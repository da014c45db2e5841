"""The three steps of every load: append to raw, conform and merge.

The steps exchange data only through the zones, and each determines its pending work from their state.
Any step can therefore be interrupted and rerun, and the cost of a run scales with its new input.

Every batch records the scope of the job that wrote it. A job completes all pending work for its own accounts,
regardless of which job started it, and leaves other accounts unchanged.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from billfold.domain import AWS, CLEAN_KEY, DELIVERY_KEY, FILE_KEY, GCP, GcpMode
from billfold.functions.dates import month_start, utc_date
from billfold.functions.json_text import is_blank
from billfold.operators import aws, gcp
from billfold.operators.relations import broadcast_if_small, join_null_safe, union_all
from billfold.operators.upsert import upsert
from billfold.operators.validation import filter_rejected, filter_valid
from billfold.operators.versions import TIE_BREAK, filter_keyed_versions
from billfold.plans.scope import Scope
from billfold.session import borrowed_settings, materialize
from billfold.sources.landing import filter_by_provider
from billfold.sources.storage import BatchTable
from billfold.sources.zones import ADOPTED_BATCH, Zones, with_audit_timestamps

# Marks a raw batch that has been conformed for all of its accounts.
CONFORMED_MARKER = "_CONFORMED"

_ACCOUNT_DAY_KEY = ["source_system", "start_date"]
# Spark config overrides for the stages that process every payload.
_PAYLOAD_SETTINGS = {
    # A task keeps one writer open per month, and falls back to sorting by month only above this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # JSON compresses heavily in Parquet. The default split size would produce a few long tasks and leave cores idle.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def filter_new_files(deliveries: DataFrame, zones: Zones) -> DataFrame:
    """Return the rows of files that have not been processed yet, excluding blank GCP lines.

    Zone reads are pruned to the incoming delivery months. `deliveries` must contain all rows of each file.
    """
    df = deliveries.where((col("provider") == AWS) | ~is_blank(col("payload")))
    df = df.withColumn("delivery_month", month_start(utc_date("delivered_at")))
    reject_tables = [
        table
        for table in (zones.quarantine.empty_files, zones.set_aside)
        if table.batches()
    ]
    if not reject_tables and not zones.raw.batches():
        return df
    incoming = materialize(
        df.groupBy(*FILE_KEY, "delivery_month").agg(
            F.max(col("payload") != "").alias("filled")
        )
    )
    months = dict(incoming.groupBy("delivery_month").agg(F.max("filled")).collect())
    # A stream resubmits all empty files repeatedly, which must not trigger a scan of their raw zone partitions.
    records = [
        zones.raw.read_where(
            "delivery_month", [month for month, has_data in months.items() if has_data]
        )
    ]
    records += [table.read_where("delivery_month", months) for table in reject_tables]
    known = union_all(files.select(*FILE_KEY) for files in records)
    joined = join_null_safe(
        incoming, known.distinct().withColumn("is_known", lit(True)), FILE_KEY, "left"
    )
    incoming_count, known_count = joined.agg(count("*"), count("is_known")).first()
    new_count = incoming_count - known_count
    if not new_count or not known_count:
        return df if new_count else df.limit(0)
    # Join against the smaller file list, so payloads are shuffled only if both lists are too large to broadcast.
    predicate, how = (
        (isnull("is_known"), "semi")
        if new_count < known_count
        else (col("is_known"), "anti")
    )
    files = broadcast_if_small(
        materialize(joined.where(predicate).select(*FILE_KEY)),
        min(new_count, known_count),
    )
    return join_null_safe(df, files, FILE_KEY, how)


def append_to_raw(
    new_rows: DataFrame, zones: Zones, run_time: datetime, scope: Scope
) -> None:
    """Append the payloads of new files to the raw zone as is, without a shuffle. Quarantine empty AWS files."""
    df = new_rows.drop("record_id")
    is_empty = col("payload") == ""
    if zones.raw.batches() and df.isEmpty():
        return
    if AWS in scope.providers:
        reject_columns = {"reason": lit("bad_payload"), "rejects": lit(1)}
        zones.quarantine.empty_files.append(
            filter_by_provider(df, AWS).where(is_empty).withColumns(reject_columns)
        )
    metadata = {"last_conform_batch": zones.conform.last_batch(), **scope.as_note()}
    with borrowed_settings(df.sparkSession, _PAYLOAD_SETTINGS):
        zones.raw.write(
            with_audit_timestamps(df.where(~is_empty), run_time),
            _next_batch_id(zones.raw),
            metadata,
        )


def conform(zones: Zones, run_time: datetime, mode: GcpMode, scope: Scope) -> None:
    """Append a conform batch for each raw batch that has rows in `scope` which no job has conformed yet."""
    for raw_batch in zones.raw.batches(without_mark=CONFORMED_MARKER):
        raw_scope = Scope.from_note(zones.raw.note(raw_batch))
        conformed_scopes = get_conformed_scopes(zones, raw_batch)
        if scope.overlaps(raw_scope, outside=conformed_scopes):
            raw = zones.raw.read([raw_batch]).where(scope.has_row())
            for conformed_scope in conformed_scopes:
                raw = raw.where(~conformed_scope.has_row())
            providers = [
                name
                for name in scope.providers
                if zones.raw.has_partition("provider", name, [raw_batch])
            ]
            metadata = {
                "raw_batch": raw_batch,
                **(raw_scope if raw_scope.is_within(scope) else scope).as_note(),
            }
            write_batch = partial(BatchTable.write, note=metadata)
            derive_daily_costs(
                raw,
                providers,
                zones,
                _next_batch_id(zones.conform),
                run_time,
                mode,
                write_batch,
            )
        if raw_scope.is_within(scope, *conformed_scopes):
            zones.raw.mark(raw_batch, CONFORMED_MARKER)


def get_conformed_scopes(zones: Zones, raw_batch: int) -> list[Scope]:
    """Return the scopes for which a raw batch has been conformed."""
    metadata = map(
        zones.conform.note,
        zones.conform.batches(after=zones.raw.note(raw_batch)["last_conform_batch"]),
    )
    return [
        Scope.from_note(entry)
        for entry in metadata
        if entry.get("raw_batch") == raw_batch
    ]


def derive_daily_costs(
    raw: DataFrame,
    providers: Sequence[str],
    zones: Zones,
    batch: int,
    run_time: datetime,
    mode: GcpMode,
    write_batch: Callable[[BatchTable, DataFrame, int], None],
) -> None:
    """Parse raw rows, then use `write_batch` to write daily costs to conform and rejected records to quarantine.

    Each payload is parsed once. AWS groups are already at daily grain. A GCP day's hourly lines span
    multiple files, so each affected day is re-aggregated from all its lines, including earlier batches.
    """
    raw = raw.select(*DELIVERY_KEY, col("id").alias("record_id"), "payload")
    versions = [zones.conform.empty()]
    rejects = [zones.quarantine.empty()]
    if AWS in providers:
        with borrowed_settings(raw.sparkSession, _PAYLOAD_SETTINGS):
            groups = materialize(aws.parse_pages(filter_by_provider(raw, AWS)))
        rejects.append(filter_rejected(groups))
        versions.append(
            filter_valid(groups).withColumnRenamed("delivered_at", "version_at")
        )
    if GCP in providers:
        lines = gcp.parse_lines(filter_by_provider(raw, GCP))
        usage_date = when(isnull("reason"), utc_date("usage_start"))
        with borrowed_settings(raw.sparkSession, _PAYLOAD_SETTINGS):
            write_batch(
                zones.gcp_lines,
                with_month(lines.withColumn("start_date", usage_date)),
                batch,
            )
        lines = zones.gcp_lines.read([batch])
        rejects.append(filter_rejected(lines.where(isnull("month"))))
        costs = gcp.compute_daily_costs(
            filter_valid(_with_history(lines, zones.gcp_lines, [batch], lit(True))),
            mode,
        )
        versions.append(
            costs.withColumns({"provider": lit(GCP), "revision": lit(batch)})
        )
    elif batch in zones.gcp_lines.batches():
        # Clear lines that an interrupted job left under this batch ID, or its rerun would double-count them.
        write_batch(zones.gcp_lines, zones.gcp_lines.empty(), batch)
    write_batch(zones.quarantine, union_all(rejects), batch)
    zones.lock.confirm()
    # Write the conform batch last: its commit tells the next run that this step is complete.
    write_batch(
        zones.conform,
        with_audit_timestamps(with_month(union_all(versions)), run_time),
        batch,
    )


def merge(
    zones: Zones,
    run_time: datetime,
    scope: Scope,
    *,
    drop_replaced_gcp_keys: bool = False,
    by_provider: bool = False
) -> None:
    """Upsert the days in `scope` affected by unmerged conform batches into the clean zone.

    All AWS versions of an affected day are ranked, so a late-arriving old delivery cannot overwrite newer data. A key
    missing from newer deliveries keeps its amount, unless it is a GCP key and `drop_replaced_gcp_keys` is set.
    With `by_provider`, a day counts as affected only for the providers that have new versions of it.
    """
    pending = find_unmerged_batches(zones, scope)
    if not pending:
        return
    new_versions = filter_keyed_versions(
        zones.conform.read(pending).where(scope.has_row())
    )
    existing = zones.clean.read_partitions_of(new_versions)
    may_supersede = (col("provider") == AWS) | (col("revision") > pending[0])
    day_key = ["provider", *_ACCOUNT_DAY_KEY] if by_provider else _ACCOUNT_DAY_KEY
    candidates = _with_history(
        new_versions, zones.conform, pending, may_supersede, day_key
    )
    merged = upsert(existing, deduplicate_versions(candidates), run_time)
    if drop_replaced_gcp_keys:
        merged = _drop_superseded_keys(merged, candidates)
    zones.clean.replace_partitions(merged)
    mark_merged(zones, pending, scope)


def find_unmerged_batches(zones: Zones, scope: Scope) -> list[int]:
    """Return the conform batches that may contain rows in `scope` not yet merged into the clean zone."""
    unmerged = sorted(set(zones.conform.batches()) - zones.clean.merged_batches())
    return [
        batch
        for batch in unmerged
        if scope.overlaps(Scope.from_note(zones.conform.note(batch)))
    ]


def mark_merged(zones: Zones, batches: Sequence[int], scope: Scope) -> None:
    """Mark batches within `scope` as merged. Batches that also cover other accounts stay pending for their jobs."""
    zones.clean.mark_merged(
        batch
        for batch in batches
        if Scope.from_note(zones.conform.note(batch)).is_within(scope)
    )


def version_order() -> Column:
    """Return a sort key that increases with each newer conform version of a provider's daily cost."""
    return coalesce("revision", unix_micros("version_at"))


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep one conform version per clean key, ranked by source (AWS, GCP, adopted rows) and then latest first."""
    order = (
        asc_nulls_last("provider"),
        version_order().desc(),
        *map(asc_nulls_last, TIE_BREAK),
    )
    row_number = F.row_number().over(Window.partitionBy(*CLEAN_KEY).orderBy(*order))
    # Spark also applies this filter before the shuffle, so each task emits only one version of a hot key.
    deduplicated = (
        filter_keyed_versions(versions)
        .withColumn("place", row_number)
        .where(col("place") == 1)
    )
    return deduplicated.select(
        *CLEAN_KEY, *TIE_BREAK, "provider", "version_at", "revision", "line_count"
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the `month` partition column, derived from `start_date`."""
    return df.withColumn("month", month_start("start_date"))


def _next_batch_id(table: BatchTable) -> int:
    return max(table.last_batch(), ADOPTED_BATCH) + 1


def _with_history(
    df: DataFrame,
    table: BatchTable,
    batches: Sequence[int],
    predicate: Column,
    day_key: list[str] = _ACCOUNT_DAY_KEY,
) -> DataFrame:
    """Union `df`, read from `batches`, with rows from other batches that share a `day_key` and match `predicate`."""
    other_batches = [batch for batch in table.batches() if batch not in batches]
    if not other_batches:
        return df
    affected_keys = df.select(day_key).dropna().distinct()
    key_counts_by_day = dict(affected_keys.groupBy("start_date").count().collect())
    month_rows = table.read_where(
        "month", {day.replace(day=1) for day in key_counts_by_day}, other_batches
    )
    day_rows = month_rows.where(
        predicate & col("start_date").isin(set(key_counts_by_day))
    )
    lookup_keys = broadcast_if_small(affected_keys, sum(key_counts_by_day.values()))
    return df.unionByName(day_rows.join(lookup_keys, day_key, "semi"))


def _drop_superseded_keys(clean_rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Drop GCP rows that are absent from the latest revision of their day."""
    # Only GCP totals have a revision. Filter first to avoid aggregating and broadcasting other accounts' days.
    days = (
        versions.where(isnotnull("revision"))
        .groupBy(_ACCOUNT_DAY_KEY)
        .agg(F.max("revision").alias("day_revision"))
    )
    is_superseded = coalesce(col("revision") < col("day_revision"), lit(False))
    return clean_rows.join(days, _ACCOUNT_DAY_KEY, "left").where(~is_superseded)
