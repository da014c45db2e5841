"""Load landed billing files through the raw, conform and clean zones."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from billfold.domain import CLEAN_KEY, FILE_KEY, GCP, PROVIDERS, GcpMode
from billfold.functions.dates import DateRange
from billfold.functions.money import TOTAL_TYPE, total
from billfold.operators.relations import broadcast_if_small, union_all
from billfold.plans import steps
from billfold.plans.scope import Scope
from billfold.plans.verdicts import Verdicts
from billfold.quality.landed import rejected_files, require_valid, require_widths
from billfold.reports.dashboard import top_services_by_day
from billfold.session import materialize, scratch_scope
from billfold.sources.landing import Landing, read_deliveries
from billfold.sources.zones import Zones


class Stage(IntEnum):
    """The last zone that a load writes. The next load resumes from there."""

    RAW = 1
    CONFORM = 2
    CLEAN = 3


def load_landed(
    landing: Landing,
    zones: Zones,
    run_time: datetime,
    *,
    providers: Sequence[str] = PROVIDERS,
    accounts: Sequence[str] | None = None,
    left_out: Sequence[str] = (),
    run_date: date | None = None,
    mode: GcpMode | None = None,
    through: Stage = Stage.CLEAN,
    strict: bool = False,
    strict_widths: bool = False,
) -> None:
    """Load landed billing data into the zones. Reruns are idempotent, including after an interruption.

    Concurrent jobs run one at a time, even across processes.

    Args:
        landing: The source of the billing data, usually a `LandingFolder`.
        zones: The zones to load into.
        run_time: The audit timestamp for every row that this run writes.
        providers: The cloud providers to load.
        accounts: Load only these account labels, matched exactly. Other accounts' rows are unchanged.
        left_out: Accounts to exclude from the load.
        run_date: Load only one scheduled day: its AWS responses and the previous day's GCP export.
            Each provider then refreshes only the usage days affected by its own new input.
        mode: How GCP lines are converted to daily costs. Defaults to the zones' current mode;
            a conflicting mode is rejected.
        through: The last zone to write.
        strict: Raise `InvalidInputError` before writing anything, instead of quarantining invalid input.
        strict_widths: Raise `InvalidInputError` for text exceeding `COLUMN_WIDTHS`.
            The zones themselves have no length limit.
    """
    scope = Scope(providers, accounts, left_out)
    checks = [
        check
        for check, enabled in ((require_valid, strict), (require_widths, strict_widths))
        if enabled
    ]
    with scratch_scope(zones.root.spark):
        deliveries = read_deliveries(landing, providers, run_date)
        is_daily = run_date is not None
        load(
            deliveries,
            zones,
            run_time,
            scope=scope,
            mode=mode,
            through=through,
            checks=checks,
            by_provider=is_daily,
        )


def load(
    deliveries: DataFrame,
    zones: Zones,
    run_time: datetime,
    *,
    scope: Scope = Scope(),
    mode: GcpMode | None = None,
    through: Stage = Stage.CLEAN,
    checks: Sequence[Callable[[DataFrame], None]] = (),
    drop_replaced_gcp_keys: bool = False,
    by_provider: bool = False,
) -> None:
    """Load landed rows and complete any unfinished work from earlier runs within `scope`.

    Each of the `checks` runs on the rows of the new files before anything is written, and may raise an error.
    """
    with zones.writing():
        mode = zones.use_gcp_mode(mode if GCP in scope.providers else None)
        new_rows = steps.filter_new_files(deliveries.where(scope.has_row()), zones)
        for check in checks:
            check(new_rows)
        zones.lock.confirm()
        steps.append_to_raw(new_rows, zones, run_time, scope)
        if through >= Stage.CONFORM:
            zones.lock.confirm()
            steps.conform(zones, run_time, mode, scope)
        if through >= Stage.CLEAN:
            zones.lock.confirm()
            steps.merge(
                zones,
                run_time,
                scope,
                drop_replaced_gcp_keys=drop_replaced_gcp_keys,
                by_provider=by_provider,
            )


def quarantine_invalid_files(
    landing: Landing,
    zones: Zones,
    providers: Sequence[str] = PROVIDERS,
    *,
    verdicts: Verdicts | None = None,
) -> None:
    """Exclude new files that contain invalid items from all later loads, so strict loads can proceed.

    Each file's rows are stored unchanged in `zones.set_aside` with a reject reason. The landed files are not moved.
    Pass a strict stream's validation cache as `verdicts` to avoid reparsing files it has already validated.
    """
    use_cache = verdicts is not None and verdicts.landing.is_open_to_tasks()
    with zones.writing():
        files = verdicts.new_files(providers) if use_cache else None
        deliveries = read_deliveries(landing, providers)
        new_rows = steps.filter_new_files(deliveries, zones)
        rejected = (
            verdicts.rejected_files(files, new_rows)
            if use_cache
            else rejected_files(new_rows, "delivery_month")
        )
        bad_files = materialize(rejected.select(*FILE_KEY, "delivery_month", "reason"))
        zones.set_aside.append(
            deliveries.join(
                broadcast_if_small(bad_files, bad_files.count()), list(FILE_KEY)
            )
        )


def load_and_chart_top_services(
    landing: Landing,
    zones: Zones,
    run_time: datetime,
    as_of: date,
    mode: GcpMode | None = None,
) -> DataFrame:
    """Load all landed data, then return the daily history of the top services by cost in the trailing period."""
    load_landed(landing, zones, run_time, mode=mode)
    return top_services_by_day(zones.clean.read(), DateRange.trailing(as_of))


def compute_control_totals(zones: Zones) -> DataFrame:
    """Compute row counts and total amounts per zone, provider and account, to reconcile a load with its input."""
    raw = zones.raw.read().withColumn("amount", lit(None).cast(TOTAL_TYPE))
    zone_dfs = {
        "raw": raw,
        "conform": zones.conform.read(),
        "clean": zones.clean.read(),
    }
    labelled_dfs = (
        df.select(lit(zone).alias("zone"), "provider", "source_system", "amount")
        for zone, df in zone_dfs.items()
    )
    return (
        union_all(labelled_dfs)
        .groupBy("zone", "provider", "source_system")
        .agg(count("*").alias("row_count"), total("amount").alias("amount"))
    )


def find_restated_amounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose amount differs between two snapshots of the clean zone."""
    old = before.select(*CLEAN_KEY, col("amount").alias("old_amount"))
    new = after.select(*CLEAN_KEY, col("amount").alias("new_amount"), "version_at")
    return (
        old.join(new, list(CLEAN_KEY))
        .where(~col("old_amount").eqNullSafe(col("new_amount")))
        .withColumns(
            {
                "difference": col("new_amount") - col("old_amount"),
                "restated_at": col("version_at"),
            }
        )
        .drop("version_at")
    )
