"""Named entry points for the batch jobs.

Each reads its input tables from `data_dir`, runs a job against new zones in a scratch directory, and returns the
job's output. The input tables are never modified, so these also serve as dry runs.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from billfold.defaults import AS_OF, RESTATED_FROM, RUN_DATE, RUN_TIME
from billfold.domain import (
    AWS,
    CLEAN_KEY,
    COST_COLUMNS,
    GCP,
    PROVIDERS,
    VERSION_COLUMNS,
    GcpMode,
)
from billfold.functions.dates import DateRange, timestamp_literal, utc_date
from billfold.functions.money import decimals_to_doubles
from billfold.operators.relations import union_all
from billfold.operators.upsert import UNTOUCHED, upsert_action
from billfold.operators.versions import filter_keyed_versions
from billfold.plans import exports, loads, maintenance
from billfold.plans.archival import FetchStore, archive_superseded_fetches
from billfold.plans.backfill import backfill_gcp
from billfold.plans.dry_runs import create_scratch_landing, create_scratch_zones
from billfold.plans.loads import Stage
from billfold.quality.feeds import summarize_raw_files, summarize_raw_payloads
from billfold.session import materialize, create_scratch_dir
from billfold.sources.landing import (
    LandingFolder,
    LandingTables,
    RawTableLanding,
    read_export_shards,
    file_day_for_run,
)
from billfold.sources.tables import (
    CLEAN_SPENDINGS,
    CONFORM_SPENDINGS,
    GCP_LINE_ITEMS,
    RAW_DATA,
)
from billfold.sources.zones import Zones


def aws_billing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the AWS response files for all accounts and return the clean table."""
    return _clean_after_load(spark, data_dir, AWS)


def gcp_billing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all GCP export files in pick-one mode, which can drop spend, and return the clean table."""
    return _clean_after_load(spark, data_dir, GCP, GcpMode.PICK_ONE)


def gcp_billing_load_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all GCP export files in lossless mode and return the clean table."""
    return _clean_after_load(spark, data_dir, GCP, GcpMode.LOSSLESS)


def multi_cloud_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both providers' files into empty zones and return control totals per zone."""
    zones = create_scratch_zones(spark)
    loads.load_landed(create_scratch_landing(spark, data_dir), zones, RUN_TIME)
    return decimals_to_doubles(loads.compute_control_totals(zones))


def aws_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all AWS response files into the raw zone and return each payload's size and digest."""
    return summarize_raw_payloads(_raw_after_landing(spark, data_dir, AWS))


def gcp_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all GCP export files into the raw zone and return line and byte counts per file."""
    return summarize_raw_files(_raw_after_landing(spark, data_dir, GCP))


def gcp_export_for_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the lines of the GCP export files picked up on `run_date`."""
    return read_export_shards(
        create_scratch_landing(spark, data_dir, [GCP], run_date), run_date
    )


def billing_to_top_services(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load both providers' billing data and return the daily cost of the five most expensive services."""
    landing = LandingTables(spark, data_dir)
    return decimals_to_doubles(
        loads.load_and_chart_top_services(
            landing, create_scratch_zones(spark), RUN_TIME, as_of
        )
    )


def aws_account_load(
    spark: SparkSession, data_dir: str, account: str = "aws_second"
) -> DataFrame:
    """Load one AWS account and return the clean table with each row's upsert action."""
    zones = create_scratch_zones(spark)
    maintenance.adopt_clean(CLEAN_SPENDINGS.read(spark, data_dir), zones)
    loads.load_landed(
        LandingTables(spark, data_dir),
        zones,
        RUN_TIME,
        providers=[AWS],
        accounts=[account],
    )
    return decimals_to_doubles(
        zones.clean.read().select(
            *COST_COLUMNS, upsert_action(RUN_TIME).alias("action")
        )
    )


def multi_cloud_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run one daily load on zones seeded with the earlier deliveries and return the upserted rows."""
    landing = LandingTables(spark, data_dir)
    zones = create_scratch_zones(spark)
    history = union_all(
        landing.read(provider).where(
            col("file_day") < file_day_for_run(provider, run_date)
        )
        for provider in PROVIDERS
    )
    loads.load(history, zones, RUN_TIME, through=Stage.CONFORM)
    maintenance.adopt_clean(CLEAN_SPENDINGS.read(spark, data_dir), zones)

    loads.load_landed(landing, zones, RUN_TIME, run_date=run_date)
    clean = zones.clean.read().select(
        *COST_COLUMNS, upsert_action(RUN_TIME).alias("action"), "previous_amount"
    )
    return decimals_to_doubles(clean.where(col("action") != UNTOUCHED))


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume an AWS load after each stage, and return the clean table with conform row counts per key."""
    root = create_scratch_dir(spark, "zones")
    for stage in Stage:
        zones = Zones.at(spark, root)
        loads.load_landed(
            LandingTables(spark, data_dir),
            zones,
            RUN_TIME,
            providers=[AWS],
            through=stage,
        )
    return _clean_with_conform_rows(zones, "end_date", "amount")


def concurrent_account_loads(
    spark: SparkSession, data_dir: str, account: str = "aws_my"
) -> DataFrame:
    """Run three concurrent loads (one AWS account, the other AWS accounts, and GCP) and return the clean table."""
    root = create_scratch_dir(spark, "zones")
    landing = LandingTables(spark, data_dir)
    maintenance.adopt_clean(
        CLEAN_SPENDINGS.read(spark, data_dir), Zones.at(spark, root)
    )
    job_kwargs = (
        {"providers": [AWS], "accounts": [account]},
        {"providers": [AWS], "left_out": [account]},
        {"providers": [GCP]},
    )
    with ThreadPoolExecutor(len(job_kwargs)) as pool:
        # Each job gets its own Zones instance, so the jobs share only the underlying directories.
        futures = [
            pool.submit(
                loads.load_landed, landing, Zones.at(spark, root), RUN_TIME, **kw
            )
            for kw in job_kwargs
        ]
    for future in futures:
        future.result()
    return _clean_with_conform_rows(Zones.at(spark, root), "amount")


def late_restatement(
    spark: SparkSession, data_dir: str, restated_from: datetime = RESTATED_FROM
) -> DataFrame:
    """Return the amounts restated by later AWS deliveries, even after the earlier deliveries are replayed."""
    deliveries = LandingTables(spark, data_dir).read(AWS)
    zones = create_scratch_zones(spark)
    is_early = col("delivered_at") < timestamp_literal(restated_from)
    loads.load(deliveries.where(is_early), zones, RUN_TIME)
    before = materialize(zones.clean.read().select(*CLEAN_KEY, "amount"))
    loads.load(deliveries.where(~is_early), zones, RUN_TIME)
    loads.load(deliveries.where(is_early), zones, RUN_TIME)
    return decimals_to_doubles(loads.find_restated_amounts(before, zones.clean.read()))


def gcp_backfill_replay(
    spark: SparkSession, data_dir: str, delivered: DateRange | None = None
) -> DataFrame:
    """Backfill GCP in weekly loads and return the clean table with the week each row was inserted."""
    zones = create_scratch_zones(spark)
    backfill_gcp(LandingTables(spark, data_dir), zones, RUN_TIME, delivered)
    return decimals_to_doubles(
        zones.clean.read().select(
            *COST_COLUMNS, utc_date("created_at").alias("first_week")
        )
    )


def aws_raw_to_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw table's AWS responses to the conform zone and return the zone's rows."""
    landing = RawTableLanding(RAW_DATA.read(spark, data_dir))
    zones = create_scratch_zones(spark)
    maintenance.adopt_conform(CONFORM_SPENDINGS.read(spark, data_dir), zones)
    loads.load_landed(landing, zones, RUN_TIME, providers=[AWS], through=Stage.CONFORM)
    appended = isnotnull("provider").alias("appended")
    return decimals_to_doubles(
        zones.conform.read().select(*VERSION_COLUMNS, "version_at", appended)
    )


def gcp_raw_to_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table's GCP files into an empty conform zone and return the daily totals."""
    landing = RawTableLanding(RAW_DATA.read(spark, data_dir))
    zones = create_scratch_zones(spark)
    loads.load_landed(landing, zones, RUN_TIME, providers=[GCP], through=Stage.CONFORM)
    return decimals_to_doubles(zones.conform.read().select(*VERSION_COLUMNS))


def conform_to_clean(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    accounts: list[str] | None = None,
) -> DataFrame:
    """Upsert the latest conform versions and return the clean table with IDs and audit timestamps."""
    zones = create_scratch_zones(spark)
    maintenance.adopt_clean(CLEAN_SPENDINGS.read(spark, data_dir), zones)
    versions = maintenance.to_conform_schema(CONFORM_SPENDINGS.read(spark, data_dir))
    maintenance.merge_versions(versions, zones, run_time, accounts)
    return decimals_to_doubles(
        zones.clean.read().select("id", "created_at", "updated_at", *COST_COLUMNS)
    )


def clean_rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table in lossless mode using only the raw table, and return it."""
    landing = RawTableLanding(RAW_DATA.read(spark, data_dir))
    zones = create_scratch_zones(spark)
    loads.load_landed(landing, zones, RUN_TIME, through=Stage.RAW)
    maintenance.rebuild_from_raw(zones, RUN_TIME, GcpMode.LOSSLESS)
    return decimals_to_doubles(zones.clean.read().select(*COST_COLUMNS))


def raw_zone_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table rewritten with one row per GCP line item."""
    return maintenance.split_raw_table(
        RAW_DATA.read(spark, data_dir), create_scratch_dir(spark, "raw")
    )


def raw_zone_archival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw table's fully superseded fetches and return the location of every fetch."""
    store = FetchStore.at(spark, create_scratch_dir(spark, "fetches"))
    store.raw.append(RAW_DATA.read(spark, data_dir))
    counts = archive_superseded_fetches(store)
    locations = store.located().select("id", "source_system", "updated_at", "location")
    return locations.join(counts, "id", "left").fillna(0, ["items", "current_items"])


def conform_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the conform zone and return each retained row with the run of identical versions it represents."""
    zones = create_scratch_zones(spark)
    maintenance.adopt_conform(CONFORM_SPENDINGS.read(spark, data_dir), zones)
    compacted = maintenance.compact_conform(zones).withColumn(
        "id", col("id").cast("bigint")
    )
    return decimals_to_doubles(
        compacted.select(
            "id", "updated_at", *VERSION_COLUMNS, "run_length", "first_seen_at"
        )
    )


def gcp_export_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GCP ledger to export files and return their totals per account and day."""
    folder = create_scratch_dir(spark, "export")
    landing = LandingFolder(spark, f"{folder}/landing")
    exports.export_gcp_ledger(
        GCP_LINE_ITEMS.read(spark, data_dir), landing, f"{folder}/set_aside", RUN_TIME
    )
    return decimals_to_doubles(exports.compute_export_totals(landing))


def _clean_with_conform_rows(zones: Zones, *columns: str) -> DataFrame:
    counts = (
        filter_keyed_versions(zones.conform.read())
        .groupBy(*CLEAN_KEY)
        .agg(count("*").alias("conform_rows"))
    )
    clean = zones.clean.read().select(*CLEAN_KEY, *columns)
    return decimals_to_doubles(
        clean.join(counts, list(CLEAN_KEY), "left").fillna({"conform_rows": 0})
    )


def _clean_after_load(
    spark: SparkSession, data_dir: str, provider: str, mode: GcpMode = GcpMode.PICK_ONE
) -> DataFrame:
    landing = create_scratch_landing(spark, data_dir, [provider])
    zones = create_scratch_zones(spark)
    maintenance.adopt_clean(CLEAN_SPENDINGS.read(spark, data_dir), zones)
    loads.load_landed(landing, zones, RUN_TIME, providers=[provider], mode=mode)
    return decimals_to_doubles(zones.clean.read().select(*COST_COLUMNS))


def _raw_after_landing(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    landing = create_scratch_landing(spark, data_dir, [provider])
    zones = create_scratch_zones(spark)
    loads.load_landed(landing, zones, RUN_TIME, providers=[provider], through=Stage.RAW)
    return zones.raw.read()
