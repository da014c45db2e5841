"""Export the typed GCP ledger in the format that the GCP load ingests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    from_json,
    isnotnull,
    isnull,
    struct,
    to_json,
    zeroifnull,
)

from billfold.domain import GCP
from billfold.functions.dates import utc_date
from billfold.functions.money import MONEY_TYPE, total
from billfold.sources.landing import LandingFolder, format_file_day
from billfold.sources.storage import publish_table

LINES_PER_SHARD = 100_000

_ISO_8601 = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}
_TOTALS_READ_SCHEMA = f"usage_start_time timestamp, cost {MONEY_TYPE}, credits array<struct<amount: {MONEY_TYPE}>>"
_EXPORT_KEY = ["source_system", "file_day"]


def export_gcp_ledger(
    ledger: DataFrame,
    landing: LandingFolder,
    quarantine_path: str,
    run_time: datetime,
    lines_per_shard: int = LINES_PER_SHARD,
) -> None:
    """Write the ledger to the landing folder as JSON Lines, sharded per account and export day.

    The files form one delivery per account at `run_time`, ready for the GCP load. The number of shards, and
    therefore tasks, scales with each day's volume. Rows without an export time are written to `quarantine_path`.
    """
    publish_table(ledger.where(isnull("export_time")), quarantine_path)
    charge = struct(*(name for name in ledger.columns if name != "source_system"))
    lines = ledger.where(isnotnull("export_time")).select(
        "source_system",
        format_file_day(utc_date("export_time")).alias("file_day"),
        to_json(charge, _ISO_8601).alias("payload"),
    )
    landing.put_export(lines, run_time, lines_per_shard)


def compute_export_totals(landing: LandingFolder) -> DataFrame:
    """Aggregate the exported files per account and export day, for reconciliation with the ledger."""
    charge = col("charge")
    lines = landing.read(GCP).withColumn(
        "charge", from_json("payload", _TOTALS_READ_SCHEMA, _ISO_8601)
    )
    return lines.groupBy(_EXPORT_KEY).agg(
        count("*").alias("line_count"),
        F.sum(zeroifnull(array_size(charge["credits"]))).alias("credit_count"),
        total(charge["cost"]).alias("cost"),
        F.min(charge["usage_start_time"]).alias("first_usage"),
        F.max(charge["usage_start_time"]).alias("last_usage"),
        count_distinct("delivered_at", "file_name").cast("int").alias("shards"),
    )
