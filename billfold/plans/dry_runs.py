"""Scratch zones and landing folders for dry-running a job without modifying real data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from billfold.domain import PROVIDERS
from billfold.session import create_scratch_dir
from billfold.sources.landing import LandingFolder, LandingTables, read_deliveries
from billfold.sources.zones import Zones


def create_scratch_zones(spark: SparkSession) -> Zones:
    """Create empty zones that last until the application ends."""
    return Zones.at(spark, create_scratch_dir(spark, "zones"))


def create_scratch_landing(
    spark: SparkSession,
    data_dir: str,
    providers: Sequence[str] = PROVIDERS,
    run_date: date | None = None,
) -> LandingFolder:
    """Copy deliveries unchanged from the landing tables to files in a scratch folder, optionally for one run date."""
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"))
    landing.put(read_deliveries(LandingTables(spark, data_dir), providers, run_date))
    return landing
