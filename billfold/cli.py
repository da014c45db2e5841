"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from billfold.catalog import QUERIES, parse_query_arguments
from billfold.domain import PANEL_ROWS, PROVIDERS, GcpMode
from billfold.functions.dates import DateRange
from billfold.models import forecast, series
from billfold.operators.upsert import enforce_clean_key
from billfold.plans import loads, maintenance
from billfold.plans.backfill import backfill_gcp
from billfold.quality.stored import missing_days
from billfold.reports import trends
from billfold.reports.dashboard import refresh_dashboard
from billfold.reports.extracts import (
    EXTRACT_FORMATS,
    drill_down_cube,
    write_account_extract,
)
from billfold.session import build_session
from billfold.sources.landing import LandingFolder, RawTableLanding
from billfold.sources.tables import CLEAN_SPENDINGS, CONFORM_SPENDINGS, RAW_DATA
from billfold.sources.zones import DEFAULT_ACCOUNT_BUCKETS, Zones
from billfold.streaming.refresh import await_load, start_landing_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "anomalies": series.anomalies,
    "baselines": series.clipped_baselines,
    "change-points": series.level_segments,
    "cube": drill_down_cube,
    "lifecycle": trends.lifecycle_events,
    "missing-days": missing_days,
    "monthly-change": trends.monthly_change,
    "monthly-top": trends.top_services_by_month,
    "running": trends.running_totals,
    "streaks": trends.threshold_streaks,
    "trends": series.linear_trends,
}
_DATED_REPORTS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "forecast": forecast.forecast_spend,
    "movers": lambda clean_df, as_of: trends.find_top_cost_movers(
        clean_df, DateRange.trailing(as_of)
    ),
    "projection": trends.project_month_end,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(build_session(), args)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing zones, leaving existing data unchanged."""
    _get_zones(spark, args)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the zones from existing raw_data, conform_spendings and clean_spendings tables."""
    zones = _get_zones(spark, args)
    landing = RawTableLanding(RAW_DATA.read(spark, args.data))
    maintenance.adopt_conform(CONFORM_SPENDINGS.read(spark, args.data), zones)
    loads.load_landed(
        landing, zones, args.run_time, mode=args.mode, through=loads.Stage.CONFORM
    )
    maintenance.adopt_clean(
        enforce_clean_key(CLEAN_SPENDINGS.read(spark, args.data)), zones
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed billing files through the raw, conform and clean zones."""
    loads.load_landed(
        LandingFolder(spark, args.landing),
        _get_zones(spark, args),
        args.run_time,
        providers=args.providers,
        accounts=args.accounts,
        left_out=args.except_accounts,
        run_date=args.run_date,
        mode=args.mode,
        through=loads.Stage[args.through.upper()],
        strict=args.strict,
        strict_widths=args.strict_widths,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed files as a stream, reading only those that are new since the checkpoint."""
    landing = LandingFolder(spark, args.landing)
    zones = _get_zones(spark, args)
    options = {
        "providers": args.providers,
        "interval": args.interval,
        "strict": args.strict,
    }
    await_load(start_landing_stream(landing, zones, args.checkpoint, **options))


def _set_aside(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine pending invalid files so that all loads skip them and strict loads can proceed."""
    loads.quarantine_invalid_files(
        LandingFolder(spark, args.landing), _get_zones(spark, args), args.providers
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill GCP history, producing the same result as weekly lossless loads."""
    date_range = DateRange.spanning(*args.between) if args.between else None
    backfill_gcp(
        LandingFolder(spark, args.landing),
        _get_zones(spark, args),
        args.run_time,
        date_range,
        strict=args.strict,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest version of each daily cost from the conform zone into the clean zone."""
    zones = _get_zones(spark, args)
    with zones.writing():
        maintenance.merge_versions(
            zones.conform.read(), zones, args.run_time, args.accounts
        )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and overwrite the conform and clean zones from the raw zone alone (lossless by default)."""
    maintenance.rebuild_from_raw(_get_zones(spark, args), args.run_time, args.mode)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop conform versions that are duplicated by the next version."""
    maintenance.compact_conform(_get_zones(spark, args))


def _totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write row counts and total amounts per zone, provider and account."""
    loads.compute_control_totals(_get_zones(spark, args)).write.parquet(args.output)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the three dashboard panels as tables for a date range (default: last 30 days)."""
    refresh_dashboard(
        _get_zones(spark, args).clean.read(),
        args.output,
        _get_date_range(args),
        args.row_limit or None,
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one account's daily costs for a date range (default: last 30 days)."""
    account_df = _get_zones(spark, args).clean.read_account(args.account)
    write_account_extract(
        account_df, args.account, _get_date_range(args), args.output, args.format
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the clean zone, and show or write its result."""
    clean_df = _get_zones(spark, args).clean.read()
    if args.report in _DATED_REPORTS:
        _show_or_write(_DATED_REPORTS[args.report](clean_df, args.as_of), args)
    else:
        _show_or_write(_REPORTS[args.report](clean_df), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, and show or write its result."""
    _show_or_write(
        QUERIES[args.name](
            spark, args.data, **parse_query_arguments(args.name, args.set)
        ),
        args,
    )


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(truncate=False)


def _get_date_range(args: argparse.Namespace) -> DateRange:
    return (
        DateRange.spanning(*args.between)
        if args.between
        else DateRange.trailing(args.as_of)
    )


def _get_zones(spark: SparkSession, args: argparse.Namespace) -> Zones:
    zone_dirs = {
        "raw_dir": args.raw,
        "conform_dir": args.conform,
        "clean_dir": args.clean,
    }
    return Zones.at(
        spark, args.zones, account_buckets=args.account_buckets, **zone_dirs
    )


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
        "report": {
            "choices": sorted(_REPORTS | _DATED_REPORTS),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
        "--set": {
            "nargs": "+",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "such as as_of=2024-03-01",
        },
        "--zones": {"required": True, "help": "folder that holds the zones"},
        "--raw": {"help": "folder of the raw zone, if it lies elsewhere"},
        "--conform": {"help": "folder of the conform zone, if it lies elsewhere"},
        "--clean": {"help": "folder of the clean zone, if it lies elsewhere"},
        "--account-buckets": {
            "type": int,
            "default": DEFAULT_ACCOUNT_BUCKETS,
            "help": "of a new clean zone",
        },
        "--landing": {"required": True, "help": "folder of the landed files"},
        "--data": {"required": True, "help": "folder of the input tables"},
        "--output": {"required": True, "help": "folder to write to"},
        "--save-to": {"help": "new folder for the whole result, as Parquet"},
        "--checkpoint": {
            "required": True,
            "help": "shared folder in which the stream keeps its progress",
        },
        "--interval": {
            "help": "keep running, with a micro-batch every interval, such as '10 minutes'"
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "audit stamp; default: now",
        },
        "--run-date": {
            **date_kwargs,
            "help": "pick up only this scheduled day's files",
        },
        "--as-of": {
            **date_kwargs,
            "default": now.date(),
            "help": "last day of the range; default: today",
        },
        "--between": {
            "type": datetime.fromisoformat,
            "nargs": 2,
            "metavar": "TIME",
            "help": "first and last day",
        },
        "--providers": {
            "nargs": "+",
            "choices": PROVIDERS,
            "default": PROVIDERS,
            "help": "default: both",
        },
        "account": {"help": "account label"},
        "--accounts": {"nargs": "+", "metavar": "LABEL", "help": "default: all"},
        "--except-accounts": {
            "nargs": "+",
            "default": [],
            "metavar": "LABEL",
            "help": "accounts to leave alone",
        },
        "--mode": {
            "type": GcpMode,
            "choices": list(GcpMode),
            "help": "for GCP lines; loads keep to the first one",
        },
        "--through": {
            "choices": [stage.name.lower() for stage in loads.Stage],
            "default": "clean",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on bad input instead of quarantining it",
        },
        "--strict-widths": {
            "action": "store_true",
            "help": "fail on text too long for a relational copy",
        },
        "--row-limit": {
            "type": int,
            "default": PANEL_ROWS,
            "help": "rows of panels 1 and 2; 0 for all",
        },
        "--format": {"choices": list(EXTRACT_FORMATS), "default": "parquet"},
    }
    zone_flags = ("--zones", "--raw", "--conform", "--clean", "--account-buckets")
    filter_flags = ("--providers", "--accounts", "--except-accounts", "--run-date")
    load_flags = ("--run-time", "--mode", "--through", "--strict", "--strict-widths")
    commands: dict[str, tuple[Command, Sequence[str]]] = {
        "setup": (_setup, zone_flags),
        "adopt": (_adopt, (*zone_flags, "--data", "--run-time", "--mode")),
        "load": (_load, (*zone_flags, "--landing", *filter_flags, *load_flags)),
        "follow": (
            _follow,
            (
                *zone_flags,
                "--landing",
                "--providers",
                "--checkpoint",
                "--interval",
                "--strict",
            ),
        ),
        "set-aside": (_set_aside, (*zone_flags, "--landing", "--providers")),
        "backfill": (
            _backfill,
            (*zone_flags, "--landing", "--between", "--run-time", "--strict"),
        ),
        "merge": (_merge, (*zone_flags, "--accounts", "--run-time")),
        "rebuild": (_rebuild, (*zone_flags, "--run-time", "--mode")),
        "compact": (_compact, zone_flags),
        "totals": (_totals, (*zone_flags, "--output")),
        "dashboard": (
            _dashboard,
            (*zone_flags, "--output", "--as-of", "--between", "--row-limit"),
        ),
        "extract": (
            _extract,
            ("account", *zone_flags, "--output", "--as-of", "--between", "--format"),
        ),
        "report": (_report, ("report", *zone_flags, "--as-of", "--save-to")),
        "query": (_query, ("name", "--data", "--set", "--save-to")),
    }
    parser = argparse.ArgumentParser(
        prog="billfold", description="Multi-cloud cost jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **options[option])
    subparsers.choices["rebuild"].set_defaults(mode=GcpMode.LOSSLESS)
    return parser
