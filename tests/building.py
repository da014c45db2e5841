"""Builders for small test inputs. All bills, accounts and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billfold.domain import AWS, GCP
from billfold.sources.landing import LandingFolder, file_day_for_run
from billfold.sources.tables import CLEAN_SPENDINGS

RUN_TIME = datetime(2024, 6, 1, 2, tzinfo=UTC)


def may_date(day: int) -> date:
    """Return the date for `day`, where day 1 is May 1, 2024. Out-of-range days roll over into other months."""
    return date(2024, 4, 30) + timedelta(day)


def at(day: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp at `hour` on `may_date(day)`."""
    return datetime(2024, 4, 30, tzinfo=UTC) + timedelta(days=day, hours=hour)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Omitted fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    tuples = (tuple(row.values()) for row in collect_dicts(df.select(*columns)))
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def cost(day: int, amount: object, **fields: object) -> dict:
    """Build a row for the conform or clean zone."""
    return {
        "start_date": may_date(day),
        "end_date": may_date(day + 1),
        "resource_group": "Compute",
        "source_system": "acme",
        "region": "north",
        "amount": None if amount is None else Decimal(str(amount)),
        "created_at": at(day + 1),
        "updated_at": at(day + 1),
        **fields,
    }


def make_costs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a conform or clean DataFrame, assigning sequential ids in the order of `rows`."""
    return make_df(
        spark,
        CLEAN_SPENDINGS.schema,
        ({"id": row_id, **row} for row_id, row in enumerate(rows, 1)),
    )


def make_aws_group(
    amount: object, keys: Iterable[str | None] = ("Compute", "north")
) -> dict:
    return {
        "Keys": list(keys),
        "Metrics": {"BlendedCost": {"Amount": amount, "Unit": "USD"}},
    }


def make_aws_day(day: int, *groups: object, **period: object) -> dict:
    return {
        "TimePeriod": {
            "Start": str(may_date(day)),
            "End": str(may_date(day + 1)),
            **period,
        },
        "Groups": list(groups),
    }


def make_aws_page(*daily_results: object, **fields: object) -> str:
    return json.dumps({**fields, "ResultsByTime": list(daily_results)}, indent=1)


def gcp_line(
    hour: int,
    amount: object,
    service: str | None = "Compute",
    sku: str | None = "a",
    project_id: str | None = "p1",
    region: str | None = "north",
    **fields: object,
) -> str:
    """Build a GCP export line for one hour of usage, where `hour` is the offset from the start of May 1."""
    line = {
        "usage_start_time": at(1, hour).isoformat(),
        "usage_end_time": at(1, hour + 1).isoformat(),
        "service": {"description": service},
        "sku": {"id": sku},
        "project": {"id": project_id},
        "location": {"region": region},
        "cost": amount,
    }
    return json.dumps({**line, **fields})


def land_aws_page(
    landing: LandingFolder, day: int, payload: str, account: str = "acme", page: int = 0
) -> None:
    """Write an AWS page to the landing folder, with a fetch time of 02:00 on `may_date(day)`."""
    _write_landing_file(landing, AWS, day, account, f"{page}.json", payload)


def land_gcp_shard(
    landing: LandingFolder, day: int, *lines: str, account: str = "acme", shard: int = 0
) -> None:
    """Write a GCP shard to the landing folder, with a fetch time of 02:00 on `may_date(day)`."""
    _write_landing_file(
        landing,
        GCP,
        day,
        account,
        f"{file_day_for_run(GCP, may_date(day))}{shard:012}.json",
        "\n".join(lines) + "\n",
    )


def _write_landing_file(
    landing: LandingFolder,
    provider: str,
    day: int,
    account: str,
    name: str,
    content: str,
) -> None:
    folder = Path(landing.delivery_dir(provider, may_date(day), account, at(day, 2)))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content.encode())
