"""The seven input tables, each stored as `<data_dir>/<name>.parquet` and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# A stream that starts with a backlog processes it in micro-batches of about this size.
MICRO_BATCH_BYTES = 256 * 2**30


def stream_options(max_files: int | None) -> dict[str, int | str]:
    """Return file source options that limit each micro-batch by file count if given, otherwise by bytes."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
    )
    # By default, Spark ignores files modified more than a week before the newest one.
    return {**rate_limit, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with a known name and schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, max_files: int | None = None
    ) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).options(
            **stream_options(max_files)
        )
        # The streaming file source accepts a single file only if its path is a glob.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


AWS_COST_REPORTS = InputTable(
    "aws_cost_reports",
    "report_id bigint, source_system string, run_date date, delivered_at timestamp, payload string",
)

GCP_EXPORT_LINES = InputTable(
    "gcp_export_lines",
    "line_id bigint, source_system string, file_name string, delivered_at timestamp, payload string",
)

RAW_DATA = InputTable(
    "raw_data",
    "id bigint, created_at timestamp, updated_at timestamp, payload string, source_system string",
)

_SPENDINGS_SCHEMA = """
    id bigint, created_at timestamp, updated_at timestamp, start_date date, end_date date,
    resource_group string, amount decimal(28,10), source_system string, tags string, region string
"""
CONFORM_SPENDINGS = InputTable("conform_spendings", _SPENDINGS_SCHEMA)
CLEAN_SPENDINGS = InputTable("clean_spendings", _SPENDINGS_SCHEMA)

AWS_LINE_ITEMS = InputTable(
    "aws_line_items",
    """
    line_item_id bigint, source_system string, usage_start timestamp, usage_end timestamp,
    service string, region string, usage_type string, resource_id string, line_type string,
    usage_quantity double, blended_cost decimal(28,10), unblended_cost decimal(28,10), issued_at timestamp
    """,
)

GCP_LINE_ITEMS = InputTable(
    "gcp_line_items",
    """
    source_system string,
    billing_account_id string,
    service struct<id: string, description: string>,
    sku struct<id: string, description: string>,
    usage_start_time timestamp,
    usage_end_time timestamp,
    project struct<id: string, number: string, name: string,
                   ancestors: array<struct<resource_name: string, display_name: string>>>,
    labels array<struct<key: string, value: string>>,
    location struct<location: string, country: string, region: string>,
    resource struct<name: string>,
    export_time timestamp,
    cost decimal(28,10),
    currency string,
    currency_conversion_rate double,
    usage struct<amount: double, unit: string, amount_in_pricing_units: double, pricing_unit: string>,
    credits array<struct<name: string, type: string, amount: decimal(28,10)>>,
    invoice struct<month: string>,
    cost_type string
    """,
)
