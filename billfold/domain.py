"""Domain definitions shared by all jobs: providers, keys and business constants."""

from enum import StrEnum

AWS = "aws"
GCP = "gcp"
PROVIDERS = (AWS, GCP)

# `source_system` labels a billing account, `resource_group` is a service name and `tags` a GCP project id.
CLEAN_KEY = ("start_date", "resource_group", "source_system", "region")
SERIES_KEY = ("source_system", "resource_group", "region")
SERVICE_KEY = ("source_system", "resource_group")
DELIVERY_KEY = ("provider", "source_system", "delivered_at")
FILE_KEY = (*DELIVERY_KEY, "file_name")

# Business columns of the clean and conform zones, respectively.
COST_COLUMNS = (*CLEAN_KEY, "end_date", "tags", "amount")
VERSION_COLUMNS = (
    "start_date",
    "end_date",
    "resource_group",
    "amount",
    "source_system",
    "tags",
    "region",
)

# Placeholder for a missing region in the clean zone, where key columns cannot be null.
UNKNOWN_REGION = "region"

# Maximum string column lengths, in characters, in a relational copy of the zones.
COLUMN_WIDTHS = {"resource_group": 40, "source_system": 10, "tags": 20, "region": 20}

# Hour (UTC) at which the daily loads fetch billing data.
FETCH_HOUR = 2

# Dashboard settings: lookback days, services to chart, rows per panel and spend threshold for red highlighting.
RANGE_DAYS = 30
TOP_SERVICES = 5
PANEL_ROWS = 50
RED_THRESHOLD = 80


class GcpMode(StrEnum):
    """Strategy for aggregating GCP export line items into daily costs.

    `PICK_ONE` deduplicates line items by hour, service and project, then keeps one daily sum per clean key.
    It drops spend when multiple SKUs, regions or projects share a key. `LOSSLESS` keeps every line item
    from the latest delivery and should be used for real billing data.
    """

    PICK_ONE = "pick-one"
    LOSSLESS = "lossless"
