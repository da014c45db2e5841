"""Health checks for the daily feeds. `deliveries` is a DataFrame read from a landing source.

Rows are first aggregated to one per delivery, so window partitions contain an account's fetches, not its lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from billfold.domain import DELIVERY_KEY
from billfold.functions.dates import hours_between, utc_date
from billfold.operators.relations import with_group_totals

_FEED_KEY = ("provider", "source_system")
_DIGEST_PARTS = 4
_HEX_DIGITS_PER_PART = 15


def compute_feed_health(deliveries: DataFrame) -> DataFrame:
    """Compute missed days, the longest delivery gap, freshness and out-of-order deliveries per account."""
    latest_first = Window.partitionBy(*_FEED_KEY).orderBy(desc("delivered_at"))
    fetches = (
        deliveries.groupBy(*DELIVERY_KEY)
        .agg(F.min("record_id").alias("filed_as"))
        .withColumns(
            {
                "next_at": lag("delivered_at").over(latest_first),
                "overtaken": F.min("filed_as").over(latest_first) < col("filed_as"),
            }
        )
    )
    missed_days = greatest(
        datediff(utc_date("next_at"), utc_date("delivered_at")) - 1, lit(0)
    )
    feeds = fetches.groupBy(*_FEED_KEY).agg(
        count("*").alias("deliveries"),
        F.min("delivered_at").alias("first_delivery"),
        F.max("delivered_at").alias("last_delivery"),
        F.sum(missed_days).cast("int").alias("missed_days"),
        F.max(hours_between("delivered_at", "next_at")).alias("longest_gap_hours"),
        count_if("overtaken").alias("out_of_order"),
    )
    with_freshness = with_group_totals(
        feeds, ["provider"], F.max("last_delivery").alias("freshest")
    )
    hours_behind = hours_between("last_delivery", "freshest").alias("hours_behind")
    return with_freshness.select(
        *feeds.drop("out_of_order").columns, hours_behind, "out_of_order"
    )


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find deliveries with the same multiset of payloads as an earlier delivery for the same account.

    Deliveries are compared by size and by exact sums over 240 bits of their payloads' SHA-256 digests.
    The sums are order-independent, account for duplicates, and avoid shuffling, sorting or collecting payloads.
    """
    digests = deliveries.withColumn("digest", sha2("payload", 256))
    parts = (
        conv(
            substring("digest", 1 + part * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART),
            16,
            10,
        )
        for part in range(_DIGEST_PARTS)
    )
    fingerprints = digests.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("row_count"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
        array(*(F.sum(part.cast("decimal(28,0)")) for part in parts)).alias(
            "fingerprint"
        ),
    )
    fingerprint_window = Window.partitionBy(
        *_FEED_KEY, "row_count", "payload_bytes", "fingerprint"
    )
    return (
        fingerprints.withColumn(
            "original_at", F.min("delivered_at").over(fingerprint_window)
        )
        .where(col("delivered_at") > col("original_at"))
        .select(*DELIVERY_KEY, "original_at", "row_count", "payload_bytes")
    )


def summarize_raw_files(raw: DataFrame) -> DataFrame:
    """Return the line count, distinct line count and payload bytes for each file in the raw zone.

    Distinct lines are counted by SHA-256 digest, which is much cheaper to shuffle than the full line.
    """
    return raw.groupBy("source_system", "file_name", "delivered_at").agg(
        count("*").alias("line_count"),
        count_distinct(unhex(sha2("payload", 256))).alias("distinct_lines"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )


def summarize_raw_payloads(raw: DataFrame) -> DataFrame:
    """Return the size, digest and timestamps of each raw payload, for reconciliation with the fetched data."""
    return raw.select(
        "source_system",
        "delivered_at",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
        "created_at",
        "updated_at",
    )
