"""Values derived from the nested fields of a GCP ledger row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit

from billfold.functions.dates import month_start, utc_date
from billfold.functions.money import TOTAL_TYPE, or_zero

TEAM_LABEL = "team"


def label_value(key: str) -> Column:
    """Return the first non-null, non-empty label value whose key exactly matches `key`."""
    matches = F.filter(
        "labels", lambda entry: (entry["key"] == key) & (entry["value"] != "")
    )
    return get(matches, 0)["value"]


def credit_amount() -> Column:
    """Return the signed sum of a row's credits, or zero if it has none."""
    zero = lit(0).cast(TOTAL_TYPE)
    return or_zero(
        aggregate(
            "credits.amount",
            zero,
            lambda acc, amount: (acc + or_zero(amount)).cast(TOTAL_TYPE),
        )
    )


def usage_month() -> Column:
    """Return the first day of the month in which a row's usage starts."""
    return month_start(utc_date("usage_start_time"))


def is_positive_finite(number: Column) -> Column:
    """Check whether a rate or quantity is positive and finite. Excludes NaN, which Spark orders above infinity."""
    return (number > 0) & (number < float("inf"))
