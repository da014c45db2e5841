"""GCP invoice breakdowns by credit, price and volume. Ledger rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    date_format,
    isnotnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from billfold.functions.dates import previous_month_value
from billfold.functions.ledger import credit_amount, is_positive_finite, usage_month
from billfold.functions.money import ratio, total, total_or_zero
from billfold.operators.relations import join_null_safe


def invoice_totals(ledger: DataFrame) -> DataFrame:
    """Return gross, credit and net totals per account, invoice month, currency and cost type.

    `other_month_cost` is the part of gross cost whose usage month differs from its invoice month.
    """
    is_other_month = date_format(usage_month(), "yyyyMM") != col("invoice.month")
    gross = total_or_zero("cost")
    credits = total_or_zero("credit")
    charges = ledger.withColumns(
        {"credit": credit_amount(), "moved_cost": when(is_other_month, col("cost"))}
    )
    return charges.groupBy(
        "source_system",
        col("invoice.month").alias("invoice_month"),
        "currency",
        "cost_type",
    ).agg(
        count("*").alias("line_count"),
        gross.alias("gross"),
        credits.alias("credit_total"),
        (gross + credits).alias("net"),
        total_or_zero("moved_cost").alias("other_month_cost"),
    )


def credit_breakdown(ledger: DataFrame) -> DataFrame:
    """Return credit totals and cost coverage per account, service, currency and credit type."""
    service_key = ["source_system", "service", "currency"]
    charges = ledger.withColumn("service", col("service.description"))
    service_costs = charges.groupBy(service_key).agg(
        total_or_zero("cost").alias("service_cost")
    )
    credits = (
        charges.where(size("credits") > 0)
        .withColumn("credits", array_compact("credits"))
        .withColumn("kinds", transform("credits", lambda credit: array(credit["type"])))
        .select(
            *service_key,
            "cost",
            "kinds",
            posexplode("credits").alias("position", "credit"),
        )
    )
    # Count a charge's cost once per credit type. Types are wrapped in arrays because array_position can't match null.
    is_first_of_type = (
        array_position("kinds", array("credit.type")) == col("position") + 1
    )
    credits_by_type = credits.groupBy(
        *service_key, col("credit.type").alias("credit_type")
    ).agg(
        count("*").alias("credit_count"),
        total_or_zero("credit.amount").alias("credit_total"),
        total_or_zero(when(is_first_of_type, col("cost"))).alias("covered_cost"),
    )
    return join_null_safe(credits_by_type, service_costs, service_key).withColumn(
        "coverage", ratio(col("covered_cost"), col("service_cost"))
    )


def price_volume_variance(ledger: DataFrame) -> DataFrame:
    """Decompose each SKU's month-over-month cost change into volume and price effects."""
    sku_key = ("source_system", "sku_id", "pricing_unit", "currency")
    quantity = col("usage.amount_in_pricing_units")
    usage_charges = ledger.where(
        (col("cost_type") == "regular")
        & isnotnull("usage_start_time")
        & isnotnull("sku.id")
        & isnotnull("cost")
        & is_positive_finite(quantity)
    )
    monthly_totals = (
        usage_charges.withColumns(
            {"sku_id": col("sku.id"), "pricing_unit": col("usage.pricing_unit")}
        )
        .groupBy(*sku_key, usage_month().alias("month"))
        .agg(total("cost").alias("cost"), F.sum(quantity).alias("quantity"))
        .withColumn("unit_price", ratio(col("cost"), col("quantity")))
    )
    previous_month = col("before")
    return (
        monthly_totals.withColumn(
            "before",
            previous_month_value(struct("cost", "quantity", "unit_price"), *sku_key),
        )
        .where(previous_month.isNotNull())
        .select(
            *monthly_totals.columns,
            previous_month["cost"].alias("previous_cost"),
            ratio(col("quantity"), previous_month["quantity"]).alias("volume_ratio"),
            ratio(col("unit_price"), previous_month["unit_price"]).alias("price_ratio"),
            (col("quantity") * previous_month["unit_price"]).alias("cost_at_old_price"),
        )
    )
